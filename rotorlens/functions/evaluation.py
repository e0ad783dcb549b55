"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, regardless of downstream filters on it.

    Catalyst's predicate pushdown inlines a projected expression into the filter, so a parse would run once per
    predicate. A single-element generator prevents this while still allowing pushdown of filters on other columns.
    """
    return explode(array(expr))
