"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and the edge count never
increases. Neighbours are only aggregated or joined, so a high-degree node's adjacency list is not collected in one task.

Materialized edges are many times smaller than their hash table, so Spark would broadcast them several times per
iteration. To prevent this, all joins are hinted as sort-merge joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from rotorlens.llm.tasks import scratch_tables, stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's minimum id, `root`, given edges as long columns `a` and `b`."""
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with scratch_tables() as materialize:
        edges = materialize(edges.where("node != root").distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
        return stored(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("node", "is_larger")
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_larger").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.where("is_leaf AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("hub")).agg(
        F.min("root").alias("smallest")
    )
    joined = edges.join(min_neighbours.hint("merge"), col("root") == col("hub"), "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = edges.join(min_neighbours.hint("merge"), "node")
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()
