"""Deterministic sums and means, independent of aggregation order across tasks or micro-batches."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, try_divide, when

# Typical sensor values have moderate magnitude and up to three decimal places, so they sum fastest as integer
# thousandths. Other values are summed as decimals, except outliers that could overflow, which are summed as doubles.
_FAST_PATH_LIMIT = 1e5
_EXACT_LIMIT = 1e9
_DECIMAL = "decimal(37,18)"


@dataclass(frozen=True)
class ExactSum:
    """Sums a double column using each value's printed decimal representation, rounding half away from zero.

    Aggregate `parts` first. These partial aggregates are plain sums, so they can be summed again across groups
    before applying `total` or `mean`.
    """

    column: str

    def parts(self) -> list[Column]:
        value = col(self.column)
        thousandths = rint(value * 1_000)
        is_fast_path = (F.abs(value) < _FAST_PATH_LIMIT) & (
            thousandths / 1_000 == value
        )
        may_overflow = F.abs(value) >= _EXACT_LIMIT
        return [
            F.sum(when(is_fast_path, thousandths.cast("long"))).alias(
                f"{self.column}_thousandths"
            ),
            F.sum(when(~is_fast_path & ~may_overflow, value.cast(_DECIMAL))).alias(
                f"{self.column}_decimal"
            ),
            F.sum(when(may_overflow, value)).alias(f"{self.column}_excess"),
            count(value).alias(f"{self.column}_count"),
        ]

    def total(self, scale: int) -> Column:
        return self._divided_by(lit(1), scale)

    def mean(self, scale: int) -> Column:
        return self._divided_by(col(f"{self.column}_count"), scale)

    def _divided_by(self, divisor: Column, scale: int) -> Column:
        fast_path_sum = col(f"{self.column}_thousandths").cast(
            "decimal(19,0)"
        ) * Decimal("0.001")
        decimal_sum = col(f"{self.column}_decimal").cast(_DECIMAL)
        exact_sum = coalesce(fast_path_sum + decimal_sum, fast_path_sum, decimal_sum)
        approx_sum = col(f"{self.column}_excess") + coalesce(
            exact_sum.cast("double"), lit(0.0)
        )
        rounded = (
            F.round(try_divide(total, divisor), scale).cast("double")
            for total in (approx_sum, exact_sum)
        )
        return coalesce(*rounded)
