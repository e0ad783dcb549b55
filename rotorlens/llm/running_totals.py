"""Compute a global running total without moving the whole table into a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from rotorlens.llm.arrays import lengths_to_offsets
from rotorlens.llm.tasks import stored


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over all preceding rows. `order_cols` must define a unique ordering.

    Rows are range-partitioned and summed within each partition. The result is materialized so that partition
    boundaries cannot change on a task retry. One total per partition is then collected to the driver, and each
    partition's starting offset is added back with a broadcast join.
    """
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "range", spark_partition_id()
    )
    partitioned = stored(
        partitioned.withColumn(
            output_col, F.sum(value_col).over(running_window) - col(value_col)
        )
    )
    totals = (
        partitioned.groupBy("range")
        .agg(F.sum(value_col).alias("total"))
        .toArrow()
        .sort_by("range")
    )
    offsets = pa.table(
        {
            "range": totals["range"],
            "base": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    with_offsets = partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "range"
    )
    return with_offsets.select(
        *df.columns, (col("base") + col(output_col)).alias(output_col)
    )
