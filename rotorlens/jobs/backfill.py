"""Batch backfill of the four feeds from the archive into date-partitioned tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rotorlens.functions.times import DAY, add_seconds, utc_date
from rotorlens.operators.feeds import FEEDS, Feed
from rotorlens.sources.folders import Folder
from rotorlens.sources.stored import PartitionedTable


def backfill(
    readings: DataFrame,
    path: str,
    day: date | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, DataFrame]:
    """Write each feed to `path/<topic>`, partitioned by `arrival_date`, and return the tables keyed by topic.

    Every input row is processed, as in streaming. Only the partitions for dates in `readings` are overwritten,
    or only the partition for `day` if given.
    """
    if day is not None:
        day_start = lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")
        arrived_at = col("arrived_at")
        readings = readings.where(
            (arrived_at >= day_start) & (arrived_at < add_seconds(day_start, DAY))
        )
    dates = (
        [day]
        if day
        else [
            value
            for (value,) in readings.select(utc_date("arrived_at")).distinct().collect()
        ]
    )
    tables = {}
    for feed in feeds:
        feed_df = feed.transform(readings).select(
            *feed.schema.names, utc_date(feed.clock).alias("arrival_date")
        )
        table = PartitionedTable(
            Folder(readings.sparkSession, path) / feed.topic,
            feed_df.schema,
            "arrival_date",
        )
        tables[feed.topic] = table.replace(feed_df, even_if_empty=dates).read()
    return tables
