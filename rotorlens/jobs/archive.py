"""The long-term archive: one row per turbine and timestamp, partitioned by UTC event date."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, lit, struct, when
from pyspark.sql.types import DateType, StructType

from rotorlens import schemas
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.times import utc_date
from rotorlens.operators.condensing import MAIN_SIGNALS, compute_window_statistics
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.readings import filter_valid_event_time
from rotorlens.schemas import (
    LOG_POSITION_COLUMNS,
    READING_COLUMNS,
    columns,
    select_fields,
)
from rotorlens.sources.folders import Folder
from rotorlens.sources.scratch import materialize
from rotorlens.sources.stored import PartitionedTable

ARCHIVED = "archive"
NEW = "new"
CORRECTED = "corrected"

_MERGE_KEY = ("event_date", "turbine_id", "timestamp_text")
_ARCHIVE_SCHEMA = StructType(
    select_fields(
        schemas.TURBINE_SIGNALS, *READING_COLUMNS, "arrived_at", "reading_id"
    ).fields
    + columns(schemas.INTEGER, *LOG_POSITION_COLUMNS)
    + columns(schemas.TEXT, "origin")
    + columns(DateType(), "event_date")
)


class Archive:
    """Archive table that tracks each row's provenance, making merges idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            Folder(spark, path), _ARCHIVE_SCHEMA, "event_date"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def create(self, readings: DataFrame) -> "Archive":
        """Create the archive from typed readings if it does not already exist."""
        deduplicated_df = _deduplicate_by_key(_to_archive_schema(readings, ARCHIVED))
        self._table.folder.write_once(
            deduplicated_df.hint("rebalance", "event_date"), "event_date"
        )
        return self

    def merge(self, messages: DataFrame) -> "Archive":
        """Upsert new readings and corrections from raw messages, rewriting only the affected date partitions."""
        incoming_df, dates_df = _materialize_with_dates(
            _to_archive_schema(decode_readings(messages), NEW)
        )
        self._table.replace(
            _deduplicate_by_key(
                self._table.partitions_touched_by(dates_df).unionByName(incoming_df)
            )
        )
        return self


def store_window_statistics(readings: DataFrame, path: str) -> DataFrame:
    """Incrementally update a date-partitioned table of ten-minute statistics per turbine, and return the full table.

    Late data can arrive for existing partitions, so the required input columns are retained in the table's
    `_readings` directory and each affected date is recomputed in full. Readings may be split across calls in any
    way, and may be redelivered. Once a date's `_readings` partition has expired, that date can no longer be updated.
    """
    table_dir = Folder(readings.sparkSession, path)
    cols = (
        "reading_id",
        "turbine_id",
        "timestamp_text",
        *MAIN_SIGNALS,
        utc_date("event_time").alias("window_date"),
    )
    incoming_df = filter_valid_event_time(
        readings.where(all_not_null("turbine_id"))
    ).select(*cols)
    dates_df = materialize(incoming_df.select("window_date").distinct())
    source = PartitionedTable(
        table_dir / "_readings", incoming_df.schema, "window_date"
    )
    existing_df = source.partitions_touched_by(dates_df)
    if (
        expired := source.names_touched_by(dates_df)
        .intersection(table_dir.names())
        .difference(source.folder.names())
    ):
        raise ValueError(
            f"{path} no longer has the readings behind {sorted(expired)}; leave those dates out"
        )
    source.replace(
        existing_df.unionByName(
            incoming_df.join(existing_df, "reading_id", "left_anti")
        )
    )

    stats_df = compute_window_statistics(source.partitions_touched_by(dates_df))
    stats_df = stats_df.withColumn("window_date", utc_date("window_start"))
    target = PartitionedTable(table_dir, stats_df.schema, "window_date")
    return target.replace(stats_df.hint("rebalance", "window_date")).read()


def _to_archive_schema(readings: DataFrame, origin: str) -> DataFrame:
    valid_df = filter_valid_event_time(readings.where(all_not_null("turbine_id")))
    return valid_df.withColumns(
        {"origin": lit(origin), "event_date": utc_date("event_time")}
    ).to(_ARCHIVE_SCHEMA)


def _materialize_with_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` and return it along with its distinct event dates as strings.

    The dates are collected by an observation during the write to avoid an extra scan.
    """
    observation = Observation()
    table = materialize(
        df.observe(
            observation, collect_set("event_date").cast("array<string>").alias("dates")
        )
    )
    dates = explode(lit(observation.get.get("dates", []))).alias("event_date")
    return table, df.sparkSession.range(1, numPartitions=1).select(dates)


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per merge key, preferring messages over archived rows, then the latest arrival."""
    order_cols = ("arrived_at", *LOG_POSITION_COLUMNS, "reading_id")
    value_cols = (
        name
        for name in _ARCHIVE_SCHEMA.names
        if name not in (*_MERGE_KEY, *order_cols, "origin")
    )
    sort_key = struct(
        (col("origin") != ARCHIVED).alias("is_message"), *order_cols, *value_cols
    )
    was_archived = bool_or(col("origin") != NEW)
    merged_df = df.groupBy(*_MERGE_KEY).agg(
        F.max(sort_key).alias("winner"), was_archived.alias("was_archived")
    )
    origin = (
        when(~col("winner.is_message"), ARCHIVED)
        .when(col("was_archived"), CORRECTED)
        .otherwise(NEW)
    )
    return merged_df.select(*_MERGE_KEY, "winner.*", origin.alias("origin")).select(
        *_ARCHIVE_SCHEMA.names
    )
