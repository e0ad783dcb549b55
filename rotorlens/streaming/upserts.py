"""Streaming jobs that upsert into a stored table. Neither depends on the order in which messages are processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, struct, unix_seconds

from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.rules import SeverityRule
from rotorlens.functions.times import HOUR
from rotorlens.operators import power_grid
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.readings import filter_valid_event_time
from rotorlens.schemas import (
    ARRIVAL_ORDER,
    ACTIVE_POWER,
    POWER_FEED,
    TEMPERATURE,
    VIBRATION,
)
from rotorlens.sources.stored import PartitionedTable, SnapshotTable
from rotorlens.streaming.job import Job, RunningJob


def start_turbine_state(job: Job, rule: SeverityRule = SeverityRule()) -> RunningJob:
    """Maintain each turbine's latest reading, its severity, and the total reading count.

    Nearly every turbine reports in every micro-batch, so each batch writes a full snapshot. The current table is the
    sink's highest `batch=N` folder.
    """
    signal_columns = ("status", ACTIVE_POWER, VIBRATION, TEMPERATURE)
    readings = filter_valid_event_time(
        decode_readings(
            job.messages(), "turbine_id", "farm_id", "timestamp_text", *signal_columns
        )
    )
    recency_order = (
        "event_time",
        *ARRIVAL_ORDER,
        "farm_id",
        *signal_columns,
        "severity",
    )
    classified = readings.where(all_not_null("turbine_id")).withColumn(
        "severity", rule.column()
    )
    updates = classified.select(
        "turbine_id", *recency_order, lit(1).cast("long").alias("readings")
    )
    table = SnapshotTable(job.sink_folder, updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged = (
            batch_df.unionByName(table.before(batch_id))
            .groupBy("turbine_id")
            .agg(
                F.max(struct(*recency_order)).alias("newest"),
                F.sum("readings").alias("readings"),
            )
        )
        table.save(merged.select("turbine_id", "newest.*", "readings"), batch_id)

    output_columns = (
        "turbine_id",
        "farm_id",
        "event_time",
        *signal_columns,
        "severity",
        "readings",
    )
    return job.launch(
        updates.writeStream.foreachBatch(upsert_batch),
        lambda: table.latest().select(*output_columns),
    )


def start_revised_statistics(
    job: Job, window_seconds: int = power_grid.WINDOW_SECONDS
) -> RunningJob:
    """Maintain event-time farm statistics, updating them for arbitrarily late readings.

    The stream is stateless. The table is partitioned by hour since the epoch and stores exact totals alongside the
    statistics, so a micro-batch overwrites only the affected partitions. Each partition records the last batch merged
    into it, which makes replays idempotent.
    """
    readings = filter_valid_event_time(
        decode_readings(job.messages(), *power_grid.INPUT_COLUMNS)
    )
    readings = readings.select("event_time", *power_grid.INPUT_COLUMNS).drop(
        "timestamp_text"
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        return power_grid.compute_window_totals(df, "event_time", window_seconds)

    def with_hour(totals: DataFrame) -> DataFrame:
        return totals.withColumn("hour", floor(unix_seconds("window.start") / HOUR))

    def to_table_rows(totals: DataFrame, batch_id: int) -> DataFrame:
        statistics = power_grid.statistics(totals, *totals.drop("farm_id").columns)
        return with_hour(
            statistics.withColumn("last_batch", lit(batch_id).cast("long"))
        )

    table = PartitionedTable(
        job.sink_folder,
        to_table_rows(compute_totals(readings), batch_id=0).schema,
        "hour",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = with_hour(compute_totals(batch_df)).persist()
        try:
            existing = table.partitions_touched_by(batch_totals)
            merged_hours = broadcast(
                existing.where(col("last_batch") == batch_id).select("hour").distinct()
            )
            totals = batch_totals.union(existing.select(*batch_totals.columns)).join(
                merged_hours, "hour", "left_anti"
            )
            table.replace(
                to_table_rows(power_grid.merge_totals(totals.drop("hour")), batch_id)
            )
        finally:
            batch_totals.unpersist()

    return job.launch(
        readings.writeStream.foreachBatch(upsert_batch),
        lambda: table.read().select(*POWER_FEED.names),
    )
