"""Event-time windows with an audit trail of late readings. Spark's built-in windows don't report which rows they drop."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rotorlens.functions.times import add_seconds, window_start
from rotorlens.operators import power_grid
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.lateness import WATERMARK_DELAY_SECONDS
from rotorlens.operators.readings import filter_valid_event_time
from rotorlens.schemas import POWER_FEED
from rotorlens.sources.stored import SnapshotTable
from rotorlens.streaming.in_order import ONE_SPAN_PER_BATCH, ArrivalOrderedStream
from rotorlens.streaming.job import Job, RunningJob


def _warn_late_readings(dropped: int) -> None:
    logging.getLogger(__name__).warning(
        "%d readings came after their window was published", dropped
    )


def start_audited_statistics(
    job: Job,
    window_seconds: int = power_grid.WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    on_dropped: Callable[[int], None] = _warn_late_readings,
) -> RunningJob:
    """Append each farm's closed windows to the sink's `windows` directory, and late readings to `late`.

    A window is closed and evicted from state at the end of the arrival span in which event time gets `delay_seconds`
    past the window end, or at the end of input. `on_dropped` is called with the late reading count of each micro-batch
    that has any. The job's result is an audit table: total `readings`, `counted` and `dropped` per farm and window.
    """
    ordered = ArrivalOrderedStream(
        job,
        lambda messages: filter_valid_event_time(
            decode_readings(messages, "turbine_id", *power_grid.INPUT_COLUMNS)
        ).drop("message_key"),
        tasks=ONE_SPAN_PER_BATCH,
        ends_with_mark=True,
    )
    windows_dir = job.sink_folder / "windows"
    late_dir = job.sink_folder / "late"
    totals_schema = power_grid.compute_window_totals(
        ordered.rows, "event_time", window_seconds
    ).schema.toNullable()
    open_windows = SnapshotTable(job.progress_folder / "open_windows", totals_schema)
    watermarks = SnapshotTable(job.progress_folder / "watermark", "watermark timestamp")
    event_window_start = window_start("event_time", window_seconds).alias(
        "window_start"
    )

    def is_window_closed(window_end: Column, watermark: DataFrame) -> Column:
        return coalesce(window_end <= watermark.scalar(), lit(False))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_late = is_window_closed(
            add_seconds(event_window_start, window_seconds), watermarks.before(batch_id)
        )
        dropped = (
            (late_dir / f"batch={batch_id}").write_once(batch.where(is_late)).count()
        )

        # The end-of-input marker has no event time, so fall back to its far-future arrival time.
        candidate_watermarks = batch.select(
            add_seconds(coalesce("event_time", "arrived_at"), -delay_seconds)
        )
        watermarks.save(
            watermarks.before(batch_id)
            .union(candidate_watermarks)
            .agg(F.max("watermark").alias("watermark")),
            batch_id,
        )

        batch_totals = power_grid.compute_window_totals(
            batch.where(~is_late), "event_time", window_seconds
        )
        totals = power_grid.merge_totals(
            batch_totals.unionByName(open_windows.before(batch_id))
        ).to(totals_schema)
        is_closed = is_window_closed(col("window.end"), watermarks.latest())
        (windows_dir / f"batch={batch_id}").write_once(
            power_grid.statistics(totals.where(is_closed))
        )
        open_windows.save(totals.where(~is_closed), batch_id)
        if dropped:
            on_dropped(dropped)

    def read_audit_counts() -> DataFrame:
        counted = windows_dir.read(POWER_FEED).select(
            "farm_id", "window_start", col("turbine_count").alias("counted")
        )
        dropped = late_dir.read(ordered.rows.schema).select(
            "farm_id", event_window_start, lit(1).alias("dropped")
        )
        combined = counted.unionByName(dropped, allowMissingColumns=True).fillna(
            0, ["counted", "dropped"]
        )
        return combined.groupBy("farm_id", "window_start").agg(
            F.sum(col("counted") + col("dropped")).alias("readings"),
            F.sum("counted").alias("counted"),
            F.sum("dropped").alias("dropped"),
        )

    return ordered.launch(
        ordered.rows.writeStream.foreachBatch(process_batch), read_audit_counts
    )
