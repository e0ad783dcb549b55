"""Streaming jobs built on Spark's stateful window aggregations, which partially aggregate before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    session_window,
    struct,
    when,
)

from rotorlens.functions.measurements import SensorRanges, is_plausible, all_not_null
from rotorlens.functions.rules import AlertRule
from rotorlens.functions.times import HOUR, MINUTE, add_seconds
from rotorlens.operators import power_grid
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.lateness import WATERMARK_DELAY_SECONDS
from rotorlens.operators.power_grid import WINDOW_SECONDS, time_window
from rotorlens.operators.readings import filter_valid_event_time, with_event_time
from rotorlens.scale.sizing import get_rows_per_task
from rotorlens.schemas import (
    ARRIVAL_ORDER,
    LOG_POSITION_COLUMNS,
    ACTIVE_POWER,
    VIBRATION,
)
from rotorlens.streaming.in_order import ONE_SPAN_PER_BATCH, ArrivalOrderedStream
from rotorlens.streaming.job import Job, RunningJob

# The next span's micro-batch applies the new watermark, so a no-data micro-batch in between is unnecessary.
_ONE_BATCH_PER_SPAN_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Approximate bytes of staged files per row sorted during deduplication: each compressed reading yields two rows.
_STAGED_BYTES_PER_SORTED_ROW = 8


def start_event_time_statistics(
    job: Job,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> RunningJob:
    """Append each farm's event-time window once event time is `delay_seconds` past its end, and evict its state.

    The watermark advances between the job's arrival-time spans, so a late reading still counts if it arrives in the
    same span as the reading that closes its window.
    """

    def select_timestamped_readings(messages: DataFrame) -> DataFrame:
        readings = filter_valid_event_time(
            decode_readings(messages, *power_grid.INPUT_COLUMNS)
        )
        return readings.select(
            "arrived_at", "event_time", *power_grid.INPUT_COLUMNS
        ).drop("timestamp_text")

    stream = ArrivalOrderedStream(
        job, select_timestamped_readings, tasks=ONE_SPAN_PER_BATCH, flushes=True
    )
    readings = stream.rows.withWatermark("event_time", f"{delay_seconds} seconds")
    statistics = power_grid.compute_sliding_statistics(
        readings, "event_time", window_seconds, slide_seconds or window_seconds
    )
    return stream.append(statistics, _ONE_BATCH_PER_SPAN_SETTINGS)


def start_network_power(
    job: Job,
    fleet: DataFrame,
    ranges: SensorRanges,
    window_seconds: int = WINDOW_SECONDS,
) -> RunningJob:
    """Append each site type's actual power output per window, computed as the sum of its turbines' mean power."""

    def select_valid_readings(messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages, "turbine_id", ACTIVE_POWER).select(
            "arrived_at", "turbine_id", ACTIVE_POWER
        )
        return readings.where(
            all_not_null("turbine_id") & is_plausible(ACTIVE_POWER, ranges)
        )

    stream = ArrivalOrderedStream(
        job, select_valid_readings, "0 seconds", window_seconds
    )
    turbine_means = stream.rows.groupBy(
        "turbine_id", time_window("arrived_at", window_seconds)
    ).agg(avg(ACTIVE_POWER).alias("mean_kw"))
    registered = turbine_means.join(fleet, "turbine_id")
    site_totals = registered.groupBy("site_type", "window").agg(
        count("*").alias("turbines"),
        F.sum("mean_kw").alias("output_kw"),
        F.sum("rated_power_kw").alias("capacity_kw"),
    )
    window_start = col("window.start").alias("window_start")
    return stream.append(
        site_totals.select(
            "site_type", window_start, "turbines", "output_kw", "capacity_kw"
        )
    )


def start_alert_incidents(
    job: Job, rule: AlertRule = AlertRule(), gap_seconds: int = MINUTE
) -> RunningJob:
    """Append each turbine's incidents: sessions of alerts with at most `gap_seconds` between consecutive alerts.

    The watermark delay is one millisecond because an alert arriving exactly at the gap limit still joins the session.
    """

    def select_alerts(messages: DataFrame) -> DataFrame:
        readings = decode_readings(messages, *AlertRule.INPUT_COLUMNS)
        return readings.where(all_not_null("turbine_id") & rule.column()).select(
            "arrived_at", "turbine_id", VIBRATION
        )

    stream = ArrivalOrderedStream(job, select_alerts, "1 millisecond")
    incidents = stream.rows.groupBy(
        "turbine_id", session_window("arrived_at", f"{gap_seconds} seconds")
    ).agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("last_alert_at"),
        count("*").alias("alerts"),
        F.max(VIBRATION).alias("peak_vibration"),
    )
    return stream.append(
        incidents.drop("session_window"), _LOCAL_SESSION_MERGE_SETTINGS
    )


def start_deduplication(
    job: Job,
    columns: tuple[str, ...] = (ACTIVE_POWER, VIBRATION),
    lookback_seconds: int = HOUR,
) -> RunningJob:
    """Deduplicate readings by turbine and timestamp text, appending the first arrival with the given columns.

    `dropDuplicatesWithinWatermark` keeps an arbitrary duplicate from a micro-batch rather than the first, so this
    tracks the earliest arrival per key in sliding windows that overlap by half. A reading is evaluated in the window
    whose second half contains it, and is emitted if it is that window's earliest and arrived in this micro-batch.
    Readings without a turbine or event time each get a unique key. Partial aggregation removes very few rows, so
    micro-batches are limited to what the tasks can sort.
    """

    def select_keyed_readings(messages: DataFrame) -> DataFrame:
        readings = with_event_time(
            decode_readings(messages, "turbine_id", "timestamp_text", *columns)
        )
        return readings.withColumn(
            "is_known", all_not_null("turbine_id", "event_time")
        ).drop("message_key", "event_time")

    task_bytes = get_rows_per_task(job.spark) * _STAGED_BYTES_PER_SORTED_ROW
    stream = ArrivalOrderedStream(
        job,
        select_keyed_readings,
        "0 seconds",
        tasks=job.state_partitions,
        task_bytes=task_bytes,
    )
    readings = stream.rows.withColumn("batch_time", current_timestamp())
    fallback_key = when(~col("is_known"), struct(*LOG_POSITION_COLUMNS))
    dedup_window = time_window("arrived_at", 2 * lookback_seconds, lookback_seconds)
    arrival = struct(*ARRIVAL_ORDER, "batch_time", *columns)
    earliest = readings.groupBy(
        "turbine_id", "timestamp_text", fallback_key, dedup_window
    ).agg(F.min(arrival).alias("first"))
    in_current_batch = col("first.batch_time") == current_timestamp()
    in_second_half = col("first.arrived_at") >= add_seconds(
        "window.start", lookback_seconds
    )
    deduplicated = earliest.where(in_current_batch & in_second_half).select(
        "turbine_id", "timestamp_text", "first.*"
    )
    deduplicated = deduplicated.select(
        *LOG_POSITION_COLUMNS, "turbine_id", "timestamp_text", *columns
    )
    sink = job.sink_folder

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = sink / f"batch={batch_id}"
        if batch_folder.exists():
            # The output was written before a crash, but the batch must be recomputed to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_folder.write_once(batch_df)

    writer = deduplicated.writeStream.outputMode("update").foreachBatch(write_batch)
    return stream.launch(
        writer,
        lambda: sink.read(deduplicated.schema).select(*deduplicated.columns),
        _ROCKSDB_STATE_SETTINGS,
    )
