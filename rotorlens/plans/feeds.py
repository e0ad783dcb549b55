"""End-to-end queries that produce the four feeds from raw messages or the archive."""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from rotorlens.functions import payloads
from rotorlens.functions.rules import (
    AlertRule,
    PythonRule,
    SeverityRule,
    register_rules,
)
from rotorlens.functions.times import window_start
from rotorlens.jobs.backfill import backfill
from rotorlens.operators.feeds import (
    ALERTS,
    ASSETS,
    CONDITION,
    FEEDS,
    POWER_GRID,
    build_feeds,
)
from rotorlens.operators.power_grid import WINDOW_SECONDS
from rotorlens.plans import replay
from rotorlens.schemas import MAINTENANCE, SIGNALS_TOPIC
from rotorlens.sources.message_log import MessageLog
from rotorlens.sources.scratch import get_persistent_path, new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.feeds import run_feeds, run_feeds_on_table, start_feed
from rotorlens.streaming.job import Job

# Spark config key for the `host:port` of the Kafka broker used by `live_broker_feeds`.
BROKER_SETTING = "spark.rotorlens.broker"


def condition_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw message as normal, warning or critical; return the published feed."""
    return start_feed(
        replay.create_full_log_job(Tables(spark, data_dir)), CONDITION
    ).finish()


def asset_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every reading of a turbine that is not running; return the published feed."""
    return start_feed(
        replay.create_full_log_job(Tables(spark, data_dir)), ASSETS
    ).finish()


def power_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per farm in 30-second processing-time windows; return the published feed."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    return start_feed(job, POWER_GRID).finish()


def vibration_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every raw reading that triggers the vibration rule; return the published feed."""
    return start_feed(
        replay.create_full_log_job(Tables(spark, data_dir)), ALERTS
    ).finish()


def fan_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four feeds concurrently on one log, and count output messages per topic and farm."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    outputs = run_feeds(job)
    return (
        _union_feeds(outputs, "farm_id")
        .groupBy("topic", "farm_id")
        .agg(count("*").alias("messages"))
    )


def finite_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a new log, run the four feeds through the final window, and count their output."""
    tables = Tables(spark, data_dir)
    outputs = run_feeds_on_table(
        replay.create_job(tables, MessageLog(spark, new_scratch_path(spark, "log"))),
        tables.readings,
    )
    grouped_messages = _union_feeds(
        outputs, "farm_id", "turbine_count", "window_end"
    ).groupBy("topic", "farm_id")
    last_window_end = F.max("window_end").alias("last_window_end")
    return grouped_messages.agg(
        count("*").alias("messages"), _readings_per_message(), last_window_end
    )


def user_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live feeds with custom severity thresholds, a Python alert rule and sliding windows; count their output.

    Demonstrates the `--rule`, `--window`, `--slide` and four threshold options of `python -m rotorlens feeds`.
    """

    def exceeds_alert_thresholds(
        turbine_id: str, vibration: float, temperature: float, status: str
    ) -> bool:
        return status != MAINTENANCE and (vibration > 5 or temperature > 65)

    severity_rule = SeverityRule(
        warning_vibration=math.inf,
        warning_temperature=70,
        critical_vibration=5,
        critical_temperature=math.inf,
    )
    feeds = build_feeds(
        severity_rule, exceeds_alert_thresholds, window_seconds=120, slide_seconds=30
    )
    outputs = run_feeds(
        replay.create_full_log_job(Tables(spark, data_dir)),
        [feed for feed in feeds if feed is not ASSETS],
    )
    group_keys = ("farm_id", "turbine_id", "severity", "window_start")
    return (
        _union_feeds(outputs, *group_keys, "turbine_count")
        .groupBy("topic", *group_keys)
        .agg(_readings_per_message())
    )


def crash_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a stateless and a windowed feed halfway, restart them on the backlog, and compare their output.

    The window still open at shutdown is restored from the checkpoint. No records were lost or duplicated if `graded`
    equals `turbine_count` in every row.
    """
    tables = Tables(spark, data_dir)
    first_half, second_half = replay.split_at_arrival_midpoint(tables.messages)
    with replay.temporary_log(tables) as log:
        job = replay.create_job(tables, log)
        feeds = (CONDITION, POWER_GRID)
        log.append(first_half)
        run_feeds(job, feeds)
        log.append(second_half, close=True)
        run_feeds(job, feeds)
        # Restarting with no new input must not produce additional output.
        outputs = run_feeds(job, feeds)

    condition_df = outputs[CONDITION.topic].where(col("original_ts").isNotNull())
    window_col = window_start("processed_at", WINDOW_SECONDS).alias("window_start")
    condition_counts = condition_df.groupBy(
        struct("farm_id", window_col).alias("key")
    ).agg(count("*").alias("graded"))
    power_df = outputs[POWER_GRID.topic].withColumn(
        "key", struct("farm_id", "window_start")
    )
    joined_df = power_df.join(condition_counts, "key", "left").fillna(0, ["graded"])
    return joined_df.select(
        "farm_id", "window_start", "total_power_kw", "turbine_count", "graded"
    )


def live_broker_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four feeds on wall-clock time until they have caught up, and count the messages per topic.

    The feeds read from and write to the Kafka broker in `spark.rotorlens.broker`, publish the final power-grid window,
    and checkpoint their offsets under `spark.checkpoint.dir` so the next call resumes from there. If no broker is set,
    this is a dry run using the stored log and file sinks. The `transport` column indicates which mode was used.
    """
    broker = spark.conf.get(BROKER_SETTING, None)
    if broker:
        checkpoint_path = get_persistent_path(
            spark, f"feeds-{quote(broker).replace('%', '-')}"
        )
        job = Job(
            spark,
            f"kafka://{broker}/{SIGNALS_TOPIC}",
            f"kafka://{broker}",
            checkpoint_path,
        )
    else:
        job = replay.create_full_log_job(Tables(spark, data_dir))
    messages = _union_feeds(run_feeds(replace(job, real_clock=True)), "farm_id")
    counts = messages.groupBy("topic").agg(
        count("*").alias("messages"), count_distinct("farm_id").alias("farms")
    )
    return counts.withColumn("transport", lit("kafka" if broker else "folders"))


def backfill_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four feeds from the full archive into date-partitioned tables, and count the rows written."""
    backfilled_df = _union_feeds(
        backfill(Tables(spark, data_dir).readings, new_scratch_path(spark, "feeds")),
        "arrival_date",
    )
    return backfilled_df.groupBy("topic", "arrival_date").agg(
        count("*").alias("row_count")
    )


def condition_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition-monitoring feed's rows for the whole archive."""
    return CONDITION.rows(Tables(spark, data_dir).readings)


def asset_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asset-events feed over the full archive."""
    return ASSETS.rows(Tables(spark, data_dir).readings)


def power_grid_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power-grid feed over the full archive, using arrival time as processing time."""
    return POWER_GRID.rows(Tables(spark, data_dir).readings)


def vibration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alerts feed over the full archive."""
    return ALERTS.rows(Tables(spark, data_dir).readings)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four feeds over the full archive and serialize them as JSON messages by topic for republishing."""
    readings = Tables(spark, data_dir).readings
    payloads_by_topic = {
        feed.topic: feed.rows(readings).select(
            payloads.encode_json(*feed.schema.names).alias("payload")
        )
        for feed in FEEDS
    }
    return _union_feeds(payloads_by_topic, "payload")


def custom_rule_alerts(
    spark: SparkSession, data_dir: str, rule: PythonRule | None = None
) -> DataFrame:
    """Compute alerts over the archive with a Python rule, defaulting to the Python version of the built-in rule."""
    return ALERTS.using(rule=rule or AlertRule().as_python()).rows(
        Tables(spark, data_dir).readings
    )


def named_rules_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the severity and alert rules as SQL functions, and cross-tabulate their results per farm."""
    register_rules(spark)
    Tables(spark, data_dir).readings.createOrReplaceTempView("turbine_readings")
    return spark.sql("""
        SELECT farm_id, severity, is_alert, count(*) AS readings
        FROM (
            SELECT farm_id,
                   reading_severity(nacelle_vibration_mm_s, bearing_temp_celsius) AS severity,
                   is_vibration_alert(turbine_id, nacelle_vibration_mm_s, bearing_temp_celsius, status) AS is_alert
            FROM turbine_readings
        )
        GROUP BY farm_id, severity, is_alert
        """)


def _union_feeds(feeds_by_topic: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the feeds and select `topic` plus the given columns, filling missing columns with null."""
    tagged_dfs = (
        df.withColumn("topic", lit(topic)) for topic, df in feeds_by_topic.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    ).select("topic", *columns)


def _readings_per_message() -> Column:
    """Sum the source readings, counting `turbine_count` per power-grid message and one for any other message."""
    return F.sum(coalesce("turbine_count", lit(1))).alias("readings")
