"""Severity trends and alert threshold backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.rules import (
    CRITICAL,
    NORMAL,
    SEVERITIES,
    AlertRule,
    SeverityRule,
    is_in_service,
)
from rotorlens.functions.times import HOUR, add_seconds, window_start
from rotorlens.operators.fleet import registered
from rotorlens.operators.readings import (
    deduplicate_and_partition_with_event_time,
    build_timeline,
    with_hold_duration,
)
from rotorlens.scale.series import count_if, lowest, total
from rotorlens.schemas import TEMPERATURE, VIBRATION

CANDIDATE_THRESHOLDS = (3.0, 3.5, 4.0, 4.5, 5.0, 6.0)


def aggregate_severity_by_hour(
    readings: DataFrame, rule: SeverityRule = SeverityRule()
) -> DataFrame:
    """Compute each turbine's hourly counts by severity, worst severity and hour-over-hour change in critical count."""
    hour_start = window_start("event_time", HOUR).alias("hour_start")
    classified = deduplicate_and_partition_with_event_time(
        "turbine_id",
        readings.where(all_not_null("turbine_id")),
        hour_start,
        rule.column().alias("severity"),
    )
    counts = (
        F.count_if(col("severity") == severity).alias(f"{severity}_count")
        for severity in SEVERITIES
    )
    hourly = classified.agg(*counts, by=["hour_start"]).rows
    worst_severity = coalesce(
        *(
            when(col(f"{severity}_count") > 0, severity)
            for severity in reversed(SEVERITIES)
        )
    )
    turbine_window = Window.partitionBy("turbine_id").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(turbine_window) == add_seconds(
        "hour_start", -HOUR
    )
    critical_change = when(
        is_consecutive,
        col("critical_count") - lag("critical_count").over(turbine_window),
    )
    return hourly.withColumns(
        {"worst_severity": worst_severity, "critical_change": critical_change}
    )


def detect_escalations(
    readings: DataFrame, rule: SeverityRule = SeverityRule()
) -> DataFrame:
    """Find runs of abnormal readings that escalated from warning to critical, and how early the warnings began."""
    is_normal = col("severity") == NORMAL
    is_critical = col("severity") == CRITICAL
    timeline = build_timeline(readings, rule.column().alias("severity"))
    abnormal = timeline.so_far(
        run=count_if(is_normal), position=count_if(~is_normal)
    ).rows.where(~is_normal)
    runs = abnormal.groupBy("turbine_id", "run").agg(
        min_by("reading_id", "position").alias("first_reading_id"),
        F.min("event_time").alias("warned_at"),
        F.min(when(is_critical, col("event_time"))).alias("critical_at"),
        (F.min(when(is_critical, col("position"))) - F.min("position")).alias(
            "warnings_before"
        ),
        count("*").alias("readings"),
    )
    escalated = runs.where(col("warnings_before") > 0)
    return escalated.select(
        "first_reading_id",
        "turbine_id",
        "warned_at",
        "critical_at",
        "warnings_before",
        "readings",
    )


def sustained_overheating(
    readings: DataFrame,
    limit: float = SeverityRule.warning_temperature,
    alarm_threshold: int = 600,
) -> DataFrame:
    """Compute each turbine's cumulative degree-seconds above `limit`. Cooler readings reduce the sum, floored at 0.

    This one-sided CUSUM equals the running sum minus its running minimum (at most 0), so no iteration is needed.
    """
    excess_degrees = col(TEMPERATURE).try_cast("decimal(30,15)") - lit(limit).cast(
        "decimal(30,15)"
    )
    hold_seconds = (col("held_ms").cast("decimal(5,0)") / 1_000).cast("decimal(5,3)")
    timeline = with_hold_duration(
        build_timeline(readings.where(all_not_null(TEMPERATURE)), TEMPERATURE)
    )
    running_sums = (
        timeline.so_far(balance=total(excess_degrees * hold_seconds))
        .so_far(low_point=lowest("balance"))
        .rows
    )
    heat = col("balance") - least("low_point", lit(0))
    return running_sums.groupBy("turbine_id").agg(
        F.max(heat).cast("double").alias("peak_heat"),
        F.max(when(col("next_time").isNull(), heat)).cast("double").alias("final_heat"),
        F.min(when(heat > alarm_threshold, col("event_time"))).alias("alarm_at"),
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `bearing_fault` for each reviewed reading as `label`."""
    labelled_reviews = reviews.where(all_not_null("bearing_fault"))
    latest_label = max_by("bearing_fault", struct("reviewed_at", "review_id"))
    return labelled_reviews.groupBy("reading_id").agg(latest_label.alias("label"))


def backtest_thresholds(
    readings: DataFrame,
    fleet: DataFrame,
    reviews: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Evaluate candidate vibration thresholds against analyst labels.

    Returns counts of alerts, true positives, false positives and false negatives per site type and threshold.
    """
    in_service = registered(readings.where(is_in_service()), fleet, "site_type")
    deduplicated = in_service.select(
        "reading_id", "site_type", VIBRATION, TEMPERATURE
    ).dropDuplicates(["reading_id"])
    labelled = deduplicated.join(get_latest_labels(reviews), "reading_id", "left")
    label = col("label")
    threshold_metrics = []
    for threshold in thresholds:
        is_alert = rule.exceeds(threshold)
        conditions = {
            "alerts": is_alert,
            "confirmed": is_alert & label,
            "false_alarms": is_alert & ~label,
            "missed": ~is_alert & label,
        }
        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        threshold_metrics.append(
            struct(lit(float(threshold)).alias("vibration_limit"), *counts)
        )
    site_metrics = labelled.groupBy("site_type").agg(
        array(*threshold_metrics).alias("outcomes")
    )
    return site_metrics.select("site_type", inline("outcomes"))
