"""Acceptance checks and audits for stored topics. Each takes one topic's raw messages and scans them in full."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rotorlens import schemas
from rotorlens.functions.rules import SeverityRule, is_running
from rotorlens.operators.decoding import decode, is_missing_any_key, try_decode
from rotorlens.operators.grid import FREQUENCY_BAND
from rotorlens.scale.lookup import lookup_join
from rotorlens.schemas import (
    OIL_PRESSURE,
    LOG_POSITION_COLUMNS,
    ACTIVE_POWER,
    TEMPERATURE,
    VIBRATION,
    WIND_SPEED,
    select_fields,
)
from rotorlens.sources.scratch import checkpointed

# Required message keys for each topic.
REQUIRED_KEYS = {
    schemas.SIGNALS_TOPIC: (
        "turbine_id",
        "farm_id",
        ACTIVE_POWER,
        WIND_SPEED,
        VIBRATION,
        TEMPERATURE,
    ),
    schemas.CONDITION_TOPIC: (
        "turbine_id",
        "farm_id",
        VIBRATION,
        TEMPERATURE,
        OIL_PRESSURE,
        "severity",
        "original_status",
    ),
    schemas.ALERTS_TOPIC: ("turbine_id", VIBRATION, TEMPERATURE),
    schemas.POWER_TOPIC: (
        "farm_id",
        "window_start",
        "window_end",
        "total_power_kw",
        "avg_power_kw",
        "avg_wind_speed",
        "turbine_count",
        "running_count",
    ),
}

# Minimum number of partitions and of distinct sources (turbines or farms) in a healthy deployment.
MIN_PARTITIONS = 3
MIN_SOURCES = 2

# An alert is valid only if vibration (mm/s) or temperature (°C) exceeds its threshold.
ELEVATED_VIBRATION = 2.5
ELEVATED_TEMPERATURE = 60.0


@dataclass(frozen=True)
class Acceptance:
    """Acceptance check results: one row per `check_name`, with the `observed` value and a `passed` flag."""

    checks: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.checks.where(~col("passed")).isEmpty()


def verify_signal_topic(messages: DataFrame) -> Acceptance:
    """Check that the raw topic has enough partitions and every message parses with the required fields."""
    required_keys = REQUIRED_KEYS[schemas.SIGNALS_TOPIC]
    is_parsed = col("parsed")
    missing_reading_fields = is_missing_any_key("turbine_id", ACTIVE_POWER)
    return _run_checks(
        try_decode(messages, select_fields(schemas.READING, *required_keys)),
        partitions=_expect_at_least(MIN_PARTITIONS, count_distinct("partition_id")),
        parses=_expect_no_violations(~is_parsed),
        reading_fields=_expect_no_violations(is_parsed & missing_reading_fields),
        farm_fields=_expect_no_violations(
            is_parsed & ~missing_reading_fields & is_missing_any_key(*required_keys)
        ),
    )


def verify_condition_feed(
    messages: DataFrame, rule: SeverityRule = SeverityRule()
) -> Acceptance:
    """Check that the condition feed has complete messages with the correct severity from multiple turbines."""
    required_keys = REQUIRED_KEYS[schemas.CONDITION_TOPIC]
    severity_mismatch = ~col("severity").eqNullSafe(rule.column())
    return _run_checks(
        decode(messages, select_fields(schemas.CONDITION_FEED, *required_keys)),
        messages=_expect_at_least(1, F.count("*")),
        required_fields=_expect_no_violations(is_missing_any_key(*required_keys)),
        severity=_expect_no_violations(
            severity_mismatch & ~is_missing_any_key("severity", VIBRATION, TEMPERATURE)
        ),
        turbines=_expect_at_least(MIN_SOURCES, count_distinct("turbine_id")),
    )


def verify_alert_feed(messages: DataFrame, fleet: DataFrame) -> Acceptance:
    """Check that alerts are complete, show elevated values, and include a turbine with known bearing degradation."""
    required_keys = REQUIRED_KEYS[schemas.ALERTS_TOPIC]
    alerts = decode(messages, select_fields(schemas.ALERTS_FEED, *required_keys))
    alerts = alerts.withColumn("incomplete", is_missing_any_key(*required_keys))
    degraded_turbines = fleet.where("bearing_degradation").select(
        "turbine_id", "bearing_degradation"
    )
    return _run_checks(
        lookup_join(alerts, degraded_turbines, ["turbine_id"], "left"),
        messages=_expect_at_least(1, F.count("*")),
        required_fields=_expect_no_violations(col("incomplete")),
        elevated=_expect_no_violations(_is_not_elevated()),
        degraded_source=_expect_at_least(1, count_if("bearing_degradation")),
    )


def verify_power_feed(
    messages: DataFrame, band: tuple[float, float] = FREQUENCY_BAND
) -> Acceptance:
    """Check that the power feed has complete, consistent messages from multiple farms, with frequency in `band`."""
    required_keys = REQUIRED_KEYS[schemas.POWER_TOPIC]
    return _run_checks(
        decode(
            messages,
            select_fields(schemas.POWER_FEED, *required_keys, "avg_grid_freq_hz"),
        ),
        messages=_expect_at_least(1, F.count("*")),
        required_fields=_expect_no_violations(is_missing_any_key(*required_keys)),
        positive_count=_expect_no_violations(_is_empty_window()),
        total_matches=_expect_no_violations(_has_total_mismatch()),
        frequency=_expect_no_violations(_is_frequency_out_of_range(*band)),
        farms=_expect_at_least(MIN_SOURCES, count_distinct("farm_id")),
    )


def find_violations(messages: DataFrame) -> DataFrame:
    """Return one row per message and violated data quality rule. Messages may come from any `topic`."""
    rules = {
        "not_elevated": (schemas.ALERTS_TOPIC, _is_not_elevated()),
        "running": (schemas.ASSET_TOPIC, is_running()),
        "empty_window": (schemas.POWER_TOPIC, _is_empty_window()),
        "total_mismatch": (schemas.POWER_TOPIC, _has_total_mismatch()),
        "frequency": (schemas.POWER_TOPIC, _is_frequency_out_of_range(*FREQUENCY_BAND)),
    }
    schema = StructType(
        select_fields(
            schemas.ALERTS_FEED, "farm_id", "status", VIBRATION, TEMPERATURE
        ).fields
        + select_fields(
            schemas.POWER_FEED,
            "total_power_kw",
            "avg_power_kw",
            "avg_grid_freq_hz",
            "turbine_count",
        ).fields
    )
    decoded = decode(
        messages.where(
            col("topic").isin(sorted({topic for topic, _ in rules.values()}))
        ),
        schema,
    )
    violations = (
        when((col("topic") == topic) & condition, name)
        for name, (topic, condition) in rules.items()
    )
    exploded = decoded.select(
        "topic",
        *LOG_POSITION_COLUMNS,
        explode(array(*violations)).alias("rule_name"),
        "farm_id",
    )
    return exploded.where(col("rule_name").isNotNull())


def audit_severity(
    messages: DataFrame, rule: SeverityRule = SeverityRule()
) -> DataFrame:
    """Count messages for each combination of stored and recomputed severity."""
    decoded = decode(
        messages,
        select_fields(schemas.CONDITION_FEED, "severity", VIBRATION, TEMPERATURE),
    )
    grouped = decoded.groupBy(
        col("severity").alias("stored_severity"),
        rule.column().alias("expected_severity"),
    )
    is_match = col("stored_severity").eqNullSafe(col("expected_severity"))
    return grouped.agg(F.count("*").alias("messages")).withColumn("agrees", is_match)


def compute_alert_share(messages: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compute each turbine's alert count, share and rank, and add the registry's bearing degradation flag.

    Ranks are computed over the distinct counts, since n alerts produce at most sqrt(2n) of them.
    """
    alerts = decode(messages, select_fields(schemas.ALERTS_FEED, "turbine_id"))
    alert_counts = checkpointed(
        alerts.groupBy("turbine_id").agg(F.count("*").alias("alerts"))
    )
    rank_window = Window.orderBy(desc("alerts"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_lookup = (
        alert_counts.groupBy("alerts")
        .agg(F.count("*").alias("turbines"))
        .select(
            "alerts",
            (
                col("alerts")
                / F.sum(col("alerts") * col("turbines")).over(unbounded_window)
            ).alias("share"),
            (F.sum("turbines").over(rank_window) - col("turbines") + 1).alias(
                "alert_rank"
            ),
        )
    )
    ranked = alert_counts.join(broadcast(rank_lookup), "alerts")
    return ranked.join(
        fleet.select("turbine_id", "bearing_degradation"), "turbine_id", "left"
    )


def _is_not_elevated() -> Column:
    is_elevated = (col(VIBRATION) > ELEVATED_VIBRATION) | (
        col(TEMPERATURE) > ELEVATED_TEMPERATURE
    )
    return ~coalesce(is_elevated, lit(False))


def _is_empty_window() -> Column:
    return col("turbine_count") <= 0


def _has_total_mismatch() -> Column:
    """Check whether the total differs from mean * count by at least 20% plus 1 kW.

    Uses decimal arithmetic, falling back to floating point if a value overflows its decimal type.
    """

    def is_mismatch(total: Column, mean: Column, count: Column) -> Column:
        return 5 * F.abs(total - mean * count) >= mean * count + 5

    total = col("total_power_kw")
    mean = col("avg_power_kw")
    count = col("turbine_count")
    decimal_mismatch = is_mismatch(
        total.try_cast("decimal(30,11)"),
        mean.try_cast("decimal(18,9)"),
        count.try_cast("decimal(14,2)"),
    )
    return (count > 0) & coalesce(decimal_mismatch, is_mismatch(total, mean, count))


def _is_frequency_out_of_range(low: float, high: float) -> Column:
    return (col("avg_grid_freq_hz") <= low) | (col("avg_grid_freq_hz") >= high)


def _expect_at_least(minimum: int, observed: Column) -> tuple[Column, Column]:
    return observed, observed >= minimum


def _expect_no_violations(is_violation: Column) -> tuple[Column, Column]:
    return count_if(is_violation), count_if(is_violation) == 0


def _run_checks(decoded: DataFrame, /, **checks: tuple[Column, Column]) -> Acceptance:
    """Run all checks in one pass and checkpoint the small result so that reading it does not rescan the input."""
    check_structs = (
        struct(
            lit(name).alias("check_name"),
            observed.alias("observed"),
            passed.alias("passed"),
        )
        for name, (observed, passed) in checks.items()
    )
    return Acceptance(
        checkpointed(
            decoded.agg(array(*check_structs).alias("checks")).select(inline("checks"))
        )
    )
