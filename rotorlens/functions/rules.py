"""Severity and alert rules, each defined once as a SQL expression shared by the DataFrame API and Spark SQL.

Both expect non-finite measurements to be null already.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, udf

from rotorlens.schemas import MAINTENANCE, RUNNING, TEMPERATURE, VIBRATION

NORMAL, WARNING, CRITICAL = SEVERITIES = ("normal", "warning", "critical")

# A user-defined alert rule: (turbine id, vibration, temperature, status) -> whether to alert.
PythonRule = Callable[[str, float, float, str], bool]


@dataclass(frozen=True)
class SeverityRule:
    """Classifies a reading by its vibration (mm/s) or bearing temperature (Celsius), whichever is more severe.

    Thresholds may be infinite.
    """

    warning_vibration: float = 5.0
    warning_temperature: float = 60.0
    critical_vibration: float = 10.0
    critical_temperature: float = 75.0

    def sql(self) -> str:
        thresholds = (
            (CRITICAL, self.critical_vibration, self.critical_temperature),
            (WARNING, self.warning_vibration, self.warning_temperature),
        )
        when_clauses = " ".join(
            f"WHEN {VIBRATION} > double('{vibration}') OR {TEMPERATURE} > double('{temperature}') THEN '{severity}'"
            for severity, vibration, temperature in thresholds
        )
        return f"CASE {when_clauses} ELSE '{NORMAL}' END"

    def column(self) -> Column:
        """Return the reading's severity. If one signal is null, only the other is used."""
        return expr(self.sql())


@dataclass(frozen=True)
class AlertRule:
    """Alerts on high vibration (mm/s), or on elevated vibration with a high bearing temperature (Celsius).

    Offshore turbines, identified by their id prefix, have higher baseline vibration and use a higher threshold.
    """

    INPUT_COLUMNS = ("turbine_id", VIBRATION, TEMPERATURE, "status")

    offshore_prefix: str = "WTG-NA"
    offshore_vibration: float = 4.0
    onshore_vibration: float = 3.5
    raised_vibration: float = 3.0
    hot_temperature: float = 65.0

    def sql(self) -> str:
        prefix = self.offshore_prefix.replace("\\", "\\\\").replace("'", "\\'")
        site_limit = f"if(startswith(turbine_id, '{prefix}'), {self.offshore_vibration}D, {self.onshore_vibration}D)"
        return f"{self._exceeds_sql(site_limit)} AND status IS DISTINCT FROM '{MAINTENANCE}'"

    def column(self) -> Column:
        """Check whether the reading triggers an alert. Never null, and always false for turbines in maintenance."""
        return expr(self.sql())

    def exceeds(self, limit: float) -> Column:
        """Check whether the reading would trigger an alert at this vibration limit, ignoring site and status."""
        return expr(self._exceeds_sql(f"{limit}D"))

    def as_python(self) -> PythonRule:
        """Return the rule as a plain Python function, to wrap or to use as a template for custom rules."""
        prefix, offshore_limit, onshore_limit, hot_bearing_limit, temperature_limit = (
            astuple(self)
        )

        def should_alert(
            turbine_id: str, vibration: float, temperature: float, status: str
        ) -> bool:
            limits = [
                offshore_limit if turbine_id.startswith(prefix) else onshore_limit
            ]
            if temperature > temperature_limit:
                limits.append(hot_bearing_limit)
            return vibration > min(limits) and status != MAINTENANCE

        return should_alert

    def _exceeds_sql(self, limit: str) -> str:
        hot_bearing_limit = f"if({TEMPERATURE} > {self.hot_temperature}D, {self.raised_vibration}D, NULL)"
        return f"coalesce({VIBRATION} > least({limit}, {hot_bearing_limit}), false)"


def is_running() -> Column:
    """Check whether the reading's status is exactly `running`."""
    return col("status") == RUNNING


def is_in_service() -> Column:
    """Check that the reading's status is not `maintenance`. A null or unknown status counts as in service."""
    return ~col("status").eqNullSafe(MAINTENANCE)


def make_rule_udf(rule: PythonRule) -> Callable[..., Column]:
    """Wrap a custom rule in an Arrow-optimized UDF that returns false without calling it if any input is null."""

    def evaluate_rule(turbine_id, vibration, temperature, status):
        values = (turbine_id, vibration, temperature, status)
        return None not in values and bool(rule(*values))

    return udf(evaluate_rule, "boolean", useArrow=True)


def register_rules(
    spark: SparkSession,
    severity: SeverityRule = SeverityRule(),
    alert: AlertRule = AlertRule(),
    **custom_rules: PythonRule,
) -> None:
    """Register the rules as SQL functions in the session.

    `reading_severity(vibration, temperature)` and `is_vibration_alert(turbine_id, vibration, temperature,
    status)` are inlined into the calling query. Each extra keyword argument registers a Python UDF under that name.
    """
    signals = f"{VIBRATION} DOUBLE, {TEMPERATURE} DOUBLE"
    create = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{create} reading_severity({signals}) RETURNS STRING RETURN {severity.sql()}"
    )
    spark.sql(
        f"{create} is_vibration_alert(turbine_id STRING, {signals}, status STRING) RETURNS BOOLEAN RETURN {alert.sql()}"
    )
    for name, rule in custom_rules.items():
        spark.udf.register(name, make_rule_udf(rule))
