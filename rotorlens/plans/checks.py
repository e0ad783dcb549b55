"""Acceptance checks and audits of stored topics. `python -m rotorlens verify` maps a check result to an exit status."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rotorlens.operators import feed_checks, message_audits
from rotorlens.schemas import ALERTS_TOPIC, CONDITION_TOPIC, POWER_TOPIC, SIGNALS_TOPIC
from rotorlens.sources.tables import Tables

_logger = logging.getLogger(__name__)


def verify_signal_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw log has enough partitions and contains only turbine readings."""
    return _report_acceptance(
        SIGNALS_TOPIC, feed_checks.verify_signal_topic(Tables(spark, data_dir).messages)
    )


def verify_condition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the condition feed is non-empty and has required fields, correct severities and multiple turbines."""
    messages = Tables(spark, data_dir).feed(CONDITION_TOPIC)
    return _report_acceptance(
        CONDITION_TOPIC, feed_checks.verify_condition_feed(messages)
    )


def verify_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that alerts exist, have required fields and elevated readings, and include degraded turbines."""
    tables = Tables(spark, data_dir)
    return _report_acceptance(
        ALERTS_TOPIC,
        feed_checks.verify_alert_feed(tables.feed(ALERTS_TOPIC), tables.fleet),
    )


def verify_power_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the power feed is non-empty, complete, consistent, near 50 Hz and covers multiple farms."""
    return _report_acceptance(
        POWER_TOPIC,
        feed_checks.verify_power_feed(Tables(spark, data_dir).feed(POWER_TOPIC)),
    )


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages where a required field is missing or null, per topic and field."""
    return message_audits.count_missing_fields(
        Tables(spark, data_dir).all_messages, feed_checks.REQUIRED_KEYS
    )


def severity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed severities to show how a deployed job misclassifies readings."""
    return feed_checks.audit_severity(Tables(spark, data_dir).feed(CONDITION_TOPIC))


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, partition and offset of messages that violate a plausibility rule, so they can be retracted."""
    return feed_checks.find_violations(Tables(spark, data_dir).feed_messages)


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feed messages, such as those an at-least-once writer redelivers after a crash."""
    return message_audits.find_redeliveries(Tables(spark, data_dir).feed_messages)


def alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank turbines by their share of the stored alerts."""
    tables = Tables(spark, data_dir)
    return feed_checks.compute_alert_share(tables.feed(ALERTS_TOPIC), tables.fleet)


def _report_acceptance(topic: str, result: feed_checks.Acceptance) -> DataFrame:
    """Log a warning on failure and return the check rows, with `all_passed` in the `passed` column's metadata."""
    passed = result.passed
    if not passed:
        _logger.warning("%s failed its acceptance check", topic)
    return result.checks.withMetadata("passed", {"all_passed": passed})
