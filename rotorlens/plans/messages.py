"""Queries that read, write and audit the message logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rotorlens.jobs.delivery import deliver_unread
from rotorlens.jobs.publishing import publish
from rotorlens.operators import consumers, message_audits
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.feeds import ALERTS
from rotorlens.plans import replay
from rotorlens.schemas import (
    LOG_POSITION_COLUMNS,
    ACTIVE_POWER,
    READING_COLUMNS,
    VIBRATION,
)
from rotorlens.sources.folders import Folder
from rotorlens.sources.message_log import LATEST
from rotorlens.sources.scratch import new_scratch_path
from rotorlens.sources.tables import Tables
from rotorlens.streaming.feeds import start_copy
from rotorlens.streaming.signal_groups import start_signal_groups
from rotorlens.streaming.windows import start_deduplication


def decode_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each parseable raw message into a typed reading with its partition and offset."""
    return decode_readings(Tables(spark, data_dir).messages).select(
        *LOG_POSITION_COLUMNS, *READING_COLUMNS
    )


def decode_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages with the alerts job's narrower schema, ignoring all other fields."""
    return decode_readings(Tables(spark, data_dir).messages, *ALERTS.reads).select(
        *LOG_POSITION_COLUMNS, *ALERTS.reads
    )


def preview_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten readings in the log as a sanity check."""
    return message_audits.get_first_readings(
        Tables(spark, data_dir).messages,
        10,
        "turbine_id",
        ACTIVE_POWER,
        VIBRATION,
        "status",
    )


def publish_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON messages keyed by turbine; return the written log."""
    log_df = publish(
        Tables(spark, data_dir).readings, new_scratch_path(spark, "published")
    )
    return log_df.select(
        "reading_id", "message_key", "partition_id", col("payload").cast("string")
    )


def signal_group_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into one keyed topic per signal group; return the messages from all four topics."""
    return start_signal_groups(
        replay.create_full_log_job(Tables(spark, data_dir))
    ).finish()


def dedupe_signals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live readings, dropping those that a gateway resent within one hour."""
    job = replay.create_full_log_job(Tables(spark, data_dir))
    return start_deduplication(job).finish()


def unparseable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable messages from all topics to a dead-letter folder; list them with the rejection reason."""
    rejected_df = message_audits.find_unparseable_messages(
        Tables(spark, data_dir).all_messages
    )
    dead_letter_df = Folder(spark, new_scratch_path(spark, "dead-letters")).write_once(
        rejected_df
    )
    return dead_letter_df.select(
        "topic", *LOG_POSITION_COLUMNS, "reason", "payload_bytes"
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of messages, offsets, keys and bytes across each topic's partitions."""
    return message_audits.profile_partitions(Tables(spark, data_dir).all_messages)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which may indicate lost messages."""
    return message_audits.find_offset_gaps(Tables(spark, data_dir).all_messages)


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each message key is routed to a single partition and matches the turbine ID in its payloads."""
    return message_audits.audit_key_routing(Tables(spark, data_dir).messages)


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's heavy-hitter keys with their approximate message counts."""
    return message_audits.find_heavy_hitters(Tables(spark, data_dir).messages)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and value types sent by gateways with the declared reading schema."""
    return message_audits.detect_schema_drift(Tables(spark, data_dir).messages)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    tables = Tables(spark, data_dir)
    return consumers.compute_lag(
        tables.messages, consumers.positions(tables.messages, tables.commits)
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per minute, showing when it stalled and how fast it caught up."""
    tables = Tables(spark, data_dir)
    return consumers.compute_lag_history(tables.messages, tables.commits)


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing messages to be redelivered."""
    return consumers.find_offset_rewinds(Tables(spark, data_dir).commits)


def resume_consumer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each consumer group's unread messages and save its new offsets; return the deliveries."""
    tables = Tables(spark, data_dir)
    return deliver_unread(
        tables.messages, tables.commits, new_scratch_path(spark, "deliveries")
    )


def tail_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a consumer at the latest offsets midway through a replay, and summarize what it reads per partition."""
    tables = Tables(spark, data_dir)
    first_half_df, second_half_df = replay.split_at_arrival_midpoint(tables.messages)
    with replay.temporary_log(tables) as log:
        job = replay.create_job(tables, log, start=LATEST)
        log.append(first_half_df)
        start_copy(job).finish()
        log.append(second_half_df)
        consumed_df = start_copy(job).finish()
    return consumed_df.groupBy("partition_id").agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
