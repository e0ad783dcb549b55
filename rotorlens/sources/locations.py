"""Sources and sinks by location: `kafka://host:port/topic` names a topic, anything else a folder."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rotorlens.sources.feed_folder import FeedFolder
from rotorlens.sources.kafka import KafkaTopic
from rotorlens.sources.message_log import MessageLog

Source = MessageLog | KafkaTopic
Sink = FeedFolder | KafkaTopic

_KAFKA_PREFIX = "kafka://"


def is_folder(location: str) -> bool:
    return not location.startswith(_KAFKA_PREFIX)


def open_source(
    spark: SparkSession,
    location: str | Source,
    options: Mapping[str, str] | None = None,
) -> Source:
    """Open the message source at `location` with the given reader options. An existing source is returned unchanged."""
    if not isinstance(location, str):
        return location
    return (
        MessageLog(spark, location, options=options)
        if is_folder(location)
        else _parse_kafka_location(spark, location, options)
    )


def open_sink(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Sink:
    """Open the feed sink at `location` with the given writer options."""
    return (
        FeedFolder(spark, location, options)
        if is_folder(location)
        else _parse_kafka_location(spark, location, options)
    )


def _parse_kafka_location(
    spark: SparkSession, location: str, options: Mapping[str, str] | None
) -> KafkaTopic:
    servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_PREFIX}host:port/topic, not {location!r}")
    return KafkaTopic(spark, servers, topic, options)
