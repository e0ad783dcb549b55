"""Tests for the Kafka transport, using a file-backed fake with the real connector's options and columns."""

import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from rotorlens import cli
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.feeds import ALERTS, ASSETS, CONDITION, POWER_GRID
from rotorlens.plans.feeds import BROKER_SETTING, live_broker_feeds
from rotorlens.schemas import READING_COLUMNS, SIGNAL_MESSAGES
from rotorlens.session import session_settings
from rotorlens.sources import kafka
from rotorlens.sources.locations import open_sink, open_source
from rotorlens.sources.tables import Tables
from tests.comparing import assert_results_equal, rows

# Fake address, never contacted. Offsets are saved per broker and persist across sessions, so each run needs a new name.
BROKER = f"broker-{uuid.uuid4().hex}.invalid:9092"


def make_fake_connector(root: Path) -> type[DataSource]:
    """Build a fake Kafka data source. The classes are local so they are pickled by value for Spark's Python workers."""

    class FakeTopic(DataSourceReader, DataSourceWriter, DataSourceStreamWriter):
        def __init__(self, options, topic_option):
            self.folder = (
                root / options["kafka.bootstrap.servers"] / options[topic_option]
            )
            if (
                "secured" in options["kafka.bootstrap.servers"]
                and options.get("kafka.security.protocol") != "SSL"
            ):
                raise ConnectionError("this broker needs TLS")

        def read(self, partition):
            records = (
                record
                for path in sorted(self.folder.glob("*"))
                for record in pickle.loads(path.read_bytes())
            )
            return (
                (key, value, 0, offset, datetime.now(UTC))
                for offset, (key, value) in enumerate(records)
            )

        def write(self, iterator):
            records = [(row.asDict().get("key"), row.value) for row in iterator]
            encoded = [
                (key, value.encode() if isinstance(value, str) else value)
                for key, value in records
            ]
            self.folder.mkdir(parents=True, exist_ok=True)
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(encoded))
            return WriterCommitMessage()

        def commit(self, messages, batchId=None):
            pass

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(self.topic.read(None))
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.topic.read(None))[start["offset"] : end["offset"]])

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return FakeTopic(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            return FakeStreamReader(FakeTopic(self.options, "subscribe"))

        def writer(self, schema, overwrite):
            return FakeTopic(self.options, "topic")

        def streamWriter(self, schema, overwrite):
            return FakeTopic(self.options, "topic")

    return FakeConnector


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Publish the readings to the raw topic and yield them."""
    connector = make_fake_connector(tmp_path_factory.mktemp("broker"))
    spark.dataSource.register(connector)
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(kafka, "CONNECTOR", connector.name())
        assert (
            cli.main(
                [
                    "publish",
                    "--data",
                    awkward_dir,
                    "--output",
                    f"kafka://{BROKER}/turbine-signals",
                ],
                spark,
            )
            == 0
        )
        yield Tables(spark, awkward_dir).readings.distinct()


def test_kafka_uris_map_to_connector_options(spark):
    options = open_source(
        spark, "kafka://one:9092,two:9092/turbine-signals"
    ).read_options("latest")
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "turbine-signals",
        "latest",
    )
    options = open_sink(spark, "kafka://one:9092/alerts").write_options()
    assert (options["topic"], options["kafka.acks"]) == ("alerts", "all")
    overrides = {"kafka.security.protocol": "SSL", "kafka.acks": "1"}
    assert (
        overrides.items()
        <= open_source(spark, "kafka://one:9092/raw", overrides).read_options().items()
    )
    assert (
        overrides.items()
        <= open_sink(spark, "kafka://one:9092/alerts", overrides)
        .write_options()
        .items()
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_sink(spark, "kafka://one:9092")


def test_published_readings_round_trip_keyed_by_turbine(spark, published):
    received = open_source(spark, f"kafka://{BROKER}/turbine-signals").messages()
    assert received.schema == SIGNAL_MESSAGES
    decoded = decode_readings(received)
    assert_results_equal(
        decoded.select(*READING_COLUMNS), published.select(*READING_COLUMNS)
    )
    assert decoded.where("message_key IS DISTINCT FROM turbine_id").isEmpty()


def test_feeds_stream_from_source_topic_to_sink_topics(spark, published, empty_dir):
    with session_settings(spark, {BROKER_SETTING: BROKER}):
        counts = rows(
            live_broker_feeds(spark, empty_dir).select("topic", "messages", "transport")
        )
        assert (
            rows(
                live_broker_feeds(spark, empty_dir).select(
                    "topic", "messages", "transport"
                )
            )
            == counts
        )
    windows = open_sink(spark, f"kafka://{BROKER}/power-grid").read(POWER_GRID.schema)
    assert rows(windows.groupBy().sum("turbine_count")) == [
        (published.where("timestamp_text IS NOT NULL").count(),)
    ]
    assert (POWER_GRID.topic, windows.count(), "kafka") in counts
    for feed in (CONDITION, ASSETS, ALERTS):
        assert (feed.topic, feed.rows(published).count(), "kafka") in counts
    assert_results_equal(
        open_sink(spark, f"kafka://{BROKER}/alerts").read(ALERTS.schema),
        ALERTS.rows(published),
    )


def test_cli_passes_connection_options_to_source_and_sink(
    spark, published, awkward_dir, tmp_path
):
    broker = f"kafka://secured-{BROKER}"
    tls_args = ["--option", "kafka.security.protocol=SSL"]
    assert (
        cli.main(
            ["publish", "--data", awkward_dir, "--output", f"{broker}/raw", *tls_args],
            spark,
        )
        == 0
    )
    location_args = [
        "--source",
        f"{broker}/raw",
        "--sink",
        broker,
        "--progress",
        str(tmp_path),
    ]
    assert (
        cli.main(["feeds", *location_args, "--only", "alerts", *tls_args], spark) == 0
    )
    alerts = open_sink(spark, f"{broker}/alerts", {"kafka.security.protocol": "SSL"})
    assert_results_equal(alerts.read(ALERTS.schema), ALERTS.rows(published))
