"""Kafka sources and sinks. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, from_json, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rotorlens.functions.payloads import WIRE_FORMAT, encode_json
from rotorlens.functions.times import MINUTE
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.sources.message_log import EARLIEST
from rotorlens.sources.scratch import new_scratch_path

CONNECTOR = "kafka"

# Producer settings: require acks from all in-sync replicas, make retries idempotent, and batch small messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "50",
    "kafka.batch.size": "32768",
}

_MESSAGES_PER_CORE = 500_000


def _to_message_columns(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to the library's message schema."""
    return records_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )


class KafkaTopic:
    """A Kafka topic. Writes are at-least-once: a replayed micro-batch or task resends its messages.

    `options` are connector options, such as `kafka.group.id` or `kafka.security.protocol`, and override the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.servers = servers
        self.topic = topic
        self.options = dict(options or {})

    def is_closed(self) -> bool:
        """Return False, since a Kafka topic is unbounded."""
        return False

    def read_options(self, start: str = EARLIEST) -> dict[str, str]:
        """Return source options that parallelize reads across all cores, even for topics with few partitions."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": start,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def messages(self) -> DataFrame:
        """Read all messages retained by the broker as a batch."""
        return _to_message_columns(
            self.spark.read.format(CONNECTOR).options(**self.read_options()).load()
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the messages and parse their JSON payloads with the given schema."""
        df = self.messages().select(
            from_json(col("payload").cast("string"), schema, WIRE_FORMAT).alias("row")
        )
        return df.select("row.*")

    def stream(self, progress: str, start: str = EARLIEST) -> DataFrame:
        """Stream messages in bounded micro-batches. The connector itself checkpoints `start` in `progress`."""
        max_offsets = _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.format(CONNECTOR).option(
            "maxOffsetsPerTrigger", max_offsets
        )
        return _to_message_columns(reader.options(**self.read_options(start)).load())

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends each row as an unkeyed JSON message."""
        records_df = df.select(encode_json(*df.columns).alias("value"))
        return records_df.writeStream.format(CONNECTOR).options(**self.write_options())

    def send(
        self, messages: DataFrame, *order_cols: str, span_seconds: int = 10 * MINUTE
    ) -> None:
        """Send keyed messages sorted by `order_cols`, which must start with `arrived_at`.

        Per-key ordering requires a single producer per key. To keep tasks small for hot keys, messages are bucketed
        by arrival time and the buckets are sent sequentially.
        """
        time_bucket = floor(unix_seconds("arrived_at") / span_seconds).alias("span")
        key = col("message_key").cast("binary").alias("key")
        value = col("payload").alias("value")
        staging_folder = OwnedFolder(
            Folder(self.spark, new_scratch_path(self.spark, "outbox"))
        )
        try:
            messages.select(key, value, *order_cols, time_bucket).write.partitionBy(
                "span"
            ).parquet(staging_folder.path)
            for bucket_id in staging_folder.numbers("span"):
                df = self.spark.read.parquet(f"{staging_folder.path}/span={bucket_id}")
                df = (
                    df.repartition(coalesce("key", "value"))
                    .sortWithinPartitions(*order_cols)
                    .drop(*order_cols)
                )
                df.write.format(CONNECTOR).options(**self.write_options()).mode(
                    "append"
                ).save()
        finally:
            staging_folder.remove()
