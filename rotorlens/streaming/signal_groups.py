"""Split the raw log into one keyed topic per signal group, so that each consumer reads only the signals it needs."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, lit, posexplode, stack, when
from pyspark.sql.types import StructType

from rotorlens import schemas
from rotorlens.functions.payloads import encode_json
from rotorlens.jobs.publishing import end_offsets, partition_of, with_offsets
from rotorlens.operators.decoding import decode
from rotorlens.schemas import (
    INTEGER,
    LOG_POSITION_COLUMNS,
    READING,
    SIGNAL_MESSAGES,
    columns,
    select_fields,
)
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.sources.message_log import MessageLog
from rotorlens.sources.stored import SnapshotTable
from rotorlens.streaming.job import Job, RunningJob

SIGNAL_GROUPS = {
    "environmental": (schemas.WIND_SPEED, schemas.WIND_DIRECTION),
    "mechanical": (
        schemas.ROTOR_SPEED,
        schemas.VIBRATION,
        schemas.TEMPERATURE,
        schemas.OIL_PRESSURE,
        schemas.YAW,
    ),
    "electrical": (schemas.ACTIVE_POWER, schemas.REACTIVE_POWER, schemas.FREQUENCY),
    "operational": ("status",),
}
PARTITION_KEY_COLUMNS = {"turbine": "turbine_id", "farm": "farm_id"}
SOURCE_POSITION_COLUMNS = ("source_partition", "source_offset")

# Every open Parquet file buffers a row group and a page, which Spark cannot spill, so both are kept small.
_SMALL_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": str(2**20),
    "parquet.page.size": str(64 * 2**10),
}


def get_message_schema(topic: str) -> StructType:
    """Return the schema of a topic's JSON messages."""
    fields = select_fields(
        READING, "turbine_id", "farm_id", "timestamp", *SIGNAL_GROUPS[topic]
    ).fields
    return StructType(fields + columns(INTEGER, *SOURCE_POSITION_COLUMNS))


def start_signal_groups(
    job: Job, key: str = "turbine", partitions: int = 3
) -> RunningJob:
    """Append one message per reading to each group's log directory in the sink, keyed by `turbine` or `farm`.

    A given key always maps to the same partition. A reading has the same partition and offset in all four topics.
    """
    readings = (
        decode(job.messages(), READING)
        .drop("payload")
        .withColumnsRenamed(dict(zip(LOG_POSITION_COLUMNS, SOURCE_POSITION_COLUMNS)))
    )
    partition_id = partition_of(
        col(PARTITION_KEY_COLUMNS[key]), col("source_offset"), partitions
    )
    routed = readings.drop("message_key").withColumn("partition_id", partition_id)
    offsets_table = SnapshotTable(
        job.progress_folder / "end_offsets", "partition_id long, log_offset long"
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch_with_offsets = with_offsets(
                batch.persist(),
                offsets_table.before(batch_id),
                ("arrived_at", *SOURCE_POSITION_COLUMNS),
            )
            keyed = batch_with_offsets.withColumn(
                "message_key", col(PARTITION_KEY_COLUMNS[key])
            )
            last_offsets = _append_segments(
                keyed, job.sink_folder, batch_id, partitions
            )
            offsets_table.save(
                end_offsets(offsets_table.before(batch_id).union(last_offsets)),
                batch_id,
            )
        finally:
            batch.unpersist()

    def read_topic(topic: str) -> DataFrame:
        fields = from_json(col("payload").cast("string"), get_message_schema(topic))
        messages = (
            MessageLog(job.spark, f"{job.sink}/{topic}")
            .messages()
            .withColumn("fields", fields)
        )
        return messages.select(lit(topic).alias("topic"), "message_key", "fields.*")

    def read_all_topics() -> DataFrame:
        messages = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            map(read_topic, SIGNAL_GROUPS),
        )
        messages = messages.withColumnRenamed("timestamp", "timestamp_text")
        return messages.select(
            "topic", *SOURCE_POSITION_COLUMNS, "message_key", *schemas.READING_COLUMNS
        )

    return job.launch(
        routed.writeStream.foreachBatch(append_batch),
        read_all_topics,
        _build_write_settings(partitions),
    )


def _append_segments(
    readings: DataFrame, sink: Folder, segment_id: int, partitions: int
) -> DataFrame:
    """Write every topic's segment in one pass over the readings, and return the last offset in each partition.

    Segments already committed before a crash are not overwritten.
    """
    last_offsets = (
        F.max(when(col("partition_id") == i, col("log_offset")))
        for i in range(partitions)
    )
    temp_dir = OwnedFolder(sink / f"_draft-{uuid.uuid4().hex}")
    observation = Observation()
    messages = _build_group_messages(
        readings.observe(observation, array(*last_offsets).alias("last_offsets"))
    )
    try:
        temp_dir.write_once(messages, "topic", "partition_id")
        for topic in SIGNAL_GROUPS:
            target_dir = sink / f"{topic}/segment={segment_id}"
            if not target_dir.exists():
                (temp_dir / f"topic={topic}").create().move_to(target_dir)
    finally:
        temp_dir.remove()
    log_positions = posexplode(lit(observation.get.get("last_offsets", []))).alias(
        *LOG_POSITION_COLUMNS
    )
    return (
        readings.sparkSession.range(1, numPartitions=1).select(log_positions).dropna()
    )


def _build_group_messages(readings: DataFrame) -> DataFrame:
    """Fan out each reading into one message per `topic`."""
    payloads = {
        topic: encode_json(*get_message_schema(topic).names).cast("binary")
        for topic in SIGNAL_GROUPS
    }
    stack_args = (
        arg for topic, payload in payloads.items() for arg in (lit(topic), payload)
    )
    messages = readings.select(
        "*", stack(lit(len(payloads)), *stack_args).alias("topic", "payload")
    )
    return messages.select("topic", *SIGNAL_MESSAGES.names)


def _build_write_settings(partitions: int) -> dict[str, str]:
    """Return settings that let a task keep one file open per topic and partition, so it writes in offset order.

    Once Spark reaches its concurrent writer limit, it sorts the remaining messages, which are several times the size
    of the readings.
    """
    return {
        "spark.sql.maxConcurrentOutputFileWriters": str(
            len(SIGNAL_GROUPS) * partitions + 1
        ),
        **_SMALL_PARQUET_BUFFER_OPTIONS,
    }
