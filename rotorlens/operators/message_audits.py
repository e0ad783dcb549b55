"""Audits of the raw message logs: partition distribution, offset gaps, keys and payload schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from rotorlens.functions.aggregates import sum_if
from rotorlens.functions.evaluation import evaluate_once
from rotorlens.functions.measurements import all_not_null
from rotorlens.functions.payloads import entry_types, payload_shape, decode_payload_text
from rotorlens.operators.decoding import decode, decode_readings, try_decode
from rotorlens.scale.series import Series
from rotorlens.schemas import (
    ARRIVAL_ORDER,
    LOG_POSITION_COLUMNS,
    READING,
    TEXT,
    columns,
    select_fields,
)
from rotorlens.sources.scratch import checkpointed

_BITS_PER_WORD = 64

# Payload fields that identify a message's entity and timestamp across feeds.
_ENTITY_ID_FIELDS = ("turbine_id", "farm_id")
_TIMESTAMP_FIELDS = ("original_ts", "event_time_str", "window_start")


def get_first_readings(
    messages: DataFrame, count: int, *column_names: str
) -> DataFrame:
    """Return the first `count` readings in arrival order, with their log position and the given columns.

    Decodes the earliest messages first, which is nearly always enough, and otherwise falls back to the full log.
    """

    def decode_first_readings(candidates: DataFrame) -> DataFrame:
        return (
            decode_readings(candidates, *column_names)
            .orderBy(*ARRIVAL_ORDER)
            .limit(count)
            .select(*LOG_POSITION_COLUMNS, *column_names)
        )

    earliest_arrivals = (
        messages.select(unix_micros("arrived_at").alias("at"))
        .orderBy("at")
        .take(4 * count)
    )
    cutoff = timestamp_micros(lit(earliest_arrivals[-1].at if earliest_arrivals else 0))
    first_readings = checkpointed(
        decode_first_readings(messages.where(col("arrived_at") <= cutoff))
    )
    return (
        first_readings
        if first_readings.count() == count
        else decode_first_readings(messages)
    )


def find_unparseable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload fails to parse, with `reason` and `payload_bytes` columns added."""
    payload_bytes = coalesce(octet_length("payload"), lit(0)).cast("long")
    is_utf8 = decode_payload_text(col("payload")).isNotNull()
    reason = (
        when(payload_bytes == 0, "empty")
        .when(is_utf8, "not_json_object")
        .otherwise("not_utf8")
    )
    rejected = try_decode(messages, StructType()).where(~col("parsed")).drop("parsed")
    return rejected.withColumns({"reason": reason, "payload_bytes": payload_bytes})


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Compute each topic partition's message count, offset range, distinct keys, bytes and share of its topic."""
    profile = messages.groupBy("topic", "partition_id").agg(
        F.count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_distinct("message_key").alias("distinct_keys"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )
    return profile.withColumn(
        "topic_share",
        col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps between consecutive offsets in each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap lies either between two words or within
    one, and only words with a gap are unpacked.
    """
    offset = col("log_offset")
    first_offset = col("first")
    last_offset = col("last")
    bit_index = pmod(offset, lit(_BITS_PER_WORD)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmaps = messages.groupBy(
        "topic", "partition_id", (offset - bit_index).alias("word")
    ).agg(
        bit_or(bit_mask).alias("bits"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    bitmaps = (
        Series.of(checkpointed(bitmaps), ["topic", "partition_id"], ["word"])
        .with_previous(previous="last")
        .rows
    )
    bitmaps_with_gaps = bitmaps.where(
        (first_offset - col("previous") > 1)
        | (bit_count("bits") <= last_offset - first_offset)
    )
    offsets = F.filter(
        sequence(first_offset, last_offset),
        lambda x: bit_get("bits", (x - col("word")).cast("int")) == 1,
    )
    unpacked = bitmaps_with_gaps.withColumn("before_offset", offsets)
    previous_offsets = array_prepend("before_offset", col("previous")).alias(
        "after_offset"
    )
    offset_pairs = arrays_zip(previous_offsets, "before_offset")
    gaps = unpacked.select("topic", "partition_id", inline(offset_pairs))
    return gaps.withColumn(
        "missing", col("before_offset") - col("after_offset") - 1
    ).where(col("missing") > 0)


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Find duplicate payloads per topic, with their first log position, redelivery count and last redelivery time.

    Identical payloads count as redeliveries only if they parse and contain a turbine or farm ID and a timestamp,
    since malformed payloads can match by chance. Only a hash of each payload is shuffled.
    """
    decoded = decode(
        messages, StructType(columns(TEXT, *_ENTITY_ID_FIELDS, *_TIMESTAMP_FIELDS))
    )
    identified = decoded.where(
        coalesce(*_ENTITY_ID_FIELDS).isNotNull()
        & coalesce(*_TIMESTAMP_FIELDS).isNotNull()
    )
    per_payload = identified.groupBy("topic", unhex(sha2("payload", 256))).agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        (F.count("*") - 1).alias("repeats"),
        F.max("arrived_at").alias("last_repeat_at"),
    )
    return per_payload.where(col("repeats") > 0).select(
        "topic", "first.*", "repeats", "last_repeat_at"
    )


def audit_key_routing(messages: DataFrame) -> DataFrame:
    """Count, per message key, messages outside its main partition and messages with a mismatched `turbine_id`."""
    is_key_mismatch = col("turbine_id").isNotNull() & ~col("turbine_id").eqNullSafe(
        col("message_key")
    )
    per_partition = (
        try_decode(messages, select_fields(READING, "turbine_id"))
        .groupBy("message_key", "partition_id")
        .agg(F.count("*").alias("count"), count_if(is_key_mismatch).alias("mismatched"))
    )
    return per_partition.groupBy("message_key").agg(
        F.sum("count").alias("messages"),
        F.count("*").alias("partition_count"),
        min_by("partition_id", struct(-col("count"), "partition_id")).alias(
            "main_partition_id"
        ),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.sum("mismatched").alias("mismatched"),
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.015, max_tracked_keys: int = 1_500
) -> DataFrame:
    """Find keys with at least `min_share` of the keyed messages, using a fixed-size frequent-items sketch.

    At the default sketch size, the error in each count is below 0.2% of all messages.
    """
    keyed_messages = messages.where(col("message_key").isNotNull())
    top_k = call_function(
        "approx_top_k",
        col("message_key"),
        lit(int(2 / min_share)),
        lit(max_tracked_keys),
    )
    candidates = keyed_messages.agg(
        top_k.alias("top"), F.count("*").alias("total")
    ).select(inline("top"), "total")
    heavy_hitters = candidates.where(col("count") >= min_share * col("total"))
    return heavy_hitters.select(
        col("item").alias("message_key"), col("count").alias("messages")
    )


def detect_schema_drift(
    messages: DataFrame, declared_schema: StructType = READING
) -> DataFrame:
    """List each top-level field and JSON type with its message count, first-seen time and whether it is declared."""
    entries = _count_payload_schemas(messages).select(
        "messages", "first_seen_at", inline("entries")
    )
    field_stats = entries.groupBy("field_name", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    return field_stats.withColumn(
        "declared", col("field_name").isin(*declared_schema.names)
    )


def count_missing_fields(
    messages: DataFrame, required_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count parsed messages per topic and required field, and how many omit the field or set it to null."""
    schema_counts = _count_payload_schemas(
        messages.where(col("topic").isin(*required_fields)), "topic"
    )
    all_topics = messages.sparkSession.tvf.explode(lit(list(required_fields))).toDF(
        "topic"
    )
    schema_counts = schema_counts.unionByName(
        all_topics.withColumn("messages", lit(0)), allowMissingColumns=True
    )
    fields_by_topic = create_map(
        *(
            lit(item)
            for topic, fields in required_fields.items()
            for item in (topic, list(fields))
        )
    )
    exploded = schema_counts.withColumn(
        "field_name", explode(fields_by_topic[col("topic")])
    )
    json_type = map_from_entries("entries")[col("field_name")]
    return exploded.groupBy("topic", "field_name").agg(
        F.sum("messages").alias("messages"),
        sum_if(json_type.isNull(), "messages").alias("missing"),
        sum_if(json_type == "null", "messages").alias("set_to_null"),
    )


def _count_payload_schemas(messages: DataFrame, *group_keys: str) -> DataFrame:
    """Count parsed messages by payload schema. Gateways send few schemas, so `entries` is derived after grouping."""
    with_schema = messages.withColumn(
        "shape", payload_shape(decode_payload_text(col("payload")))
    )
    parsed = with_schema.withColumn("shape", evaluate_once(col("shape"))).where(
        all_not_null("shape")
    )
    schema_counts = parsed.groupBy(*group_keys, "shape").agg(
        F.count("*").alias("messages"), F.min("arrived_at").alias("first_seen_at")
    )
    return schema_counts.withColumn("entries", entry_types(col("shape"))).drop("shape")
