"""Decodes raw messages into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, lit, size, when
from pyspark.sql.types import StructType

from rotorlens.functions import payloads
from rotorlens.functions.evaluation import evaluate_once
from rotorlens.functions.measurements import all_not_null
from rotorlens.schemas import READING, READING_COLUMNS, select_fields


def try_decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add a `parsed` flag and the schema's fields to every message. The fields are null if parsing fails.

    Payloads are parsed once, in the JVM. Only the few with a quoted or mistyped number are parsed again.
    """
    text, body = col("_text"), col("_body")
    decoded = (
        messages.withColumn("_text", payloads.decode_payload_text(col("payload")))
        .withColumn("_attempt", payloads.parse_typed(text, schema))
        .withColumn("_body", payloads.decode_object(text, col("_attempt"), schema))
        .withColumn("_body", evaluate_once(body))
    )
    return decoded.select(
        *messages.columns,
        body.isNotNull().alias("parsed"),
        *payloads.extract_fields(body, schema)
    )


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the successfully parsed messages, with the schema's fields added."""
    return try_decode(messages, schema).where("parsed").drop("parsed")


def decode_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode readings from a batch or stream of raw messages. Pass `columns` to convert only those fields."""
    keys = [
        "timestamp" if name == "timestamp_text" else name
        for name in columns or READING_COLUMNS
    ]
    return (
        decode(messages, select_fields(READING, *keys))
        .withColumnRenamed("timestamp", "timestamp_text")
        .drop("payload")
    )


def is_missing_any_key(*keys: str) -> Column:
    """Check whether a decoded message is missing any of `keys`. A key set to null counts as present.

    A non-null field implies that its key exists, so the payload is only reparsed if one of the fields is null.
    """
    missing_keys = array_except(
        lit(list(keys)), payloads.top_level_keys(col("payload").cast("string"))
    )
    return when(all_not_null(*keys), False).otherwise(size(missing_keys) > 0)
