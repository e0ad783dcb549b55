"""Helpers for the document schema shared by all operators: an integer `doc_id`, a `text`, and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from rotorlens.llm.tasks import stored


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return `text` cast to binary, with null replaced by empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `content_col` is kept. Ids are nearly
    always unique, so they are checked first and full rows are shuffled only if there are duplicates.
    """
    non_null_df = df.where(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where(col("count") > 1).isEmpty():
        return non_null_df
    row = struct("*")
    return (
        non_null_df.groupBy(id_col)
        .agg(max_by(row, struct(content_col, to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts_by_id(
    docs: DataFrame, ids: DataFrame, max_bitmap_words: int | None = None
) -> DataFrame:
    """Return `doc_id` and `text` for the documents whose id is in `ids`, avoiding a shuffle of texts if possible.

    The ids are packed into a bitmap of 64-bit words, which Spark broadcasts if it is within the session's threshold. If
    `max_bitmap_words` is set, it is hashed into that many words and always broadcast, but may give false positives.
    """
    word_index = shiftright("doc_id", 6)
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    if max_bitmap_words:
        word_index = pmod(xxhash64(word_index), lit(max_bitmap_words))
    bitmap = (
        ids.select(doc_id())
        .groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    bitmap = broadcast(bitmap) if max_bitmap_words else stored(bitmap)
    joined = (
        docs.select(doc_id(), "text")
        .withColumn("word", word_index)
        .join(bitmap, "word")
    )
    return joined.where(col("bits").bitwiseAND(bit_mask) != 0).select("doc_id", "text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `excluded_docs`, with their columns unchanged."""
    ids = excluded_docs.select(col("doc_id").alias("dropped_id"))
    return docs.join(ids, col("doc_id") == ids["dropped_id"], "left_anti")
