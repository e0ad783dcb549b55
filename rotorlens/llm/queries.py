"""Predefined queries that run each operator on a full dataset table with its standard parameters.

A dataset is a directory of Parquet tables named `<name>.parquet`. Vocabulary files are loaded from `tokenizer_dir`,
which defaults to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from rotorlens.llm.cross_entropy import cross_entropy_difference
from rotorlens.llm.documents import select_texts_by_id
from rotorlens.llm.exact_dedup import find_exact_duplicates
from rotorlens.llm.language_id import train_language_model
from rotorlens.llm.multi_index import build_multi_index
from rotorlens.llm.packing import pack_documents
from rotorlens.llm.piece_sampling import sample_segmentations
from rotorlens.llm.repeated_passages import (
    count_span_bytes,
    remove_spans,
    find_repeated_spans,
)
from rotorlens.llm.simhash import near_duplicates
from rotorlens.llm.token_files import read_token_files, write_token_files
from rotorlens.llm.tokens import resolve_tokenizer_path
from rotorlens.sources.scratch import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"
PACKING_END_ID = 1
FILE_END_ID = 0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents flagged `held_out` is excluded from training."""
    docs = _table(spark, data_dir, "documents")
    prediction = train_language_model(docs.where(~_is_held_out())).prediction(spark)
    predicted = docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50+ byte passages of earlier ones, and hash the remaining text."""
    text, spans = col("text"), col("spans")
    return find_repeated_spans(_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(text).cast("long").alias("n_bytes"),
        count_span_bytes(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans(text, spans), 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = _table(spark, data_dir, "embeddings")
    return build_multi_index(embeddings).search(
        embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id and the size of each document's duplicate group, after normalizing whitespace."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to those labelled high quality; lower is more similar."""
    docs = _table(spark, data_dir, "documents")
    high_quality_labels = _table(spark, data_dir, "labels").where(col("quality") == 1)
    return cross_entropy_difference(docs, select_texts_by_id(docs, high_quality_labels))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = _table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = _table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with inclusion scores, and decode each one."""
    return sample_segmentations(
        _table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE, tokenizer_dir),
    )
