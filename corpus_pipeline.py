"""Pipeline from raw documents to packed training sequences. This module belongs to `rotorlens.llm`.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns. The first stage drops null and empty texts, and the second drops rows with a null or duplicate id.
See the operators' docstrings for how each stage handles such rows when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rotorlens.llm.exact_dedup import drop_exact_duplicates
from rotorlens.llm.language_id import filter_by_language_score, train_language_model
from rotorlens.llm.packing import pack_documents
from rotorlens.llm.queries import BYTE_BPE, PACKING_END_ID
from rotorlens.llm.repeated_passages import remove_repeated_passages
from rotorlens.llm.simhash import drop_near_duplicates
from rotorlens.llm.tasks import stored
from rotorlens.llm.tokens import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents whose language it cannot identify."""
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and recompute `n_chars` if present."""
    deduplicated_df = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, packed by document similarity into 2,048-token sequences."""
    chunks_df = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE), PACKING_END_ID)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
