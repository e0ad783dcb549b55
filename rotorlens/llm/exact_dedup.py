"""Exact deduplication of documents after whitespace normalization.

Each partition counts its text fingerprints in counting quotient filters, one per fingerprint shard, and each shard's
filters are merged in one task. Only texts whose fingerprint occurs more than once are then compared byte by byte. This
tolerates skew: even a text in a third of all rows takes one entry per filter and is aggregated before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)

from rotorlens.llm.arrays import numbers, find_runs
from rotorlens.llm.documents import (
    doc_id,
    deduplicate_by_id,
    select_texts_by_id,
    sanitized_text,
    exclude_documents,
)
from rotorlens.llm.quotient_filter import CountingQuotientFilter
from rotorlens.llm.tasks import Batches, map_batches, scratch_tables, stored
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.sizing import get_shuffle_parallelism

FINGERPRINT_BITS = 48

_TEXTS_PER_SHARD = 100_000

# The bitmap of candidate ids is hashed into this many 64-bit words to bound its broadcast size.
_BITMAP_WORDS = 2**21


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space. The pattern skips single spaces."""
    return regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    ).alias("text")


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalized text.

    The document with the smallest id in each duplicate group is kept. Lowering `fingerprint_bits` (at most 60) gives
    smaller filters and more texts to compare, but never changes the result.

    Null and empty texts are equal, and texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    """
    return _group_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), fingerprint_bits
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        stored(
            _group_duplicates(docs, FINGERPRINT_BITS)
            .where(~col("kept"))
            .select("doc_id")
        ),
    )


def _group_duplicates(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 2 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 2 to 60")
    digests = stored(
        docs.select(doc_id(), sha2(normalized_text(), 256).alias("text_sha256"))
    )
    leading_bits = shiftright(
        conv(substring("text_sha256", 1, 15), 16, 10).cast("long"),
        60 - fingerprint_bits,
    )
    fingerprints = digests.select("doc_id", leading_bits.alias("fingerprint"))
    with scratch_tables() as materialize:
        repeated = materialize(
            _find_repeated_fingerprints(
                fingerprints.select("fingerprint"), fingerprint_bits
            )
        )
        candidates = materialize(
            lookup_join(fingerprints, repeated, ["fingerprint"], "left_semi")
        )
        texts = select_texts_by_id(docs, candidates, _BITMAP_WORDS).join(
            candidates, "doc_id"
        )
        texts = materialize(texts.select("doc_id", "fingerprint", normalized_text()))
        groups = texts.groupBy("fingerprint", "text").agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("size")
        )
        verified = stored(
            lookup_join(texts, materialize(groups), ["fingerprint", "text"]).select(
                "doc_id", "keep_id", "size"
            )
        )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_repeated_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int
) -> DataFrame:
    """Find fingerprints that occur more than once. The leading bits select a shard, whose filters store the rest."""
    num_shards = max(
        get_shuffle_parallelism(fingerprints.sparkSession),
        fingerprints.count() / _TEXTS_PER_SHARD,
    )
    filter_bits = max(fingerprint_bits - math.ceil(math.log2(num_shards)), 2)

    def find_repeated_in_shard(filters: pa.Table) -> pa.Table:
        partition_filters = [
            CountingQuotientFilter.from_bytes(serialized)
            for serialized in filters["filter"].to_pylist()
        ]
        suffixes, counts = CountingQuotientFilter.merge(partition_filters).items()
        return pa.table(
            {
                "fingerprint": filters["shard"][0].as_py() << filter_bits
                | suffixes[counts > 1]
            }
        )

    filters = map_batches(
        fingerprints,
        _build_partition_filters,
        "shard long, filter binary",
        filter_bits=filter_bits,
    )
    return filters.groupBy("shard").applyInArrow(
        find_repeated_in_shard, "fingerprint long"
    )


def _build_partition_filters(batches: Batches, filter_bits: int) -> Batches:
    chunks = [numbers(batch, "fingerprint")[0] for batch in batches]
    fingerprints = np.sort(np.concatenate([np.zeros(0, np.int64), *chunks]))
    shard_ids, suffixes = np.divmod(fingerprints, 1 << filter_bits)
    shard_starts, _ = find_runs(shard_ids)
    filters = [
        CountingQuotientFilter.of(values, filter_bits).to_bytes()
        for values in np.split(suffixes, shard_starts)[1:]
    ]
    yield pa.record_batch(
        {"shard": shard_ids[shard_starts], "filter": pa.array(filters, pa.binary())}
    )
