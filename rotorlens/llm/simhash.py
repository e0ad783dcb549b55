"""Group near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, some segment differs in at most
one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. An equi-join on these signatures
finds all candidate pairs, which are then verified by Hamming distance. Only distinct fingerprints are joined, so exact
duplicates add no cost.

Pairwise comparison within a signature bucket is quadratic, so oversized buckets use a different method that is also
exact: two fingerprints are within d bits if and only if they share a midpoint, a value halfway between them.

Spark estimates exploded rows to be no larger than their source table, and would broadcast dozens of rows per
fingerprint. Every join on signatures or midpoints is therefore hinted as a sort-merge join.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
)
from xxhash import xxh64_intdigest

from rotorlens.llm.components import connected_components
from rotorlens.llm.documents import (
    doc_id,
    deduplicate_by_id,
    text_bytes,
    exclude_documents,
)
from rotorlens.llm.tasks import Batches, map_batches, scratch_tables, stored
from rotorlens.scale.lookup import lookup_join
from rotorlens.scale.sizing import get_shuffle_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum number of fingerprints in a signature bucket for pairwise comparison.
MAX_PAIRWISE_BUCKET_SIZE = 32

_BITS = 64
_SEED = 42
_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than `shingle_words` words
    forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Text is never truncated. Rows
    with a null id are dropped, rows are deduplicated by id, extra columns are ignored, and empty input produces empty
    output.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each `near_duplicates` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _assign_components(docs, shingle_words, max_distance).where(
        "doc_id != component_id"
    )
    return exclude_documents(docs, stored(duplicates.select("doc_id")))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    texts = docs.select(doc_id(), text_bytes())
    fingerprints = stored(
        map_batches(
            texts,
            _compute_fingerprints,
            "doc_id long, fingerprint long",
            shingle_words=shingle_words,
        )
    )
    with scratch_tables() as materialize:
        nodes = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        nodes = materialize(nodes)
        roots = connected_components(
            find_near_duplicate_edges(nodes.drop("copies"), max_distance)
        )
        root_lookup = nodes.join(roots.hint("merge"), "node", "left").where(
            "root IS NOT NULL OR copies > 1"
        )
        root_lookup = stored(
            root_lookup.select("fingerprint", coalesce("root", "node").alias("root"))
        )
    labelled = lookup_join(fingerprints, root_lookup, ["fingerprint"], "left")
    return labelled.select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(text.as_py(), shingle_words) for text in batch["text"]], pa.int64()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that directly or transitively connect every pair of nodes within `max_distance` bits.

    `nodes` must have columns `node` and `fingerprint`, with one row per distinct fingerprint.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    num_partitions = get_shuffle_parallelism(nodes.sparkSession)
    signatures = posexplode(_signatures(max_distance)).alias("variant", "bits")
    indexed = nodes.repartition(num_partitions, "node").select(
        "node", "fingerprint", signatures
    )
    join_keys = ["variant", "bits"]
    with scratch_tables() as materialize:
        bucket_sizes = (
            indexed.groupBy(join_keys).agg(count("*").alias("size")).where("size > 1")
        )
        candidates = materialize(indexed.join(bucket_sizes.hint("merge"), join_keys))
        small_buckets = candidates.where(col("size") <= max_bucket_size)
        a, b = (
            small_buckets.select(*join_keys, struct("node", "fingerprint").alias(side))
            for side in "ab"
        )
        distance = bit_count(col("a.fingerprint").bitwiseXOR(col("b.fingerprint")))
        is_match = (col("a.node") < col("b.node")) & (distance <= max_distance)
        matched_pairs = a.join(b.hint("merge"), join_keys).where(is_match)
        large_bucket_nodes = materialize(
            candidates.where(col("size") > max_bucket_size)
            .select("node", "fingerprint")
            .distinct()
        )
        edges = matched_pairs.select(col("a.node").alias("a"), col("b.node").alias("b"))
        return stored(
            edges.union(
                _find_edges_by_midpoints(large_bucket_nodes, max_distance)
            ).distinct()
        )


def _signatures(max_distance: int) -> Column:
    """Build one signature per fingerprint bit: the segment containing that bit, with the bit masked out."""
    segments = np.array_split(np.arange(_BITS), max_distance // 2 + 1)
    masks = [
        _signed_bitmask(set(segment.tolist()) - {wildcard})
        for segment in segments
        for wildcard in segment.tolist()
    ]
    return array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))


def _find_edges_by_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect each node to the smallest node near each of its midpoints, avoiding pairwise comparison.

    For d = `max_distance`, a fingerprint within floor(d / 2) bits of a midpoint is at most d bits from every
    fingerprint within ceil(d / 2) bits of that midpoint.
    """

    def enumerate_midpoints(radius: int) -> DataFrame:
        flip_masks = [
            _signed_bitmask(bits)
            for num_bits in range(radius + 1)
            for bits in combinations(range(_BITS), num_bits)
        ]
        exploded = nodes.withColumn(
            "flip", explode(lit(np.array(flip_masks, np.int64)))
        )
        return exploded.select(
            "node", col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint")
        )

    min_nodes = (
        enumerate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("node").alias("a"))
    )
    neighbours = enumerate_midpoints((max_distance + 1) // 2).withColumnRenamed(
        "node", "b"
    )
    return (
        neighbours.join(min_nodes.hint("merge"), "midpoint")
        .where("a != b")
        .select("a", "b")
    )


def _signed_bitmask(bits) -> int:
    """Return a signed long with only the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)
