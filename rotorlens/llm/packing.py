"""Pack documents into training sequences, grouping similar documents together.

A document's tokens are hashed into a count vector, which is reduced to a few dimensions by random projection. Its
Hilbert curve index in that space is its sort key. Documents are concatenated in that order and split every
`sequence_length` tokens, so only the final sequence needs padding. Texts are tokenized once, and the range sort
shuffles only keys and lengths. Token ids are shuffled once, unsorted, and split without another pass through Python.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    struct,
    when,
)

from rotorlens.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
)
from rotorlens.llm.documents import doc_id, deduplicate_by_id, sanitized_text
from rotorlens.llm.hilbert import hilbert_keys
from rotorlens.llm.running_totals import with_exclusive_prefix_sum
from rotorlens.llm.tasks import BULKY, Batches, map_batches, stored
from rotorlens.llm.texts import iter_blocks, slices_by_size
from rotorlens.llm.tokens import BLOCK_BYTES, ID_TYPE, block_tokenizer, broadcast_file

SEQUENCE_LENGTH = 2048
DIMENSIONS = 4

_HASH_BITS = 10
_COUNTS_PER_CHUNK = 2**17

# Extracting a piece copies its whole row, so long documents are stored in parts of this many sequences.
_SEQUENCES_PER_PART = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Tokenize documents and split them into non-overlapping pieces, each assigned to one sequence.

    Each row has the document's `doc_id`, `doc_tokens` (including `end_id`) and `curve_key`; the piece's `start` in the
    document and `length`; its `sequence_id` and `offset` in that sequence; and its `ids` as little-endian unsigned
    32-bit integers. Ties on the key are broken by id, so the result does not depend on input partitioning.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions from 2 to 16"
        )
    texts = deduplicate_by_id(docs.select(doc_id(), sanitized_text()))
    encoded = map_batches(
        texts,
        _tokenize_into_parts,
        "doc_id long, curve_key long, doc_tokens long, skipped long, ids binary",
        tokenizer=broadcast_file(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        dimensions=dimensions,
        sequence_length=sequence_length,
    )
    encoded = stored(encoded, **BULKY)
    doc_sizes = encoded.where("skipped = 0").drop("skipped", "ids")
    positions = with_exclusive_prefix_sum(
        doc_sizes, ["curve_key", "doc_id"], "doc_tokens", "position"
    ).select("doc_id", "position")
    return _split_at_sequence_boundaries(
        encoded.join(positions.hint("shuffle_hash"), "doc_id"), sequence_length
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `doc_ids`, their start `offsets`, `n_tokens` and `ids`.

    `ids` is padded to `sequence_length`, unless the token count is already a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        ids,
        (length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )


def curve_keys(
    ids: np.ndarray, lengths: np.ndarray, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and document lengths (each at least 1).

    Counts are log-scaled to their bit length and the projection weights are +1 or -1, so all sums are exact.
    """
    num_buckets = 1 << _HASH_BITS
    bits = 62 // dimensions
    projection = (mix64(np.arange(1, 1 + num_buckets * dimensions)) & 2).reshape(
        num_buckets, dimensions
    ) - 1.0
    offsets = lengths_to_offsets(lengths)
    points = np.empty((len(lengths), dimensions))
    for chunk in slices_by_size(lengths + num_buckets, _COUNTS_PER_CHUNK):
        hashed = ids[offsets[chunk.start] : offsets[chunk.stop]].astype(
            np.uint32
        ) * 0x9E3779B1 >> (32 - _HASH_BITS)
        rows = np.arange(chunk.stop - chunk.start)
        counts = np.bincount(
            np.repeat(rows * num_buckets, lengths[chunk]) + hashed,
            minlength=len(rows) * num_buckets,
        )
        vectors = np.frexp(counts.reshape(-1, num_buckets))[1].astype(float)
        points[chunk] = (
            vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
    unit_cube_points = 0.5 + 0.5 * points / np.sqrt(1 + points**2)
    return hilbert_keys((unit_cube_points * (1 << bits)).astype(np.int64), bits)


def _tokenize_into_parts(
    batches: Batches,
    tokenizer: Broadcast,
    end_id: int,
    dimensions: int,
    sequence_length: int,
) -> Batches:
    """Tokenize documents into parts that overlap by one sequence, so each piece fits in the part where it starts."""
    stride = _SEQUENCES_PER_PART * sequence_length
    for block in iter_blocks(batches, BLOCK_BYTES):
        ids, lengths = block_tokenizer(tokenizer.value).encode(block["text"], end_id)
        part_counts = (lengths + stride - 1) // stride
        doc_idx = lengths_to_run_ids(part_counts)
        part_starts = stride * ranges(0, part_counts)
        part_lengths = np.minimum(
            lengths[doc_idx] - part_starts, stride + sequence_length
        )
        part_tokens = (
            ids
            if len(doc_idx) == len(lengths)
            else ids[
                ranges(lengths_to_offsets(lengths)[doc_idx] + part_starts, part_lengths)
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "curve_key": curve_keys(ids, lengths, dimensions)[doc_idx],
                "doc_tokens": lengths[doc_idx],
                "skipped": part_starts,
                "ids": to_binary_array(part_tokens.astype(ID_TYPE), part_lengths),
            }
        )


def _split_at_sequence_boundaries(parts: DataFrame, sequence_length: int) -> DataFrame:
    """Split documents at sequence boundaries, extracting each piece from the part where it starts."""
    position, doc_tokens, part_start, start = map(
        col, ("position", "doc_tokens", "skipped", "start")
    )
    seq_len = lit(sequence_length)
    part_end = least(part_start + _SEQUENCES_PER_PART * sequence_length, doc_tokens)
    first_seq, last_seq = (
        call_function("div", position + offset, seq_len)
        for offset in (part_start, part_end - 1)
    )
    seq_start = col("sequence_id") * seq_len - position
    pieces = parts.withColumn("sequence_id", explode(sequence(first_seq, last_seq)))
    pieces = pieces.withColumn("start", greatest(seq_start, lit(0))).where(
        start >= part_start
    )
    length = least(seq_start + seq_len, doc_tokens) - start
    byte_offset, byte_length = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start - part_start, length)
    )
    return pieces.select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        "start",
        length.alias("length"),
        "sequence_id",
        (start - seq_start).alias("offset"),
        col("ids").substr(byte_offset + 1, byte_length).alias("ids"),
    )
