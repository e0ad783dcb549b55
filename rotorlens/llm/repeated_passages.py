"""Exact substring deduplication across documents using a distributed suffix sort.

A window is a substring of `min_bytes` bytes. It is repeated if it also occurs in a document with a smaller id.
Identical windows are adjacent in the corpus's suffix array, which is built in independent partitions:

1. Each window is keyed by its minimizer, the smallest hash of its half-length substrings, so identical windows have
   the same key. Consecutive windows usually share a key and are grouped into one excerpt.
2. Only the keys are shuffled at first. Windows whose key occurs once are pruned, so most text is never shuffled.
3. The remaining excerpts are bucketed by key, and each bucket's suffixes are sorted: first those at excerpt starts,
   which resolves exact duplicate excerpts, then all windows of the unresolved excerpts.

Hashes are used only for partitioning. Every match is verified byte for byte, and no repeat is missed.

Each block of documents deduplicates its excerpts before the shuffle, so even a passage found in a third of all
documents is emitted once per block. A key can also be frequent across many distinct excerpts, so the windows of a hot
key are partitioned individually to avoid skew. Nothing is collected or broadcast.

Excerpts overlap, so their total size can be several times that of the text. They are sorted in multiple passes, each
covering one shard of the keys and releasing its shuffle data before the next begins.
"""

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from rotorlens.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    to_list_array,
    numbers,
    lengths_to_run_ids,
    ranges,
    find_runs,
    hash_slices,
)
from rotorlens.llm.documents import doc_id, deduplicate_by_id, text_bytes, total_bytes
from rotorlens.llm.parcels import ANY_BUCKET, Buckets, parcel_schema
from rotorlens.llm.suffix_sort import Suffixes, min_label_per_suffix_class
from rotorlens.llm.tasks import BULKY, Batches, map_batches, scratch_tables, stored
from rotorlens.llm.texts import MEBIBYTE, Texts, iter_blocks, slices_by_size

MIN_BYTES = 50

# A key with more excerpts than this is treated as a hot key (`crowded` in the schemas below).
HOT_KEY_THRESHOLD = 2_000

# The shuffle budget per pass is the total text size in bytes or this setting, whichever is larger.
MIN_PASS_BYTES_SETTING = "spark.rotorlens.repeatedPassages.minPassBytes"
_MIN_PASS_BYTES = 32 * MEBIBYTE

_EXCERPT_OVERHEAD_BYTES = 20
_MAX_WINDOWS_PER_EXCERPT = 128
_WINDOWS_PER_SORT = 2**18
_CACHE_CHUNK_SIZE = 2**15

_KEYS_SCHEMA = parcel_schema(key="long", doc_id="long", block="long", excerpts="int")
_KEY_MATCHES_SCHEMA = parcel_schema(key="long", doc_id="long", crowded="boolean")
_SHARED_KEYS_SCHEMA = "doc_id long, shared array<int>, crowded array<long>"
_EXCERPTS_SCHEMA = parcel_schema(
    key="int", doc_id="long", starts="array<int>", windows="int", text="binary"
)
_MARKS_SCHEMA = parcel_schema(doc_id="long", start="int", windows="int")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_excerpts: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, binary `text`, and the `spans` that repeat text from an earlier document.

    Spans are the maximal byte ranges covered by repeated windows, as sorted [start, end) intervals. Windows are matched
    against the original input and never cross document boundaries. Repeats within a single document do not count.

    Null text is treated as empty, and text shorter than a window has no spans. Text is never truncated. Rows with a
    null id are dropped, rows are deduplicated by id, extra columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select(doc_id(), text_bytes()))
    spans = _find_spans(texts, min_bytes, crowded_excerpts)
    return texts.join(spans, "doc_id", "left").withColumn("spans", _spans_or_empty())


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from each document's text, preserving all columns.

    Partially repeated multi-byte characters are kept. Documents whose entire text is removed are dropped. Documents
    with no repeats are returned unchanged, even if their text is null or empty.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_spans(
        docs.select(doc_id(), text_bytes()), min_bytes, HOT_KEY_THRESHOLD
    )
    text, doc = col("text"), col("doc")

    def align_span(span: Column) -> Column:
        start = _align_to_char_boundary(text, span.start, 1)
        end = _align_to_char_boundary(text, span.end, -1)
        return struct(start.alias("start"), end.alias("end"))

    # Nest the input columns in a struct to avoid name collisions. The nested text is emptied and only tracks nulls.
    wrapped = docs.select(
        doc_id(),
        text_bytes(),
        struct("*").withField("text", text.substr(0, 0)).alias("doc"),
    )
    joined = wrapped.join(spans, "doc_id", "left")
    retained_docs = joined.where(
        col("spans").isNull() | (count_span_bytes(col("spans")) < length(text))
    )
    remaining_text = remove_spans(text, transform(_spans_or_empty(), align_span)).cast(
        "string"
    )
    return retained_docs.select(
        doc.withField("text", concat(doc["text"], remaining_text)).alias("doc")
    ).select("doc.*")


def count_span_bytes(spans: Column) -> Column:
    """Return the total number of bytes covered by the spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the binary text with the given spans removed."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def _spans_or_empty() -> Column:
    return coalesce("spans", array().cast(_SPANS_TYPE))


def _align_to_char_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    boundary = position + 3 * direction
    for step in (2, 1, 0):
        candidate = position + step * direction
        boundary = when(
            text.substr(candidate + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf")),
            boundary,
        ).otherwise(candidate)
    return boundary


def _find_spans(texts: DataFrame, window: int, crowded_excerpts: int) -> DataFrame:
    """Return a materialized table of repeated spans per document, omitting documents that have none."""
    if window < 16:
        raise ValueError("min_bytes must be at least 16")
    spark = texts.sparkSession
    corpus_bytes = total_bytes(texts)
    coarse_buckets = Buckets.sized(spark, corpus_bytes, 8 * MEBIBYTE)
    with scratch_tables() as materialize:
        keys = map_batches(
            texts, _emit_keys, _KEYS_SCHEMA, window=window, to=coarse_buckets
        )
        combiner = partial(_combine_hot_keys, limit=crowded_excerpts)
        key_matches = coarse_buckets.reduce(
            keys,
            _find_shared_keys,
            _KEY_MATCHES_SCHEMA,
            combiner,
            limit=crowded_excerpts,
            to=coarse_buckets,
        )
        shared_keys = materialize(
            coarse_buckets.reduce(
                key_matches, _group_keys_by_document, _SHARED_KEYS_SCHEMA
            )
        )
        num_passes, fine_buckets = _plan_passes(shared_keys, corpus_bytes, window)
        candidate_docs = materialize(
            texts.join(shared_keys.hint("merge"), "doc_id"), **BULKY
        )

        def run_pass(share: int) -> DataFrame:
            excerpts = map_batches(
                candidate_docs,
                _emit_excerpts,
                _EXCERPTS_SCHEMA,
                window=window,
                to=fine_buckets,
                share=share,
                shares=num_passes,
            )
            return materialize(
                fine_buckets.reduce(
                    excerpts,
                    _mark_repeated_windows,
                    _MARKS_SCHEMA,
                    _resolve_exact_duplicates,
                    window=window,
                    to=coarse_buckets,
                )
            )

        marks = reduce(DataFrame.union, map(run_pass, range(num_passes)))
        return stored(
            coarse_buckets.reduce(
                marks,
                _merge_spans_by_document,
                f"doc_id long, spans {_SPANS_TYPE}",
                window=window,
            )
        )


def _plan_passes(
    shared_keys: DataFrame, corpus_bytes: int, window: int
) -> tuple[int, Buckets]:
    """Return the number of passes needed to fit the shared keys' excerpts in the shuffle budget, and per-pass buckets.

    The key changes every quarter window on average, so an excerpt is estimated at 1.25 times the window length.
    """
    spark = shared_keys.sparkSession
    num_excerpts = shared_keys.agg(F.sum(size("shared"))).first()[0] or 0
    estimated_bytes = num_excerpts * (window + window // 4 + _EXCERPT_OVERHEAD_BYTES)
    budget_bytes = max(
        corpus_bytes, int(spark.conf.get(MIN_PASS_BYTES_SETTING, str(_MIN_PASS_BYTES)))
    )
    plans = (
        (num_passes, Buckets.sized(spark, estimated_bytes // num_passes, 4 * MEBIBYTE))
        for num_passes in count(1)
    )
    return next(
        (num_passes, buckets)
        for num_passes, buckets in plans
        if estimated_bytes * buckets.hops <= num_passes * budget_bytes
    )


class _Excerpts(NamedTuple):
    """Runs of consecutive windows sharing a key. `position` is the offset in the block, `start` in the document."""

    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, texts: Texts, doc_ids: np.ndarray, window: int) -> "_Excerpts":
        keys = window_keys(texts.data, window)
        window_ends = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1 : max(len(keys), 1)] = keys[1:] != keys[:-1]
        is_boundary[texts.offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        for long_run in np.flatnonzero(np.diff(boundaries) > _MAX_WINDOWS_PER_EXCERPT):
            is_boundary[
                boundaries[long_run] : boundaries[
                    long_run + 1
                ] : _MAX_WINDOWS_PER_EXCERPT
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        row_idx = lengths_to_run_ids(
            np.diff(np.searchsorted(boundaries, texts.offsets))
        )
        valid_idx = np.flatnonzero(boundaries[:-1] < window_ends[row_idx])
        position = boundaries[valid_idx]
        row_idx = row_idx[valid_idx]
        return cls(
            keys[position],
            doc_ids[row_idx],
            position,
            position - texts.offsets[row_idx],
            boundaries[valid_idx + 1] - position,
        )

    def take(self, indexer: np.ndarray | slice) -> "_Excerpts":
        return _Excerpts(*(column[indexer] for column in self))

    def one_by_one(self, data: np.ndarray, window: int) -> "_Excerpts":
        """Explode into one excerpt per window, keyed by a hash of the full window."""
        position = ranges(self.position, self.windows)
        key = hash_slices(data, position, np.full(len(position), window))
        start = ranges(self.start, self.windows)
        return _Excerpts(
            key,
            np.repeat(self.doc_id, self.windows),
            position,
            start,
            np.ones_like(position),
        )


def window_keys(data: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's minimizer: the smallest 64-bit hash of its half-length substrings."""
    ngram_length = window // 2
    keys = np.empty(max(len(data) - window + 1, 0), np.uint64)
    for chunk_start in range(0, len(keys), _CACHE_CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CACHE_CHUNK_SIZE + window - 1]
        words = sliding_uint64(chunk).copy()
        hashes = np.zeros(len(chunk) - ngram_length + 1, np.uint64)
        for offset in [*range(0, ngram_length - 8, 8), ngram_length - 8]:
            hashes += words[offset : offset + len(hashes)]
            hashes *= 0x9E3779B97F4A7C15
            hashes ^= hashes >> 29
        covered = 1
        while step := min(covered, window - ngram_length + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        keys[chunk_start : chunk_start + _CACHE_CHUNK_SIZE] = hashes
    return keys.view(np.int64)


def _emit_keys(batches: Batches, window: int, to: Buckets) -> Batches:
    """Emit each key to its bucket once per block, with its excerpt count for that block.

    Later occurrences are already known to be shared, so they are emitted with a zero count and partitioned by
    document. A block is identified by the id of its first document.
    """
    for block in iter_blocks(batches):
        excerpts = _Excerpts.of(
            Texts.of(block["text"]), *numbers(block, "doc_id"), window
        )
        order = np.argsort(excerpts.key)
        run_starts, run_lengths = find_runs(excerpts.key[order])
        excerpt_counts = np.zeros(len(order), np.int32)
        excerpt_counts[np.minimum.reduceat(order, run_starts)] = run_lengths
        block_ids = np.full(len(order), block["doc_id"][0].as_py())
        partition_key = np.where(excerpt_counts, excerpts.key, excerpts.doc_id)
        yield to.pack(
            partition_key,
            key=excerpts.key,
            doc_id=excerpts.doc_id,
            block=block_ids,
            excerpts=excerpt_counts,
        )


def _combine_hot_keys(records: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """For each key already hot in this batch, set its counts above `limit` and route only one record to its bucket."""
    bucket, key, excerpt_counts = numbers(records, "bucket", "key", "excerpts")
    key_codes, _ = pd.factorize(key)
    is_hot = np.bincount(key_codes, excerpt_counts)[key_codes] > limit
    is_redundant = is_hot & pd.MultiIndex.from_arrays([bucket, key]).duplicated()
    excerpt_counts = np.where(is_hot, limit + 1, excerpt_counts)
    return _with_columns(
        records,
        bucket=np.where(is_redundant, ANY_BUCKET, bucket),
        excerpts=excerpt_counts,
    )


def _with_columns(
    records: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(records.column_names, records.columns)) | columns)


def _find_shared_keys(
    records: pa.RecordBatch, limit: int, to: Buckets
) -> pa.RecordBatch:
    """Emit the keys that occur more than once, partitioned by source block and with hot keys flagged."""
    key, doc_ids, block_ids, excerpt_counts = numbers(
        records, "key", "doc_id", "block", "excerpts"
    )
    key_codes, _ = pd.factorize(key)
    totals = np.bincount(key_codes, excerpt_counts)[key_codes]
    is_shared = (totals > 1) | (excerpt_counts == 0)
    return to.pack(
        block_ids[is_shared],
        key=key[is_shared],
        doc_id=doc_ids[is_shared],
        crowded=totals[is_shared] > limit,
    )


def _group_keys_by_document(records: pa.RecordBatch) -> pa.RecordBatch:
    """Collect each document's hot keys and the low 32 bits of its shared keys. Collisions only cost extra work."""
    key, doc_ids, flagged_hot = numbers(
        records.sort_by("doc_id"), "key", "doc_id", "crowded"
    )
    is_hot = pd.Index(key).isin(key[flagged_hot])
    run_starts, run_lengths = find_runs(doc_ids)
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "shared": to_list_array(key.astype(np.int32), run_lengths),
            "crowded": to_list_array(
                key[is_hot], np.add.reduceat(is_hot, run_starts, dtype=np.int64)
            ),
        }
    )


def _emit_excerpts(
    batches: Batches, window: int, to: Buckets, share: int, shares: int
) -> Batches:
    return to.pack_together(
        _extract_shared_excerpts(batches, window, to, share, shares)
    )


def _extract_shared_excerpts(
    batches: Batches, window: int, to: Buckets, share: int, shares: int
) -> Batches:
    """Yield the excerpts for one shard of the shared keys. Identical windows have the same key, and hence shard."""
    for block in iter_blocks(batches):
        texts = Texts.of(block["text"])
        excerpts = _Excerpts.of(texts, *numbers(block, "doc_id"), window)
        shared_keys = block["shared"].flatten().to_numpy()
        excerpts = excerpts.take(
            pd.Index(excerpts.key.astype(np.int32)).isin(
                shared_keys[shared_keys % shares == share]
            )
        )
        is_hot = pd.Index(excerpts.key).isin(block["crowded"].flatten().to_numpy())
        yield _deduplicate_excerpts(texts.data, excerpts.take(~is_hot), window, to)
        excerpts = excerpts.take(is_hot)
        for chunk in slices_by_size(excerpts.windows, _WINDOWS_PER_SORT // 4):
            yield _deduplicate_excerpts(
                texts.data,
                excerpts.take(chunk).one_by_one(texts.data, window),
                window,
                to,
            )


def _deduplicate_excerpts(
    data: np.ndarray, excerpts: _Excerpts, window: int, to: Buckets
) -> pa.RecordBatch:
    """Return one record per distinct excerpt, with its start offsets in the block's earliest document containing it.

    Duplicates in later documents are already resolved, so they are emitted without text and partitioned by document.
    """
    suffixes = Suffixes(data, excerpts.position, excerpts.windows + window - 1)
    classes, min_doc_ids = min_label_per_suffix_class(
        suffixes, excerpts.key, excerpts.doc_id
    )
    resolved = (
        _Marks(excerpts.doc_id, excerpts.start, excerpts.windows)
        .take(excerpts.doc_id > min_doc_ids)
        .merged(window)
    )
    unresolved_idx = np.flatnonzero(excerpts.doc_id == min_doc_ids)
    unresolved_idx = unresolved_idx[np.argsort(classes[unresolved_idx], kind="stable")]
    run_starts, run_lengths = find_runs(classes[unresolved_idx])
    distinct = excerpts.take(unresolved_idx[run_starts])
    byte_lengths = distinct.windows + window - 1
    zeros = np.zeros(len(resolved.doc_id), np.int64)
    return to.address(
        np.r_[distinct.key, resolved.doc_id],
        key=np.r_[distinct.key, zeros].astype(np.int32),
        doc_id=np.r_[distinct.doc_id, resolved.doc_id],
        starts=to_list_array(
            np.r_[excerpts.start[unresolved_idx], resolved.start].astype(np.int32),
            np.r_[run_lengths, zeros + 1],
        ),
        windows=np.r_[distinct.windows, resolved.windows].astype(np.int32),
        text=to_binary_array(
            data[ranges(distinct.position, byte_lengths)], np.r_[byte_lengths, zeros]
        ),
    )


class _Marks(NamedTuple):
    """Runs of repeated windows."""

    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Marks":
        return _Marks(*(column[indexer] for column in self))

    def merged(self, window: int) -> "_Marks":
        """Merge marks whose byte ranges overlap or are adjacent, and sort them by document and start offset."""
        doc_ids, rank = np.unique(self.doc_id, return_inverse=True)
        starts = (rank << 32) + self.start
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate(
            (starts + self.windows + window - 1)[order]
        )
        run_starts, run_lengths = find_runs(np.cumsum(starts > np.roll(max_ends, 1)))
        starts = starts[run_starts]
        ends = max_ends[run_starts + run_lengths - 1]
        return _Marks(
            doc_ids[starts >> 32],
            starts.astype(np.int32),
            (ends - starts - window + 1).astype(np.int32),
        )


def _is_resolved(excerpts: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the records that have no text or exactly duplicate an excerpt from an earlier document."""
    key, doc_ids = numbers(excerpts, "key", "doc_id")
    data, offsets = Texts.of(excerpts["text"])
    lengths = np.diff(offsets)
    is_resolved = lengths == 0
    nonempty_idx = np.flatnonzero(lengths)
    _, min_doc_ids = min_label_per_suffix_class(
        Suffixes(data, offsets[nonempty_idx], lengths[nonempty_idx]),
        key[nonempty_idx],
        doc_ids[nonempty_idx],
    )
    is_resolved[nonempty_idx] = min_doc_ids < doc_ids[nonempty_idx]
    return is_resolved


def _resolve_exact_duplicates(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    is_resolved = _is_resolved(excerpts)
    bucket = pc.if_else(is_resolved, ANY_BUCKET, excerpts["bucket"])
    text = pc.if_else(is_resolved, b"", excerpts["text"])
    return _with_columns(excerpts, bucket=bucket, text=text)


def _mark_repeated_windows(
    records: pa.RecordBatch, window: int, to: Buckets
) -> pa.RecordBatch:
    """Sort one bucket's suffixes and emit a mark for each run of windows that occur in an earlier document."""
    key, doc_ids, windows = numbers(records, "key", "doc_id", "windows")
    is_resolved = _is_resolved(records)
    resolved_idx = np.flatnonzero(is_resolved)
    unresolved_idx = np.flatnonzero(~is_resolved)
    matches = [(resolved_idx, np.zeros_like(resolved_idx), windows[resolved_idx])]

    unresolved_idx = unresolved_idx[np.argsort(key[unresolved_idx])]
    run_starts, run_lengths = find_runs(key[unresolved_idx])
    shared_runs = np.flatnonzero(run_lengths > 1)
    for chunk in slices_by_size(
        np.add.reduceat(windows[unresolved_idx], run_starts)[shared_runs],
        _WINDOWS_PER_SORT,
    ):
        candidate_idx = unresolved_idx[
            ranges(run_starts[shared_runs[chunk]], run_lengths[shared_runs[chunk]])
        ]
        excerpt_idx, window_offsets, window_counts = _find_repeated_windows(
            records.take(candidate_idx), window
        )
        matches.append((candidate_idx[excerpt_idx], window_offsets, window_counts))

    excerpt_idx, window_offsets, window_counts = map(np.concatenate, zip(*matches))
    starts = records["starts"].take(excerpt_idx)
    parent_idx = starts.value_parent_indices().to_numpy()
    marks = _Marks(
        doc_ids[excerpt_idx][parent_idx],
        starts.flatten().to_numpy() + window_offsets[parent_idx],
        window_counts[parent_idx],
    ).merged(window)
    return to.pack(marks.doc_id, **marks._asdict())


def _find_repeated_windows(
    excerpts: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpt index, offset within the excerpt, and window count of each run of repeated windows."""
    key, doc_ids, windows = numbers(excerpts, "key", "doc_id", "windows")
    data, offsets = Texts.of(excerpts["text"])
    excerpt_idx = lengths_to_run_ids(windows)
    position = ranges(offsets[:-1], windows)
    key_and_prefix = (
        key[excerpt_idx].astype(np.uint32) | sliding_uint64(data)[position] << 48
    )
    suffixes = Suffixes(data, position, np.full(len(position), window))
    repeated_idx = np.flatnonzero(
        min_label_per_suffix_class(suffixes, key_and_prefix, doc_ids[excerpt_idx])[1]
        < doc_ids[excerpt_idx]
    )
    run_starts, run_lengths = find_runs(
        position[repeated_idx] - np.arange(len(repeated_idx))
    )
    run_starts = repeated_idx[run_starts]
    return (
        excerpt_idx[run_starts],
        position[run_starts] - offsets[excerpt_idx[run_starts]],
        run_lengths,
    )


def _merge_spans_by_document(records: pa.RecordBatch, window: int) -> pa.RecordBatch:
    marks = _Marks(*numbers(records, *_Marks._fields)).merged(window)
    run_starts, run_lengths = find_runs(marks.doc_id)
    spans = pa.StructArray.from_arrays(
        [marks.start, marks.start + marks.windows + window - 1], ["start", "end"]
    )
    return pa.record_batch(
        {"doc_id": marks.doc_id[run_starts], "spans": to_list_array(spans, run_lengths)}
    )
