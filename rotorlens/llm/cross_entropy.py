"""Cross-entropy difference scoring of documents against a target corpus (Moore and Lewis, 2010).

Two word-bigram models with the same vocabulary and smoothing are trained, one on the target and one on the whole
(background) corpus. A document's score is its mean per-token loss under the target model minus that under the
background model. Lower scores are closer to the target, and words that are rare in both cancel out.

The bigram table grows with the corpus and stays distributed. Only the most frequent bigrams are broadcast and scored
map-side. Any other bigram cannot be a hot key, so all its occurrences are shuffled to one bucket. Its background count
is recomputed there, so only the target's rows of the table need to be shuffled with them.

The vocabulary grows too, and only its most frequent words (the head) are broadcast. If that leaves a tail, a task
cannot distinguish tail words from unknown words. Bigrams with a word outside the head (tail pairs) are then keyed by
hash instead, and their words, counts and smoothing statistics are looked up with skew-aware joins.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from rotorlens.llm.arrays import numbers, lengths_to_offsets, lengths_to_run_ids
from rotorlens.llm.documents import (
    doc_id,
    deduplicate_by_id,
    total_bytes,
    sanitized_text,
)
from rotorlens.llm.parcels import Buckets, parcel_schema
from rotorlens.llm.tasks import Batches, map_batches, scratch_tables, stored
from rotorlens.llm.texts import MEBIBYTE, iter_blocks, hash_words
from rotorlens.scale.lookup import lookup_join

MIN_WORD_COUNT = 2
BROADCAST_WORDS = 2**20
BROADCAST_BIGRAMS = 2**19
DISCOUNT = 0.75

_MODELS = ("target", "background")
_EDGE, _UNKNOWN, _FIRST_WORD = range(3)
_NO_BIGRAM = -1
_BLOCK_BYTES = 4 * MEBIBYTE
_TABLE_BATCHES_PER_CHUNK = 32

# Losses are fixed-point integers so that their sums do not depend on the order of addition.
_UNITS_PER_BIT = 2**20
_SUM_COLUMN_TYPES = {
    "doc_id": "long",
    "tokens": "long",
    "target": "long",
    "background": "long",
}
_TERM_COLUMNS = ("bigram", "times_in_target", *_SUM_COLUMN_TYPES)

_PAIR_COLUMNS = ("previous", "word")
_TOTAL_COLUMNS = ("target_total", "background_total")
_FOLLOWER_COLUMNS = ("target_followers", "background_followers")
_WORD_TOTAL_COLUMNS = ("target_word_total", "background_word_total")


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary shared by both models: the hashes of the head words and the number of tail words.

    Only head words have ids. There are `size` ids, including 0 for a text boundary and 1 for the unknown word.
    """

    hashes: np.ndarray
    tail_size: int

    @property
    def size(self) -> int:
        return _FIRST_WORD + len(self.hashes)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigrams encoded as `previous * size + id`, and each text's token count (words plus end token).

        If the vocabulary has a tail, tail pairs are encoded as `_NO_BIGRAM`.
        """
        hashes, word_counts = hash_words(texts)
        ids = self._ids(hashes, word_counts)
        bigrams = ids[:-1] * self.size + ids[1:]
        if self.tail_size:
            bigrams[_is_tail_pair(ids)] = _NO_BIGRAM
        return bigrams, word_counts + 1

    def outer_pairs(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each tail pair's text index and its two word keys: the id for a head word, otherwise the hash."""
        hashes, word_counts = hash_words(texts)
        ids = self._ids(hashes, word_counts)
        keys = np.where(
            ids == _UNKNOWN,
            np.insert(hashes, lengths_to_offsets(word_counts), _EDGE),
            ids,
        )
        is_tail = _is_tail_pair(ids)
        return [
            lengths_to_run_ids(word_counts + 1)[is_tail],
            keys[:-1][is_tail],
            keys[1:][is_tail],
        ]

    def has_id(self, key_col: str) -> Column:
        return col(key_col).between(0, self.size - 1)

    def _ids(self, hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return np.insert(
            self._index.get_indexer(hashes) + _FIRST_WORD,
            lengths_to_offsets(word_counts),
            _EDGE,
        )


def _is_tail_pair(ids: np.ndarray) -> np.ndarray:
    return (ids[:-1] == _UNKNOWN) | (ids[1:] == _UNKNOWN)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting over add-one unigrams. Each array has a row per model and a column per id."""

    per_count: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray

    @classmethod
    def of(
        cls, totals: np.ndarray, followers: np.ndarray, unigram: np.ndarray
    ) -> "Smoothing":
        """Build the smoothing from each id's total count, number of distinct followers and unigram probability."""
        inverse_totals = 1 / np.maximum(totals, 1)
        backoff = np.where(totals > 0, DISCOUNT * followers * inverse_totals, 1.0)
        return cls(inverse_totals, backoff, unigram)

    def losses(self, table: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return each model's loss for each row of a bigram table."""
        bigrams, *counts = numbers(table, "bigram", *_MODELS)
        return self.losses_at(*np.divmod(bigrams, self.unigram.shape[1]), counts)

    def losses_at(
        self, previous: np.ndarray, word: np.ndarray, counts: list[np.ndarray]
    ) -> np.ndarray:
        """Return each model's loss for each (`previous`, `word`) bigram, given its count in that model."""
        discounted = np.maximum(np.array(counts) - DISCOUNT, 0) * self.per_count.take(
            previous, axis=1
        )
        probability = discounted + self.backoff.take(
            previous, axis=1
        ) * self.unigram.take(word, axis=1)
        return np.rint(-np.log2(probability) * _UNITS_PER_BIT).astype(np.int64)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    min_word_count: int = MIN_WORD_COUNT,
    broadcast_words: int = BROADCAST_WORDS,
    broadcast_bigrams: int = BROADCAST_BIGRAMS,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and, in bits per token, `target_entropy`, `background_entropy` and `score`.

    `target` only needs a `text` column. The vocabulary is every target word that occurs at least `min_word_count` times.
    Other words are counted and scored as unknown. `broadcast_words` and `broadcast_bigrams` only affect the query plan.

    A null or empty text has only the end token, and texts are never truncated. An empty target gives a uniform model.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input gives an
    empty result.
    """
    spark = docs.sparkSession
    texts, target = deduplicate_by_id(
        docs.select(doc_id(), sanitized_text())
    ), target.select(sanitized_text())
    with scratch_tables() as materialize:
        target = materialize(target)
        buckets = Buckets.sized(
            spark, total_bytes(texts) + total_bytes(target), 8 * MEBIBYTE
        )
        words = map_batches(target, _count_words, "word long, count long")
        words = materialize(
            words.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where(col("count") >= min_word_count)
        )
        head_hashes = np.sort(
            _collect_most_frequent(words, "count", broadcast_words)["word"].to_numpy()
        )
        vocabulary = Vocabulary(head_hashes, words.count() - len(head_hashes))
        vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

        counts_schema = parcel_schema(bigram="long", target="long", background="long")
        target_counts, background_counts = (
            map_batches(
                df.select("text"),
                _count_bigrams,
                counts_schema,
                model=model,
                vocabulary=vocabulary_bc,
                to=buckets,
            )
            for model, df in zip(_MODELS, (target, texts))
        )
        bigram_schema = "bigram long, target long, background long"
        bigram_counts = materialize(
            buckets.reduce(
                target_counts.union(background_counts),
                _sum_bigram_counts,
                bigram_schema,
                combine=_sum_bigram_counts,
            )
        )
        context_counts = bigram_counts.select(
            expr(f"bigram div {vocabulary.size}").alias("previous"), *_MODELS
        )
        if vocabulary.tail_size:
            tail_pairs = _build_tail_pairs(
                target, texts, words, vocabulary_bc, materialize
            )
            pair_counts = materialize(
                _sum_by_keys(tail_pairs.drop("doc_id"), *_PAIR_COLUMNS)
            )
            context_counts = context_counts.unionByName(pair_counts.drop("word"))
        context_stats = materialize(_aggregate_context_stats(context_counts))
        mass = _unigram_mass(context_stats, vocabulary)
        smoothing = _build_head_smoothing(context_stats, vocabulary, mass)
        frequent = _collect_most_frequent(
            bigram_counts, "background", broadcast_bigrams
        )
        frequent = spark.sparkContext.broadcast(
            (frequent["bigram"].to_numpy(), smoothing.losses(frequent))
        )

        terms_schema = parcel_schema(**dict.fromkeys(_TERM_COLUMNS, "long"))
        doc_terms = map_batches(
            texts,
            _score_or_route_bigrams,
            terms_schema,
            vocabulary=vocabulary_bc,
            frequent=frequent,
            to=buckets,
        )
        target_terms = map_batches(
            bigram_counts.where("target > 0").drop("background"),
            _emit_target_counts,
            terms_schema,
            to=buckets,
        )
        smoothing = spark.sparkContext.broadcast(smoothing)
        sums = buckets.reduce(
            doc_terms.union(target_terms),
            _score_rare_bigrams,
            parcel_schema(**_SUM_COLUMN_TYPES),
            smoothing=smoothing,
            to=buckets,
        )
        sums = buckets.reduce(
            sums,
            _sum_by_document,
            "doc_id long, tokens long, target long, background long",
        )
        if vocabulary.tail_size:
            pair_losses = materialize(
                _compute_pair_losses(pair_counts, context_stats, mass)
            )
            sums = _sum_by_keys(
                sums.unionByName(_compute_pair_terms(tail_pairs, pair_losses)), "doc_id"
            )
        sums = stored(sums)
    denominator = col("tokens") * _UNITS_PER_BIT
    return sums.select(
        "doc_id",
        col("tokens").alias("n_tokens"),
        (col("target") / denominator).alias("target_entropy"),
        (col("background") / denominator).alias("background_entropy"),
        ((col("target") - col("background")) / denominator).alias("score"),
    )


def _collect_most_frequent(df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect rows above the lowest count threshold that keeps at most `limit` rows. The count histogram is small."""
    histogram = (
        df.groupBy(count_col)
        .agg(count("*").alias("rows"))
        .toArrow()
        .sort_by([(count_col, "descending")])
    )
    excluded_counts = histogram[count_col].to_numpy()[
        np.cumsum(histogram["rows"]) > limit
    ]
    return df.where(col(count_col) > int(excluded_counts.max(initial=0))).toArrow()


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def _aggregate_context_stats(context_counts: DataFrame) -> DataFrame:
    """Aggregate counts per context word. Every token has a successor, so a context total is also the unigram count."""
    return context_counts.groupBy("previous").agg(
        *(F.sum(model).alias(name) for model, name in zip(_MODELS, _TOTAL_COLUMNS)),
        *(
            count_if(col(model) > 0).alias(name)
            for model, name in zip(_MODELS, _FOLLOWER_COLUMNS)
        ),
    )


def _unigram_mass(context_stats: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return one row per model with the sum of its add-one unigram counts over both head and tail."""
    token_totals = context_stats.agg(*(F.sum(name) for name in _TOTAL_COLUMNS)).first()
    return np.array(
        [
            [(total or 0) + vocabulary.size + vocabulary.tail_size]
            for total in token_totals
        ]
    )


def _build_head_smoothing(
    context_stats: DataFrame, vocabulary: Vocabulary, mass: np.ndarray
) -> Smoothing:
    """Build the smoothing for the head vocabulary. Collects one row per id to the driver."""
    ids, *columns = numbers(
        context_stats.where(vocabulary.has_id("previous")).toArrow(),
        "previous",
        *_TOTAL_COLUMNS,
        *_FOLLOWER_COLUMNS,
    )
    statistics = np.zeros((len(columns), vocabulary.size), np.int64)
    statistics[:, ids] = columns
    totals, followers = np.split(statistics, 2)
    return Smoothing.of(totals, followers, (totals + 1) / mass)


def _build_tail_pairs(
    target: DataFrame,
    texts: DataFrame,
    words: DataFrame,
    vocabulary: Broadcast,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count the tail pairs in the target and in each document. Hashes not in `words` map to the unknown word."""
    schema = "doc_id long, previous long, word long, target long, background long"
    target_pairs, background_pairs = (
        map_batches(df, _count_tail_pairs, schema, model=model, vocabulary=vocabulary)
        for model, df in zip(
            _MODELS, (target.withColumn("doc_id", lit(0).cast("long")), texts)
        )
    )
    pairs = materialize(target_pairs.union(background_pairs))
    for key_col in _PAIR_COLUMNS:
        known_words = words.select(
            col("word").alias(key_col), lit(True).alias("is_known")
        )
        key = when(
            vocabulary.value.has_id(key_col) | col("is_known"), col(key_col)
        ).otherwise(_UNKNOWN)
        pairs = (
            lookup_join(pairs, known_words, [key_col], "left")
            .withColumn(key_col, key)
            .drop("is_known")
        )
    return materialize(pairs)


def _compute_pair_losses(
    pair_counts: DataFrame, context_stats: DataFrame, mass: np.ndarray
) -> DataFrame:
    """Compute each model's loss for each distinct tail pair that occurs in a document."""
    word_totals = context_stats.select("previous", *_TOTAL_COLUMNS).toDF(
        "word", *_WORD_TOTAL_COLUMNS
    )
    pairs_with_stats = lookup_join(
        lookup_join(pair_counts.where("background > 0"), context_stats, ["previous"]),
        word_totals,
        ["word"],
    )
    return map_batches(
        pairs_with_stats,
        _score_pairs,
        "previous long, word long, target long, background long",
        mass=mass,
    )


def _compute_pair_terms(pairs: DataFrame, losses: DataFrame) -> DataFrame:
    """Compute each tail pair's contribution to its document's losses. `tokens` is 0 because it is already counted."""
    doc_pairs = pairs.where("background > 0").select(
        "doc_id", *_PAIR_COLUMNS, col("background").alias("times")
    )
    terms = ((col("times") * col(model)).alias(model) for model in _MODELS)
    return lookup_join(doc_pairs, losses, _PAIR_COLUMNS).select(
        "doc_id", lit(0).alias("tokens"), *terms
    )


def _sum_records_by_key(records: pa.RecordBatch, key_col: str) -> dict[str, np.ndarray]:
    """Group records by `key_col` and sum the other columns. A `bucket` column is preserved rather than summed."""
    group_ids, keys = pd.factorize(records[key_col].to_numpy())
    sums = {name: np.zeros(len(keys), np.int64) for name in records.column_names}
    for name, column in sums.items():
        if name in (key_col, "bucket"):
            column[group_ids] = records[name].to_numpy()
        else:
            np.add.at(column, group_ids, records[name].to_numpy())
    return sums


def _count_words(batches: Batches) -> Batches:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        yield pa.record_batch(
            list(np.unique(hash_words(block["text"])[0], return_counts=True)),
            ["word", "count"],
        )


def _count_bigrams(
    batches: Batches, model: str, vocabulary: Broadcast, to: Buckets
) -> Batches:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        bigrams, counts = np.unique(
            vocabulary.value.bigrams(block["text"])[0], return_counts=True
        )
        bigrams, counts = bigrams[bigrams != _NO_BIGRAM], counts[bigrams != _NO_BIGRAM]
        yield to.pack(
            bigrams,
            bigram=bigrams,
            **{name: counts * (name == model) for name in _MODELS},
        )


def _count_tail_pairs(batches: Batches, model: str, vocabulary: Broadcast) -> Batches:
    keys = ["doc_id", *_PAIR_COLUMNS]
    for block in iter_blocks(batches):
        text_indices, previous, word = vocabulary.value.outer_pairs(block["text"])
        pairs = pa.table(
            [block["doc_id"].take(text_indices), previous, word], keys
        ).group_by(keys, use_threads=False)
        *key_values, counts = numbers(
            pairs.aggregate([([], "count_all")]), *keys, "count_all"
        )
        yield pa.record_batch(
            [*key_values, *(counts * (name == model) for name in _MODELS)],
            [*keys, *_MODELS],
        )


def _score_pairs(batches: Batches, mass: np.ndarray) -> Batches:
    """Score tail pairs. Each row holds the statistics of both its words, so the row index serves as both word ids."""
    for batch in batches:
        totals, followers, word_totals = (
            np.array(numbers(batch, *names))
            for names in (_TOTAL_COLUMNS, _FOLLOWER_COLUMNS, _WORD_TOTAL_COLUMNS)
        )
        smoothing = Smoothing.of(totals, followers, (word_totals + 1) / mass)
        row_indices = np.arange(len(batch))
        losses = smoothing.losses_at(row_indices, row_indices, numbers(batch, *_MODELS))
        yield pa.record_batch(
            [*numbers(batch, *_PAIR_COLUMNS), *losses], [*_PAIR_COLUMNS, *_MODELS]
        )


def _sum_bigram_counts(records: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(_sum_records_by_key(records, "bigram"))


def _pack_terms(to: Buckets, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack term records into buckets keyed on `by`, filling omitted columns with zeros."""
    return to.pack(
        by, **(dict.fromkeys(_TERM_COLUMNS, np.zeros(len(by), np.int64)) | columns)
    )


def _score_or_route_bigrams(
    batches: Batches, vocabulary: Broadcast, frequent: Broadcast, to: Buckets
) -> Batches:
    """Emit each document's token count and frequent-bigram losses as a `_NO_BIGRAM` term, and bucket rare bigrams."""
    bigram_index = pd.Index(frequent.value[0])
    losses = np.pad(frequent.value[1], [(0, 0), (0, 1)])
    for block in iter_blocks(batches):
        (doc_ids,), (bigrams, token_counts) = numbers(
            block, "doc_id"
        ), vocabulary.value.bigrams(block["text"])
        indices = bigram_index.get_indexer(bigrams)
        sums = [
            np.add.reduceat(model_losses, lengths_to_offsets(token_counts)[:-1])
            for model_losses in losses.take(indices, axis=1)
        ]
        yield _pack_terms(
            to,
            doc_ids,
            bigram=np.full(len(doc_ids), _NO_BIGRAM),
            **dict(zip(_SUM_COLUMN_TYPES, [doc_ids, token_counts, *sums])),
        )
        is_rare = (indices < 0) & (bigrams != _NO_BIGRAM)
        rare_bigrams = bigrams[is_rare]
        rare_doc_ids = np.repeat(doc_ids, token_counts)[is_rare]
        yield _pack_terms(
            to,
            rare_bigrams,
            bigram=rare_bigrams,
            doc_id=rare_doc_ids,
            tokens=np.ones_like(rare_bigrams),
        )


def _emit_target_counts(batches: Batches, to: Buckets) -> Batches:
    for chunk in batched(batches, _TABLE_BATCHES_PER_CHUNK):
        bigrams, counts = numbers(pa.concat_batches(chunk), "bigram", "target")
        yield _pack_terms(to, bigrams, bigram=bigrams, times_in_target=counts)


def _score_rare_bigrams(
    terms: pa.RecordBatch, smoothing: Broadcast, to: Buckets
) -> pa.RecordBatch:
    """Compute the losses of each rare bigram occurrence, then sum the bucket's terms by document."""
    bigrams, target_counts, doc_ids, token_counts, *losses = numbers(
        terms, *_TERM_COLUMNS
    )
    losses = np.array(losses)
    rare_indices = np.flatnonzero(bigrams != _NO_BIGRAM)
    group_ids, unique_bigrams = pd.factorize(bigrams[rare_indices])
    counts = (
        np.bincount(group_ids, column[rare_indices])
        for column in (target_counts, token_counts)
    )
    bigram_counts = pa.record_batch([unique_bigrams, *counts], ["bigram", *_MODELS])
    losses[:, rare_indices] = smoothing.value.losses(bigram_counts).take(
        group_ids, axis=1
    )
    doc_lengths = np.where(bigrams == _NO_BIGRAM, token_counts, 0)
    sums = _sum_records_by_key(
        pa.record_batch(
            [doc_ids, doc_lengths, *losses], list(_SUM_COLUMN_TYPES)
        ).filter(token_counts > 0),
        "doc_id",
    )
    return to.pack(sums["doc_id"], **sums)


def _sum_by_document(sums: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(_sum_records_by_key(sums, "doc_id"))
