"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantized separately, so two small codebooks define a fine grid of cells. A query uses a
heap to probe cells in order of their summed half distances, until they cover a given fraction of all entries. The
candidates are then reranked by exact distance. The probe fraction is calibrated to a target recall when the index is
built: it is small for clustered vectors, and large for vectors with no structure to exploit.

Entries are split into equal-sized shards, so a heavily skewed cell spans many shards. Queries are not broadcast: each
is shuffled to the shards it probes, where it is processed in a streaming pass.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
    try_divide,
    xxhash64,
)

from rotorlens.llm.arrays import (
    to_list_array,
    mix64,
    numbers,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from rotorlens.llm.documents import deduplicate_by_id
from rotorlens.llm.tasks import Batches, map_batches, stored
from rotorlens.scale.sizing import get_shuffle_parallelism

# Maximum number of vectors used to fit the codebooks and calibrate the probe fraction, sampled by id hash.
SAMPLE_SIZE = 16_384
TARGET_RECALL = 0.98
ENTRIES_PER_SHARD = 16_384

_MAX_CENTROIDS = 512
_ENTRIES_PER_CELL = 8
_KMEANS_STEPS = 12
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
_MIN_CANDIDATES_PER_NEIGHBOUR = 8


@dataclass(frozen=True)
class Codebooks:
    """The centroids for each half of a vector. Centroids i and j map to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from every vector to every centroid, as one matrix per half."""
        return list(
            map(
                _squared_distances,
                np.array_split(vectors, 2, axis=1),
                (self.first, self.second),
            )
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = (
            distances.argmin(axis=1) for distances in self.half_distances(vectors)
        )
        return first_codes * len(self.second) + second_codes

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A cell is pushed onto the heap only after its row predecessor is popped."""
        halves = [
            sorted(zip(half[0].tolist(), range(half.size)))
            for half in self.half_distances(vector[None])
        ]
        (row_distances, rows), (column_distances, columns) = (
            zip(*half) for half in halves
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    heap, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


@dataclass(frozen=True)
class ShardLayout:
    """Maps cells to consecutive slot ranges, split into shards. Its size is bounded by the number of cells."""

    codebooks: Codebooks
    cell_offsets: np.ndarray
    shard_size: int


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` holds each `vec_id`, `vector` and `cell`; `share` is the fraction to probe."""

    grid: ShardLayout
    entries: DataFrame
    dimensions: int
    share: float

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        share: float | None = None,
        skip_own: bool = True,
    ) -> DataFrame:
        """Find the approximate k nearest neighbours of each query, given as `vec_id` and `embedding`.

        Returns up to k rows per query, with `query_id`, `rank`, `vec_id` and the Euclidean distance as `score`. Ties
        go to the smaller id. `skip_own` excludes the entry with the query's id. A `share` of 1 makes the search exact.
        Invalid queries are filtered out as in `build_multi_index`.
        """
        spark = queries.sparkSession
        grid = spark.sparkContext.broadcast(self.grid)
        num_partitions = get_shuffle_parallelism(spark)
        min_candidates = max(
            (share or self.share) * self.grid.cell_offsets[-1],
            _MIN_CANDIDATES_PER_NEIGHBOUR * k,
        )
        queries = (
            _filter_valid_vectors(queries)
            .where(size("vector") == self.dimensions)
            .repartition(num_partitions, "vec_id")
        )
        base_schema = "shard long, vec_id long, vector array<double>"
        entries = map_batches(
            self.entries,
            _assign_entries_to_shards,
            f"{base_schema}, cell long",
            grid=grid,
        )
        probes = map_batches(
            queries,
            _probe,
            f"{base_schema}, cells array<long>",
            grid=grid,
            visited=min_candidates,
        )
        by_shard = entries.unionByName(probes, allowMissingColumns=True).repartition(
            num_partitions, "shard"
        )
        candidates = map_batches(
            by_shard.sortWithinPartitions("shard", asc_nulls_last("cell")),
            _rerank,
            "query_id long, vec_id long, score double",
            k=k,
            skip_own=skip_own,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def build_multi_index(
    embeddings: DataFrame,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> MultiIndex:
    """Build an index from the `vec_id` and `embedding` columns.

    Drops vectors that are null, empty or all zero, contain a null or non-finite value, or differ from the most common
    length. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored. Searching
    an empty index returns no results.
    """
    vectors = _filter_valid_vectors(embeddings)
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    vectors = vectors.where(size("vector") == dimensions)
    id_hash = xxhash64("vec_id")
    sampled = (
        vectors.where((id_hash / 2.0**64 + 0.5) * num_vectors <= 2 * sample_size + 64)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    sample = (
        _to_matrix(sampled.toArrow()["vector"].combine_chunks())
        if num_vectors
        else np.zeros((1, 2))
    )
    num_centroids = min(
        max(math.isqrt(num_vectors // _ENTRIES_PER_CELL), 1),
        len(sample),
        _MAX_CENTROIDS,
    )
    codebooks = Codebooks.fit(sample, num_centroids)

    codebooks_bc = embeddings.sparkSession.sparkContext.broadcast(codebooks)
    entries = stored(
        map_batches(
            vectors,
            _quantize,
            "vec_id long, vector array<double>, cell long",
            codebooks=codebooks_bc,
        )
    )
    cells, counts = numbers(entries.groupBy("cell").count().toArrow(), "cell", "count")
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cells] = counts
    grid = ShardLayout(codebooks, lengths_to_offsets(cell_sizes), entries_per_shard)
    return MultiIndex(
        grid,
        entries,
        dimensions,
        _calibrate_probe_fraction(codebooks, sample, target_recall),
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` results that also appear in `approximate`, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(vectors, "vec_id", "vector").where(
        is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from the first points, which are already in random order.

    Any codebook is valid; a better one only makes the search faster.
    """
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        order = np.argsort(labels, kind="stable")
        starts, sizes = find_runs(labels[order])
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _calibrate_probe_fraction(
    codebooks: Codebooks, sample: np.ndarray, target_recall: float
) -> float:
    """Estimate the fraction of entries to probe for `target_recall`, using a brute-force search of the sample.

    The estimate is conservative, because neighbours are closer in the full table than in a sample.
    """
    rows, columns = np.divmod(codebooks.cells_of(sample), len(codebooks.second))
    queries = sample[:_CALIBRATION_QUERIES]
    fractions = []
    for distances, first, second in zip(
        _squared_distances(queries, sample), *codebooks.half_distances(queries)
    ):
        neighbours = np.argsort(distances)[1 : _CALIBRATION_NEIGHBOURS + 1]
        cell_distances = first[rows] + second[columns]
        fractions.extend(
            (cell_distances <= cell_distances[neighbours, None]).mean(axis=1)
        )
    return float(np.quantile(fractions or [1.0], target_recall, method="higher"))


def _quantize(batches: Batches, codebooks: Broadcast) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(codebooks.value.cells_of(_to_matrix(batch["vector"])))
        )


def _assign_entries_to_shards(batches: Batches, grid: Broadcast) -> Batches:
    """Assign shards by hashing each entry to a slot in its cell, which spreads a large cell evenly over its shards."""
    offsets = grid.value.cell_offsets
    for batch in batches:
        ids, cells = numbers(batch, "vec_id", "cell")
        slots = offsets[cells] + mix64(ids).view(np.int64) % (
            offsets[cells + 1] - offsets[cells]
        )
        yield batch.add_column(0, "shard", pa.array(slots // grid.value.shard_size))


def _probe(batches: Batches, grid: Broadcast, visited: float) -> Batches:
    """Emit one row per query and probed shard, listing the cells to scan in that shard."""
    codebooks = grid.value.codebooks
    offsets = grid.value.cell_offsets
    shard_size = grid.value.shard_size
    cell_sizes = np.diff(offsets).tolist()
    for batch in batches:
        for row, vector in enumerate(_to_matrix(batch["vector"])):
            cells, num_candidates = [], 0
            for cell in filter(
                cell_sizes.__getitem__, codebooks.cells_by_distance(vector)
            ):
                cells.append(cell)
                num_candidates += cell_sizes[cell]
                if num_candidates >= visited:
                    break
            cells = np.sort(cells)
            first_shards = offsets[cells] // shard_size
            shards_per_cell = (offsets[cells + 1] - 1) // shard_size - first_shards + 1
            shards = ranges(first_shards, shards_per_cell)
            starts, counts = find_runs(shards)
            probes = batch.take(np.full(len(starts), row)).add_column(
                0, "shard", pa.array(shards[starts])
            )
            yield probes.append_column(
                "cells", to_list_array(np.repeat(cells, shards_per_cell), counts)
            )


def _split_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches at each shard boundary, and between a shard's entries and its queries."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, length in zip(
            *find_runs(shards, batch["cell"].is_null().to_numpy(zero_copy_only=False))
        ):
            yield shards[start], batch.slice(start, length)


def _rerank(batches: Batches, k: int, skip_own: bool) -> Batches:
    for _, shard_batches in groupby(_split_by_shard(batches), key=lambda pair: pair[0]):
        entries = []
        for _, batch in shard_batches:
            if batch["cell"][0].is_valid:
                entries.append(batch)
            elif entries:
                yield _nearest_in_shard(pa.concat_batches(entries), batch, k, skip_own)


def _nearest_in_shard(
    entries: pa.RecordBatch, probes: pa.RecordBatch, k: int, skip_own: bool
) -> pa.RecordBatch:
    (ids, cells), vectors = numbers(entries, "vec_id", "cell"), _to_matrix(
        entries["vector"]
    )
    results = []
    for query_id, query, probe_cells in zip(
        probes["vec_id"].to_numpy(), _to_matrix(probes["vector"]), probes["cells"]
    ):
        starts, ends = (
            np.searchsorted(cells, probe_cells.values, side)
            for side in ("left", "right")
        )
        candidates = ranges(starts, ends - starts)
        if skip_own:
            candidates = candidates[ids[candidates] != query_id]
        differences = vectors.take(candidates, axis=0)
        differences -= query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        nearest = np.lexsort((ids[candidates], distances))[:k]
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                distances[nearest],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
