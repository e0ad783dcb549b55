"""SentencePiece encoding, decoding and sampling of distinct segmentations for subword regularization.

Sampling uses the Gumbel-top-k trick (Kool et al., 2019): after adding independent Gumbel noise to the log-probability
of every segmentation, the top k are a sample without replacement. An A* search finds them without enumerating the rest.
Its agenda is a priority queue of disjoint sets of lattice paths, keyed by each set's maximum perturbed score. That
score is itself Gumbel-distributed, located at the log of the set's total probability, so the heuristic is exact and a
set's best path is an ordinary sample from it.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    xxhash64,
)

from rotorlens.llm.arrays import to_list_array, lengths_to_run_ids
from rotorlens.llm.documents import doc_id, text_bytes, sanitized_text
from rotorlens.llm.piece_lattice import Lattice, piece_vocabulary
from rotorlens.llm.tasks import Batches, map_batches, prepare_workers
from rotorlens.llm.texts import iter_blocks
from rotorlens.llm.tokens import broadcast_file

SAMPLES = 2
ALPHA = 0.5


def encode_pieces(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Encode each full text to ids using the model's default segmentation. Null or empty text gives an empty array."""
    prepare_workers(spark)
    model = broadcast_file(spark, model_path)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = piece_vocabulary(model.value).processor
        for texts in batches:
            yield pa.array(
                (np.int32(processor.encode(text.as_py() or "")) for text in texts),
                pa.list_(pa.int32()),
            )

    return encode(make_valid_utf8(text))


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode each array of ids to text. Nulls and special ids produce no text, and invalid UTF-8 becomes U+FFFD."""
    prepare_workers(spark)
    model = broadcast_file(spark, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(piece_vocabulary(model.value).decode, batches)

    return decode(ids)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Draw `samples` distinct segmentations of each full text, or all if fewer exist. Lower `alpha` adds diversity.

    Each row has `doc_id`, `draw` (1-based), `ids`, `log_probability`, `perturbed_score`, `decodes_back` (whether the
    ids round-trip to the original text) and `log_inclusion`: the segmentation's log inclusion probability, given the
    highest unsampled score. Weighting rows by probability divided by inclusion probability gives unbiased estimates.
    Text containing invalid UTF-8 or a literal U+2581, which the model treats as a space, is still sampled but does
    not round-trip.

    The noise is seeded only by `seed` and `doc_id`, so results are unaffected by partitioning or task retries, and
    duplicate rows get the same draws. A null id is treated like any other key. A null or empty text has a single,
    empty segmentation. Other columns are ignored. Empty input returns an empty result.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    is_utf8 = is_valid_utf8(text_bytes().cast("string")).alias("is_utf8")
    seeded = docs.select(
        doc_id(),
        sanitized_text(),
        is_utf8,
        xxhash64(lit(seed).cast("long"), doc_id()).alias("seed"),
    )
    return map_batches(
        seeded,
        _sample_batches,
        "doc_id long, draw int, ids array<int>, log_probability double, perturbed_score double, "
        "log_inclusion double, decodes_back boolean",
        model=broadcast_file(docs.sparkSession, model_path),
        samples=samples,
        alpha=alpha,
    )


class Draw(NamedTuple):
    edges: np.ndarray
    log_probability: float
    perturbed_score: float


class _SegmentationSearch:
    """A* search state for one text. `prefix` is the common prefix of the path set to sample from next.

    Each agenda entry shares a prefix with an earlier draw, then branches onto a given edge, or any sibling edge (-1).
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.random = np.random.default_rng(seed % 2**64)
        self.draws: list[Draw] = []
        self.agenda: list[tuple[float, int, int, int]] = []
        self.prefix, self.score = np.zeros(0, np.int32), self.random.gumbel()

    def finish_path(self, suffix: np.ndarray, num_samples: int) -> None:
        """Record the current set's best path, and queue a new set for each of its top-scoring branch points."""
        edges = np.concatenate([self.prefix, suffix])
        edge_log_probs = self.lattice.log_taken.take(edges)
        prefix_log_probs = np.cumsum(edge_log_probs)
        branches = len(self.prefix) + np.flatnonzero(
            edge_log_probs[len(self.prefix) :] < 0
        )
        branch_odds = np.expm1(-edge_log_probs[branches])
        scores = prefix_log_probs[branches] + np.log(
            branch_odds / self.random.standard_exponential(len(branches))
        )
        for i in (
            np.argpartition(scores, -num_samples)[-num_samples:]
            if len(branches) > num_samples
            else range(len(branches))
        ):
            heapq.heappush(
                self.agenda,
                (
                    -_truncate_gumbel(self.score, scores[i]),
                    len(self.draws),
                    branches[i],
                    -1,
                ),
            )
        self.draws.append(Draw(edges, edge_log_probs.sum(), self.score))

    def choose_next_set(self) -> None:
        """Pop the best set from the agenda. If its next edge is unspecified, sample one and queue the alternatives."""
        neg_score, draw_idx, prefix_length, edge = heapq.heappop(self.agenda)
        self.score, parent_path = -neg_score, self.draws[draw_idx].edges
        if edge < 0:
            siblings = self.lattice.siblings(parent_path[prefix_length])
            log_masses = (
                self.lattice.log_taken[parent_path[:prefix_length]].sum()
                + self.lattice.log_taken[siblings]
            )
            selection_scores, resampled_scores = log_masses + self.random.gumbel(
                size=(2, len(siblings))
            )
            edge = siblings[selection_scores.argmax()]
            for sibling, score in zip(siblings, resampled_scores):
                if sibling != edge:
                    heapq.heappush(
                        self.agenda,
                        (
                            -_truncate_gumbel(self.score, score),
                            draw_idx,
                            prefix_length,
                            sibling,
                        ),
                    )
        self.prefix = np.append(parent_path[:prefix_length], np.int32(edge))

    def log_inclusion(self, draw: Draw) -> float:
        """Return the log-probability that a Gumbel-perturbed score for the draw exceeds the best remaining score."""
        margin = draw.log_probability + self.agenda[0][0] if self.agenda else math.inf
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )


def _truncate_gumbel(upper_bound: float, gumbel: float) -> float:
    """Convert a Gumbel sample to one with the same location, conditioned to be below `upper_bound`."""
    return min(upper_bound, gumbel) - math.log1p(math.exp(-abs(upper_bound - gumbel)))


def _search_block(
    lattice: Lattice, seeds: list[int], samples: int
) -> list[_SegmentationSearch]:
    """Run the searches for all texts in lockstep, so each iteration samples its paths in one vectorized pass."""
    searches = [_SegmentationSearch(lattice, seed) for seed in seeds]
    uniforms = np.zeros(lattice.text_offsets[-1], np.float32)
    active = dict(enumerate(searches))
    while active:
        for i, search in active.items():
            search.random.random(
                dtype=np.float32, out=uniforms[slice(*lattice.text_offsets[i : i + 2])]
            )
        byte_offsets = np.array(
            [lattice.length[search.prefix].sum() for search in active.values()]
        )
        nodes = np.array(
            [
                lattice.target[search.prefix[-1]] if len(search.prefix) else 0
                for search in active.values()
            ]
        )
        for search, suffix in zip(
            active.values(),
            lattice.walk(np.array(list(active)), byte_offsets, nodes, uniforms),
        ):
            search.finish_path(suffix, samples)
        active = {
            i: search
            for i, search in active.items()
            if search.agenda and len(search.draws) < samples
        }
        for search in active.values():
            search.choose_next_set()
    return searches


def _sample_batches(
    batches: Batches, model: Broadcast, samples: int, alpha: float
) -> Batches:
    vocabulary = piece_vocabulary(model.value)
    for block in iter_blocks(batches):
        normalized = vocabulary.normalize(block["text"])
        lattice = Lattice(vocabulary, normalized, alpha)
        searches = _search_block(lattice, block["seed"].to_pylist(), samples)
        text_indices = lengths_to_run_ids([len(search.draws) for search in searches])
        paths, log_probabilities, scores = zip(
            *(draw for search in searches for draw in search.draws)
        )
        ids = to_list_array(
            lattice.piece.take(np.concatenate(paths)), list(map(len, paths))
        )
        round_trips = pc.equal(vocabulary.decode(ids), block["text"].take(text_indices))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(text_indices),
                "draw": np.int32(
                    [
                        number
                        for search in searches
                        for number in range(1, len(search.draws) + 1)
                    ]
                ),
                "ids": ids,
                "log_probability": np.array(log_probabilities),
                "perturbed_score": np.array(scores),
                "log_inclusion": [
                    search.log_inclusion(draw)
                    for search in searches
                    for draw in search.draws
                ],
                "decodes_back": pc.and_(
                    round_trips, block["is_utf8"].take(text_indices)
                ),
            }
        )
