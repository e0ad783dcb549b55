"""A SentencePiece vocabulary and the lattice of all possible segmentations of a block of texts."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rotorlens.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from rotorlens.llm.texts import Texts

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

_ZIPF_SHIFT = 2.7


class PieceVocabulary:
    """The pieces of a byte-fallback model, as UTF-8 bytes with literal spaces, and their log-probabilities.

    A unigram model stores log-probabilities. A BPE model stores only ranks, which are converted using Zipf's law.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not processor.is_byte(int(self.byte_ids[0])):
            raise ValueError(
                "the model needs byte fallback, or some texts could not be decoded again"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_bytes = [
            (
                b""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
            )
            for i in ids
        ]
        self._index(piece_bytes)
        for byte, i in enumerate(self.byte_ids):
            piece_bytes[i] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._adds_blank = processor.normalize("a").startswith(_SPACE_MARKER)

        self.log_probabilities = scores = np.array(
            [processor.get_score(i) for i in ids]
        )
        if (scores == np.rint(scores)).all():
            weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + 1 + _ZIPF_SHIFT
            )
            self.log_probabilities = np.log(weights / weights.sum())

    def _index(self, piece_bytes: list[bytes]) -> None:
        """Build a trie and record which byte pairs occur within pieces. State 0 is both the root and "no match"."""
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_bytes
                for length in range(len(piece) + 1)
            }
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self.transitions = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        self.never_joined = np.ones((256, 256), bool)
        for prefix in prefixes[1:]:
            self.transitions[prefix_to_state[prefix[:-1]], prefix[-1]] = (
                prefix_to_state[prefix]
            )
            if len(prefix) > 1:
                self.never_joined[prefix[-2], prefix[-1]] = False
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[prefix_to_state[piece] for piece in piece_bytes]] = np.arange(
            len(piece_bytes)
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Normalize each text and return the UTF-8 bytes to segment."""
        normalized = (
            self.processor.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        )
        return pa.array(list(normalized), pa.string()).cast(pa.binary())

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Concatenate the piece bytes for each list of ids."""
        data, offsets = Texts.of(self._spellings.take(ids.flatten()))
        return to_binary_array(
            data,
            np.diff(
                offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0))]
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        prefix = b" " if self._adds_blank else b""
        texts = (
            raw_bytes.removeprefix(prefix).decode(errors="replace")
            for raw_bytes in self.spell(ids).to_pylist()
        )
        return pa.array(list(texts), pa.string())


@lru_cache(maxsize=1)
def piece_vocabulary(model: bytes) -> PieceVocabulary:
    """Return the model's vocabulary, cached per Python worker."""
    return PieceVocabulary(model)


class Lattice:
    """All segmentations of a block of texts, each with probability proportional to exp(alpha * total piece score).

    Texts are split into words at boundaries that no piece can span, and each distinct word is analysed once. A node is
    a position in a distinct word, and an edge is a piece that starts there. The edges of node n are
    `first_edge[n]:first_edge[n + 1]`, longest first. `log_taken` is an edge's log-probability given its node,
    marginalized over all continuations, so forward sampling is exact. Node 0 is the terminal node of every word.
    """

    def __init__(self, vocabulary: PieceVocabulary, normalized: pa.Array, alpha: float):
        data, self.text_offsets = Texts.of(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_offsets] = True
        self.word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(self.word_offsets)).dictionary_encode()

        data, offsets = Texts.of(words.dictionary)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        position_to_node = np.zeros(len(data) + 1, np.int32)
        position_to_node[positions] = np.arange(1, len(data) + 1)
        self.word_nodes = position_to_node[offsets[words.indices.to_numpy()]]
        position_to_node[offsets] = 0
        self._find_edges(vocabulary, data, bytes_left, positions, position_to_node)
        self._weigh(
            alpha * vocabulary.log_probabilities[self.piece],
            1 + lengths_to_offsets(np.bincount(bytes_left)[1:]),
        )

    def _find_edges(
        self, vocabulary, data, bytes_left, positions, position_to_node
    ) -> None:
        """Build edges by traversing the trie from all positions at once. Use byte fallback where no piece matches."""
        matches = []
        degrees = np.zeros(len(data), np.int32)
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            states = vocabulary.transitions.take(
                states << 8 | data[length:].take(starts)
            ).astype(np.int64)
            length += 1
            pieces = vocabulary.piece_at.take(states)
            matched = np.flatnonzero((pieces >= 0) & (states > 0))
            matches.append((starts[matched], pieces[matched], length))
            degrees[matches[-1][0]] += 1
            active = np.flatnonzero((states > 0) & (bytes_left.take(starts) > length))
            starts, states = starts[active], states[active]
        unmatched = np.flatnonzero(degrees == 0)
        matches.append((unmatched, vocabulary.byte_ids[data[unmatched]], 1))
        degrees[unmatched] = 1

        self.first_edge = np.r_[0, lengths_to_offsets(degrees[positions])]
        self.piece, self.length, self.target = np.empty(
            (3, self.first_edge[-1]), np.int32
        )
        next_slot = np.empty(len(data), np.int64)
        next_slot[positions] = self.first_edge[1:-1]
        for starts, pieces, length in reversed(matches):
            edges = next_slot[starts]
            next_slot[starts] = edges + 1
            self.piece[edges], self.length[edges], self.target[edges] = (
                pieces,
                length,
                position_to_node[starts + length],
            )

    def _weigh(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm.

        Nodes are numbered by distance from the end of the word, and processed one level at a time.
        """
        log_beta = np.zeros(len(self.first_edge) - 1)
        for low, high in zip(level_offsets.tolist(), level_offsets[1:].tolist()):
            edges = slice(self.first_edge[low], self.first_edge[high])
            scores[edges] += log_beta.take(self.target[edges])
            log_beta[low:high] = np.logaddexp.reduceat(
                scores[: edges.stop], self.first_edge[low:high]
            )
        degrees = np.diff(self.first_edge)
        self.log_taken = np.minimum(scores - np.repeat(log_beta, degrees), 0)
        self._taken = np.exp(self.log_taken).astype(np.float32)
        self._taken[self.first_edge[2:] - 1] = np.inf

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = np.searchsorted(self.first_edge, edge, "right")
        return [
            sibling
            for sibling in range(self.first_edge[node - 1], self.first_edge[node])
            if sibling != edge
        ]

    def walk(
        self,
        text_indices: np.ndarray,
        byte_offsets: np.ndarray,
        nodes: np.ndarray,
        uniforms: np.ndarray,
    ) -> list[np.ndarray]:
        """Sample a path to the end of each text, starting from its node at `byte_offsets`. Vectorized over all words.

        `uniforms` holds one uniform random number per byte of the block, used to select the edge that starts there.
        """
        starts = self.text_offsets[text_indices] + byte_offsets
        ends = self.text_offsets[text_indices + 1]
        first_words, last_words = np.searchsorted(self.word_offsets, [starts, ends])
        words = ranges(first_words, last_words - first_words)
        positions = np.r_[starts[nodes > 0], self.word_offsets[words]]
        nodes = np.r_[nodes[nodes > 0], self.word_nodes[words]]
        position_to_edge = np.full(len(uniforms), -1, np.int32)
        while len(nodes):
            edges = self.first_edge.take(nodes)
            residual = uniforms.take(positions) - self._taken.take(edges)
            pending = np.flatnonzero(residual >= 0)
            residual = residual[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residual -= self._taken.take(next_edges)
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending[still_pending]
                residual = residual[still_pending]
            position_to_edge[positions] = edges
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes > 0)
            positions = positions[active] + self.length.take(edges[active])
            nodes = nodes[active]
        positions = np.flatnonzero(position_to_edge >= 0)
        return np.split(
            position_to_edge[positions], np.searchsorted(positions, ends[:-1])
        )
