"""Vectorized forward-backward sums over all segmentations of words into vocabulary pieces (Kudo, 2018)."""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from rakewell.llm.arrays import (
    lengths_to_offsets,
    flatten,
    offsets_to_row_indices,
    ranges,
    slices,
)

# Longer words are scored in chunks of at most this length. With probabilities of at least MIN_PROBABILITY,
# scaled by its inverse square root per byte, this keeps every sum within the range of a double.
MAX_WORD_BYTES = 56
MIN_PROBABILITY = 1e-10
_SCALE_FACTOR = MIN_PROBABILITY**-0.5
_LATTICE_BYTES = 1 << 15


class Vocabulary:
    """A trie of byte pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        valid_pieces = (piece for piece in pieces if 0 < len(piece) <= MAX_WORD_BYTES)
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *valid_pieces])
        )
        self.gains = _SCALE_FACTOR ** np.array([len(piece) for piece in self.pieces])
        # Arcs are keyed by (node, byte). Arc n leads to node n + 1; the root is node 0.
        arcs: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = arcs.setdefault(node << 8 | byte, len(arcs) + 1)
            terminal_nodes.append(node)
        self._arcs = pd.Index(np.array(list(arcs)))
        self._piece_at = np.full(len(arcs) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file: one base64 piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Find all pieces in ``data`` with ``end <= limits[start]``. Return three rows: start, end and piece id."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = [np.zeros((3, 0), np.int64)]
        for depth in range(MAX_WORD_BYTES):
            node = self._arcs.get_indexer(node << 8 | data[start + depth]) + 1
            piece_ids = self._piece_at[node]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                [start[matched], start[matched] + depth + 1, piece_ids[matched]]
            )
            active = np.flatnonzero((node > 0) & (start + depth + 1 < limits[start]))
            if not len(active):
                break
            start, node = start[active], node[active]
        return np.concatenate(matches, axis=1)


def log_likelihoods(
    vocabulary: Vocabulary, probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return each word's marginal log-likelihood over all segmentations, per column of piece ``probabilities``."""
    scaled_probs = probabilities * vocabulary.gains[:, None]
    totals = np.zeros((len(words), probabilities.shape[1]))
    for word_indices, lattice in _build_lattices(vocabulary, words):
        forward = lattice.forward(scaled_probs.take(lattice.piece, axis=0))
        np.add.at(
            totals,
            word_indices,
            np.log(forward[lattice.last])
            - np.log(_SCALE_FACTOR) * lattice.lengths[:, None],
        )
    return totals


def expected_counts(
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
    words: pa.Array,
    model_indices: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return expected piece counts, segmenting each word under the ``probabilities`` column given by ``model_indices``."""
    scaled_probs = (probabilities * vocabulary.gains[:, None]).ravel()
    counts = np.zeros(probabilities.size)
    for word_indices, lattice in _build_lattices(vocabulary, words):
        flat_indices = (
            lattice.piece * probabilities.shape[1]
            + model_indices[word_indices][lattice.word]
        )
        edge_weights = scaled_probs[flat_indices, None]
        forward = lattice.forward(edge_weights)[:, 0]
        backward = lattice.backward(edge_weights)[:, 0]
        path_weights = (
            forward[lattice.source] * edge_weights[:, 0] * backward[lattice.target]
        )
        np.add.at(
            counts,
            flat_indices,
            path_weights
            / forward[lattice.last][lattice.word]
            * weights[word_indices][lattice.word],
        )
    return counts.reshape(probabilities.shape)


class _Lattice:
    """A segmentation lattice with a node at every byte boundary of each word and an edge per piece occurrence."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        byte_to_word = offsets_to_row_indices(offsets)
        start, end, self.piece = vocabulary.occurrences(data, offsets[1:][byte_to_word])
        self.word = byte_to_word[start]
        self.source, self.target = start + self.word, end + self.word
        self.lengths = np.diff(offsets)
        self.first = offsets[:-1] + np.arange(len(self.lengths))
        self.last = self.first + self.lengths

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each node, the total weight of all paths from its word's first node."""
        return self._sweep(self.first, self.source, self.target, weights)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each node, the total weight of all paths to its word's last node."""
        return self._sweep(self.last, self.target, self.source, weights)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros((self.last[-1] + 1, weights.shape[1]))
        totals[origins] = 1
        distance = np.abs(sources - origins[self.word]).astype(np.uint8)
        edges_by_distance = np.argsort(distance, kind="stable")
        # Edges that start at the same distance from their origin have distinct targets, so updates do not collide.
        for start, end in pairwise(lengths_to_offsets(np.bincount(distance))):
            edges = edges_by_distance[start:end]
            incoming_weights = totals.take(sources[edges], axis=0) * weights.take(
                edges, axis=0
            )
            totals[targets[edges]] = incoming_weights + totals.take(
                targets[edges], axis=0
            )
        return totals


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    """Yield bounded-size lattices covering all words, each with the original word index of every chunk."""
    data, offsets = flatten(words)
    n_chunks = -(-np.diff(offsets) // MAX_WORD_BYTES)
    word_indices = offsets_to_row_indices(lengths_to_offsets(n_chunks))
    chunk_offsets = np.append(
        offsets[word_indices]
        + MAX_WORD_BYTES * ranges(np.zeros_like(n_chunks), n_chunks),
        len(data),
    )
    for batch_slice in slices(chunk_offsets, _LATTICE_BYTES):
        batch_offsets = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
        yield word_indices[batch_slice], _Lattice(
            vocabulary,
            data[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
        )
