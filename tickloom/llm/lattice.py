"""Subword segmentation lattices, with likelihoods and expected counts over all segmentations.

Each word is scored with its leading space. Every byte is a piece, so any word can be segmented.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_BYTE = ord(" ")

# Long words are split at multiples of this many bytes, which bounds the number of steps.
MAX_SPAN_BYTES = 4_096


class Vocabulary:
    """Subword pieces as bytes, indexed in a reversed trie (last byte first)."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        valid_pieces = (piece for piece in pieces if piece and b" " not in piece[1:])
        self.pieces = sorted({*valid_pieces, *(bytes([byte]) for byte in range(256))})
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load the regular pieces of a SentencePiece model, ignoring its scores and merges."""
        model = SentencePieceProcessor(model_file=model_file)
        return cls(
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )

    def matches(
        self, data: np.ndarray, is_start: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, end positions, piece ids)`` for the matches of each length from 1 up.

        No match crosses a boundary marked in ``is_start``.
        """
        ends = np.arange(1, len(data) + 1)
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(ends):
            length += 1
            nodes = self._branches.get_indexer(nodes * 256 + data[ends - length]) + 1
            piece_ids = self._piece_at[nodes]
            yield length, ends[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = (nodes > 0) & ~is_start[ends - length]
            ends, nodes = ends[can_extend], nodes[can_extend]


class Lattice:
    """Segmentation lattice for a batch of words, with piece matches as edges between byte positions.

    A position that no piece crosses splits a word into independent spans. All spans advance in
    lockstep, one byte per step, so each step is a few vectorised operations for any number of words.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data = np.frombuffer(
            b" " + b" ".join(words.cast(pa.binary()).to_pylist()), np.uint8
        )
        positions = np.arange(len(data) + 1)
        word_starts = np.flatnonzero(data == SPACE_BYTE)
        offsets_in_word = positions[:-1] - np.repeat(
            word_starts, np.diff(word_starts, append=len(data))
        )
        matches = list(vocabulary.matches(data, offsets_in_word % MAX_SPAN_BYTES == 0))

        min_start = positions.copy()
        in_degree = np.zeros(len(positions), np.int64)
        for length, ends, _ in matches:
            min_start[ends] = ends - length
            in_degree[ends] += 1
        is_boundary = (
            np.minimum.accumulate(np.append(min_start[1:], len(data))[::-1])[::-1]
            == positions
        )
        span_start = np.maximum.accumulate(np.where(is_boundary, positions, 0))[:-1]
        steps = positions[1:] - span_start

        self._ends = (
            np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable") + 1
        )
        self._step_bounds = np.cumsum(np.bincount(steps)).tolist()
        self._first_edge = np.append(0, np.cumsum(in_degree[self._ends]))
        self._pieces = np.empty(self._first_edge[-1], np.int64)
        self._starts = np.empty(self._first_edge[-1], np.int64)
        next_edge = np.zeros(len(positions), np.int64)
        next_edge[self._ends] = self._first_edge[:-1]
        # Map the start of every span to position 0, whose forward probability is 1.
        source_nodes = np.where(is_boundary, 0, positions)
        for length, ends, piece_ids in matches:
            edges = next_edge[ends]
            self._pieces[edges], self._starts[edges] = (
                piece_ids,
                source_nodes[ends - length],
            )
            next_edge[ends] = edges + 1

        self._span_ends = np.flatnonzero(is_boundary)[1:]
        self._first_span = np.searchsorted(self._span_ends, word_starts, "right")

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, per column of ``log_probs``."""
        return np.add.reduceat(
            self._forward(log_probs)[self._span_ends], self._first_span
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their probability."""
        forward = self._forward(log_probs)
        spans_per_word = np.diff(self._first_span, append=len(self._span_ends))
        node_counts = np.zeros(len(forward))
        edge_counts = np.empty(len(self._pieces))
        node_counts[self._span_ends] = np.repeat(word_counts, spans_per_word)
        for high, low in pairwise(reversed(self._step_bounds)):
            edges = slice(self._first_edge[low], self._first_edge[high])
            ends = np.repeat(
                self._ends[low:high], np.diff(self._first_edge[low : high + 1])
            )
            starts = self._starts[edges]
            edge_probs = np.exp(
                forward[starts] + log_probs[self._pieces[edges]] - forward[ends]
            )
            edge_counts[edges] = node_counts[ends] * edge_probs
            node_counts[starts] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._ends) + 1, *log_probs.shape[1:]))
        for low, high in pairwise(self._step_bounds):
            edges = slice(self._first_edge[low], self._first_edge[high])
            path_scores = forward.take(self._starts[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            group_offsets = self._first_edge[low:high] - edges.start
            forward[self._ends[low:high]] = np.logaddexp.reduceat(
                path_scores, group_offsets
            )
        return forward
