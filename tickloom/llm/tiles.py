"""Pairwise near-duplicate detection within a tile, a bounded set of texts handled by one task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

from tickloom.llm.arrays import run_starts
from tickloom.llm.minhash import (
    BandHasher,
    Banding,
    min_required_matches,
    make_hash_family,
    hash_shingles,
    minhash_signature,
)

PRUNING_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the MinHash LSH search parameters.

    Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. LSH bands, using at most ``band_hashes`` hashes in total, are tuned so that
    a pair at the threshold collides with probability ``recall``; more similar pairs are more likely
    to. Candidates are then compared incrementally on up to ``pruning_hashes`` additional hashes and
    pruned once the posterior probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    band_hashes: int = 160
    pruning_hashes: int = 128
    tolerance: float = 1e-6

    @property
    def banding(self) -> Banding:
        """The LSH banding tuned for the configured threshold and recall."""
        return Banding.tuned(self.threshold, self.recall, self.band_hashes)


class TileComparer:
    """Links near-duplicates within tiles using LSH bands, Bayesian pruning, then exact Jaccard.

    Takes rows ``(tile, block, node, copies, text)`` sorted by tile and block. For each linked text,
    yields its node, the minimum node of its connected component in the tile, and its link count.
    If ``counts_links`` is false, pairs that are already connected are skipped.
    """

    def __init__(self, similarity: SimilarityConfig, counts_links: bool = True) -> None:
        self._similarity = similarity
        self._counts_links = counts_links
        self._hasher = BandHasher(similarity.banding)
        # Use separate hash functions: a band collision biases the band hashes towards matching.
        self._family = make_hash_family(similarity.pruning_hashes, seed=1)
        self._fewest = {
            num_hashes: min_required_matches(
                num_hashes, similarity.threshold, similarity.tolerance
            )
            for num_hashes in range(
                PRUNING_STEP, similarity.pruning_hashes + 1, PRUNING_STEP
            )
        }

    def __call__(self, rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, blocks, nodes, copy_counts, texts = zip(*tile_rows)
            roots, link_counts = self._link(
                texts, blocks.count(blocks[0]), nodes, np.array(copy_counts)
            )
            yield from (
                row
                for row in zip(nodes, roots.tolist(), link_counts.tolist())
                if row[2]
            )

    def prune(
        self, signatures: np.ndarray, left: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Keep the candidates of ``left`` whose MinHash signatures may reach the threshold."""
        matches = np.zeros(len(candidates), np.int64)
        for num_hashes, min_matches in self._fewest.items():
            hash_slice = slice(num_hashes - PRUNING_STEP, num_hashes)
            matches += (
                signatures[candidates, hash_slice] == signatures[left, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def _link(
        self,
        texts: Sequence[bytes],
        first_block_size: int,
        nodes: Sequence[int],
        copy_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the first block with the second, or with itself if the tile has only one."""
        shingle_sets = _ShingleSets(texts, self._similarity.shingle_words)
        buckets = np.stack(
            [self._hasher.buckets(hashes) for hashes in shingle_sets.hashes]
        )
        signatures = np.stack(
            [minhash_signature(hashes, self._family) for hashes in shingle_sets.hashes]
        )

        roots = np.array(nodes)
        link_counts = np.zeros(len(nodes), np.int64)
        for left in range(min(first_block_size, len(texts) - 1)):
            candidates = np.arange(
                first_block_size if first_block_size < len(texts) else left + 1,
                len(texts),
            )
            if not self._counts_links:
                candidates = candidates[roots[candidates] != roots[left]]
            candidates = candidates[(buckets[candidates] == buckets[left]).any(axis=1)]
            candidates = self.prune(signatures, left, candidates)
            candidates = candidates[
                shingle_sets.jaccard(left, candidates) >= self._similarity.threshold
            ]
            link_counts[left] += copy_counts[candidates].sum()
            link_counts[candidates] += copy_counts[left]
            roots_to_merge = np.append(roots[candidates], roots[left])
            if (roots_to_merge != roots[left]).any():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots, link_counts


class _ShingleSets:
    """The distinct shingles of each text, dictionary-encoded for lookup-table membership tests."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int) -> None:
        sorted_hashes = (np.sort(hash_shingles(text, shingle_words)) for text in texts)
        self.hashes = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
        self._sizes = np.array([len(hashes) for hashes in self.hashes])
        self._bounds = np.append(0, np.cumsum(self._sizes))
        vocabulary, self._numbers = np.unique(
            np.concatenate(self.hashes), return_inverse=True
        )
        self._is_marked = np.zeros(len(vocabulary), bool)

    def jaccard(self, left: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of ``left`` to each of the sorted ``candidates``."""
        if not len(candidates):
            return np.zeros(0)
        bounds = self._bounds[candidates[0] : candidates[-1] + 2]
        left_shingle_ids = self._numbers[self._bounds[left] : self._bounds[left + 1]]
        self._is_marked[left_shingle_ids] = True
        is_shared = self._is_marked[self._numbers[bounds[0] : bounds[-1]]]
        self._is_marked[left_shingle_ids] = False
        intersection = np.add.reduceat(is_shared, bounds[:-1] - bounds[0])[
            candidates - candidates[0]
        ]
        return intersection / (
            self._sizes[left] + self._sizes[candidates] - intersection
        )
