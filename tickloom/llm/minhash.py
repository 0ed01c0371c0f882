"""Word shingling, MinHash signatures and locality-sensitive hashing (LSH) banding."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from tickloom.llm.arrays import HASH_MULTIPLIER

MAX_CHUNK_CELLS = 2**18


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``ngram_size`` hashes."""
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = ((hashes ^ hashes >> np.uint64(29)) * HASH_MULTIPLIER)[
            :-step
        ] + hashes[step:]
        window_size += step
    return hashes


def hash_shingles(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash each shingle of ``ngram_size`` words. A shorter or empty text yields one shingle."""
    return hash_ngrams(_padded_hashes(text, ngram_size), ngram_size)


def _padded_hashes(text: bytes, min_words: int) -> np.ndarray:
    words = text.split()
    words += [b""] * (min_words - len(words))
    return hash_words(words)


def make_hash_family(num_hashes: int, seed: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of the 32-bit hashes."""
    multipliers = [
        xxh3_64_intdigest(index.to_bytes(4), seed) >> 32 | 1
        for index in range(num_hashes)
    ]
    return np.array(multipliers, np.uint32)


def minhash_signature(hashes: np.ndarray, hash_family: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation.

    Two sets match at a given position with probability equal to their Jaccard similarity.
    """
    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    signature = np.full(len(hash_family), 2**32 - 1, np.uint32)
    chunk_size = MAX_CHUNK_CELLS // (len(hash_family) + 1)
    for start in range(0, len(hashes32), chunk_size):
        np.minimum(
            signature,
            (hash_family[:, None] * hashes32[start : start + chunk_size]).min(axis=1),
            out=signature,
        )
    return signature


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts collide if all ``rows`` values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold has to be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class BandHasher:
    """Hashes a text's shingles to one LSH bucket per band."""

    def __init__(self, banding: Banding) -> None:
        num_hashes = banding.bands * banding.rows
        self._family = make_hash_family(num_hashes, seed=0)
        weights = hash_words(
            [index.to_bytes(8) for index in range(num_hashes)]
        ) | np.uint64(1)
        self._weights = weights.reshape(banding.bands, banding.rows)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return bucket ids as signed 64-bit integers. Different bands get different ids."""
        return self._banded(minhash_signature(hashes, self._family))[0]

    def buckets_of_texts(self, texts: Sequence[bytes], ngram_size: int) -> np.ndarray:
        """Return one row of ``buckets`` per text. Batching is much faster for short texts."""
        word_hashes = [_padded_hashes(text, ngram_size) for text in texts]
        hashes32 = (
            hash_ngrams(np.concatenate(word_hashes), ngram_size) >> np.uint64(32)
        ).astype(np.uint32)
        ends = np.cumsum([len(hashes) for hashes in word_hashes])
        # Every second segment holds the n-grams that span two texts, and is discarded.
        offsets = np.append(0, np.column_stack([ends - ngram_size + 1, ends])[:-1])
        min_hashes = [
            np.minimum.reduceat(hashes32 * multiplier, offsets)[::2]
            for multiplier in self._family
        ]
        return self._banded(np.column_stack(min_hashes))

    def _banded(self, signatures: np.ndarray) -> np.ndarray:
        weighted = signatures.reshape(-1, *self._weights.shape) * self._weights
        return weighted.sum(axis=2).view(np.int64)


def min_required_matches(num_hashes: int, threshold: float, tolerance: float) -> int:
    """Return how many of ``num_hashes`` MinHash values must match for a pair to stay a candidate.

    Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1)
    posterior. Its mass at or above ``threshold`` is the binomial sum below, and a pair is pruned
    if that mass is less than ``tolerance``.
    """
    posterior = 0.0
    for matches in range(num_hashes):
        probability = threshold**matches * (1 - threshold) ** (num_hashes + 1 - matches)
        posterior += math.comb(num_hashes + 1, matches) * probability
        if posterior >= tolerance:
            return matches
    return num_hashes
