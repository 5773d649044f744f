"""Rolling hashes of word n-grams (shingles), and weighted shingle sets for comparing texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tallylake.llm import arrays
from tallylake.llm.arrays import TextBatch
from tallylake.llm.word_digests import compute_word_digests

_HASH_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BITS = np.uint64(48)


class RollingWordHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time.

    ``starts`` holds each word's byte offset, and ``bounds`` delimits each text's words.
    """

    def __init__(self, texts: TextBatch):
        self.starts, ends, self.bounds = texts.words()
        hashes = compute_word_digests(texts.data, self.starts, ends)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self._sums))

    def of_runs(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        span_sums = self._sums.take(starts + sizes) - self._sums.take(starts)
        return arrays.mix64(span_sums * self._inverses.take(starts))


class ShingleBags(NamedTuple):
    """Distinct shingles and their weights for a batch of texts. Every text's bag is non-empty."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` within each bag."""
        return np.add.reduceat(values, self.bounds[:-1], dtype=np.int64)

    def part(self, text_slice: slice) -> Self:
        bounds = self.bounds[text_slice.start : text_slice.stop + 1]
        shingle_slice = slice(bounds[0], bounds[-1])
        return ShingleBags(
            self.shingles[shingle_slice],
            self.weights[shingle_slice],
            bounds - bounds[0],
        )


class JaccardSimilarity(NamedTuple):
    """Matches texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    If ``weighted``, each shingle is weighted by its frequency, and the similarity is the sum of the
    minimum weights divided by the sum of the maximum weights. A text with fewer than
    ``shingle_words`` words, including an empty one, is treated as a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    weighted: bool = False

    def bags(self, texts: pa.Array) -> ShingleBags:
        """Build the shingle bags for a chunk of texts."""
        hasher = RollingWordHasher(TextBatch(texts))
        return self.bags_of_runs(hasher, hasher.bounds[:-1], np.diff(hasher.bounds))

    def bags_of_runs(
        self, hasher: RollingWordHasher, starts: np.ndarray, lengths: np.ndarray
    ) -> ShingleBags:
        """Build a bag per word span, packing the span index and shingle hash into one sort key."""
        if len(starts) > 1 << int(64 - _SHINGLE_BITS):
            raise ValueError("too many texts at once; use smaller blocks")
        counts = np.maximum(lengths - self.shingle_words + 1, 1)
        hashes = hasher.of_runs(
            arrays.concat_ranges(starts, counts),
            np.minimum(lengths, self.shingle_words).repeat(counts),
        )
        bag_indices = arrays.repeat_indices(counts).astype(np.uint64)
        keys = np.sort(bag_indices << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        key_bounds = arrays.run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        frequencies = np.diff(key_bounds).astype(np.int32)
        weights = frequencies if self.weighted else np.ones_like(frequencies)
        return ShingleBags(
            keys << (64 - _SHINGLE_BITS),
            weights,
            arrays.run_bounds(keys >> _SHINGLE_BITS),
        )

    def spans_of_runs(
        self, hasher: RollingWordHasher, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles covering nearby word spans, and each span's start and end in them."""
        min_start = starts.min()
        is_short = lengths < self.shingle_words
        shingle_starts = np.arange(
            min_start, (starts + lengths).max() - self.shingle_words + 1
        )
        hashes = np.append(
            hasher.of_runs(shingle_starts, self.shingle_words),
            hasher.of_runs(starts[is_short], lengths[is_short]),
        )
        starts = np.where(
            is_short, len(shingle_starts) + np.cumsum(is_short) - 1, starts - min_start
        )
        ends = starts + np.maximum(lengths - self.shingle_words + 1, 1)
        return hashes >> (64 - _SHINGLE_BITS) << (64 - _SHINGLE_BITS), starts, ends

    def least_overlap(
        self, left_total: np.ndarray, right_total: np.ndarray
    ) -> np.ndarray:
        """Return the minimum intersection weight for bags with these total weights to match."""
        return (left_total + right_total) * (
            self.threshold / (1 + self.threshold)
        ) - 1e-6


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
