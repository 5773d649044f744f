"""Keyed pseudorandom permutation that any task can evaluate at any index without a table or sort."""

import numpy as np

from tallylake.llm.arrays import mix64

_FEISTEL_ROUNDS = 6


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking: out-of-range results
    are permuted again until they fall below ``size``, which takes under four steps on average.
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    seed = mix64(np.array([key % (1 << 64)], np.uint64))
    round_keys = mix64(seed + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)
