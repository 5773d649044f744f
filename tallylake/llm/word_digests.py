"""Vectorised 64-bit XXH3 hashing of lowercased words, avoiding a Python call per word.

For inputs of up to 16 bytes, XXH3 is a short formula over the first and last bytes, which NumPy
applies to many words at once. Longer and non-ASCII words fall back to one ``xxhash`` call per
distinct word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallylake.llm import arrays

_WORDS_PER_CHUNK = 1 << 15
_NON_ASCII_MASK = np.uint64(0x8080808080808080)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def compute_word_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the words at the given byte offsets in UTF-8 ``data``. Words must be non-empty."""
    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    uint64_view = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    digests = np.empty(len(starts), np.uint64)
    is_hashed = np.zeros(len(starts), bool)
    sizes = ends - starts
    for chunk_start in range(0, len(starts), _WORDS_PER_CHUNK):
        chunk_sizes = sizes[chunk_start : chunk_start + _WORDS_PER_CHUNK]
        for min_size, max_size, hash_fn in (
            (1, 3, _hash_tiny_words),
            (4, 8, _hash_short_words),
            (9, 16, _hash_medium_words),
        ):
            indices = (
                np.flatnonzero((min_size <= chunk_sizes) & (chunk_sizes <= max_size))
                + chunk_start
            )
            digests[indices], bits = hash_fn(
                uint64_view, starts[indices], sizes[indices]
            )
            is_hashed[indices] = (bits & _NON_ASCII_MASK) == 0
    fallback_indices = np.flatnonzero(~is_hashed)
    digests[fallback_indices] = _hash_distinct_words(
        data, starts[fallback_indices], ends[fallback_indices]
    )
    return digests


def _hash_distinct_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    words_and_gaps = arrays.binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_gaps.take(np.arange(len(starts)) * 2).dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    vocabulary = lowercased.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return digests.take(encoded.indices.to_numpy())


def _hash_tiny_words(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash words of 1 to 3 bytes. ``eights`` holds the uint64 starting at each byte offset.

    Like the short and medium variants, returns the digests and each word's bytes combined into one
    integer for the non-ASCII check.
    """
    loaded, sizes = eights[starts], sizes.view(np.uint64)
    first, middle, last = (
        loaded >> 8 * offset & 0xFF for offset in (0, sizes >> 1, sizes - 1)
    )
    bits = middle << 24 | first << 16 | sizes << 8 | last
    mixed = (bits ^ 0x87275A9B) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return mixed ^ mixed >> 32, bits


def _hash_short_words(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    loaded = eights[starts]
    sizes = sizes.view(np.uint64)
    bits = loaded << 32 | loaded >> 8 * (sizes - 4) & _LOW_32_BITS_MASK
    mixed = bits ^ 0xC73AB174C5ECD5A2
    mixed = (
        mixed ^ (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    ) * 0x9FB21C651E98DF25
    mixed = (mixed ^ (mixed >> 35) + sizes) * 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28, bits


def _hash_medium_words(
    eights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    first = eights[starts]
    last = eights[starts + sizes - 8]
    input_lo = first ^ 0x6782737BEA4239B9
    input_hi = last ^ 0xAF56BC3B0996523A
    mixed = (
        sizes.view(np.uint64)
        + input_lo.byteswap()
        + input_hi
        + _mul128_fold64(input_lo, input_hi)
    )
    mixed = (mixed ^ mixed >> 37) * 0x165667919E3779F9
    return mixed ^ mixed >> 32, first | last


def _mul128_fold64(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the XOR of the high and low halves of the 128-bit product."""
    lhs_lo = lhs & _LOW_32_BITS_MASK
    lhs_hi = lhs >> 32
    rhs_lo = rhs & _LOW_32_BITS_MASK
    rhs_hi = rhs >> 32
    hi_lo = lhs_hi * rhs_lo
    cross = (lhs_lo * rhs_lo >> 32) + (hi_lo & _LOW_32_BITS_MASK) + lhs_lo * rhs_hi
    return ((hi_lo >> 32) + (cross >> 32) + lhs_hi * rhs_hi) ^ (lhs * rhs)
