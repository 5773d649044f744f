"""MinHash signatures, whose per-coordinate collision probability is the Jaccard similarity."""

import math

import numpy as np

from tallylake.llm import arrays
from tallylake.llm.shingles import ShingleBags

_EMPTY_SIGNATURE_VALUE = np.iinfo(np.uint64).max
# Sized so that a chunk fits in the CPU cache.
_CELLS_PER_CHUNK = 1 << 15


def min_hashes(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute each bag's classic MinHash signature with ``length`` hash functions, unweighted."""
    multipliers = _hash_multipliers(length)
    signatures = np.empty((len(bags.sizes), length), np.uint64)
    for rows in arrays.chunks(bags.sizes, _CELLS_PER_CHUNK):
        chunk = bags.part(rows)
        shingles = arrays.mix64(chunk.shingles)
        starts = chunk.bounds[:-1]
        for coordinate, multiplier in enumerate(multipliers):
            signatures[rows, coordinate] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
    return signatures


def compute_span_min_hashes(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Compute ``min_hashes`` for spans of ``shingles``, without rehashing where spans overlap.

    Span boundaries split the shingles into disjoint segments, and each span's signature is a range
    minimum over its segments.
    """
    bounds, bound_indices = np.unique(np.append(starts, ends), return_inverse=True)
    shingles = arrays.mix64(shingles[bounds[0] : bounds[-1]])
    bounds = bounds[:-1] - bounds[0]
    minima = np.empty((length, len(bounds)), np.uint64)
    hash_buffer = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(_hash_multipliers(length)):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=hash_buffer),
            bounds,
            out=minima[coordinate],
        )

    start_indices, end_indices = np.split(bound_indices, 2)
    minima = minima.T.copy()
    signatures = np.empty((len(starts), length), np.uint64)
    segment_counts = end_indices - start_indices
    width = 1
    while width <= segment_counts.max():
        spans = np.flatnonzero((width <= segment_counts) & (segment_counts < 2 * width))
        signatures[spans] = np.minimum(
            minima[start_indices[spans]], minima[end_indices[spans] - width]
        )
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return signatures


def dart_min_hashes(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute DartMinHash signatures (Christiani, 2020) for weighted Jaccard similarity.

    Each shingle is hashed to pseudorandom points ("darts") in a weight-by-rank plane, which are the
    same for all bags. A bag selects the darts that fall within its shingles' weights. Each dart maps
    to a signature coordinate, which keeps the dart with the lowest rank. Darts are generated only
    until every coordinate is filled, so the cost is the bag's total weight plus
    ``length log length``, rather than their product.
    """
    total_weights = bags.sums(bags.weights)
    ranks_per_pass = np.ceil(length * (math.log(length) + 2) / total_weights).astype(
        np.int64
    )
    signatures = np.full((len(total_weights), length), _EMPTY_SIGNATURE_VALUE)
    poisson_table = _poisson_quantiles()
    for rows in arrays.chunks(total_weights * ranks_per_pass, _CELLS_PER_CHUNK):
        _fill_dart_signatures(
            bags.part(rows), ranks_per_pass[rows], poisson_table, signatures[rows]
        )
    return signatures


def _hash_multipliers(length: int) -> np.ndarray:
    return arrays.mix64(np.arange(length, dtype=np.uint64)) | np.uint64(1)


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table that maps 16 random bits to a Poisson sample with mean 1."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(9)])
    return arrays.repeat_indices(
        np.diff(np.rint(cdf * (1 << 16)).astype(int), prepend=0)
    )


def _fill_dart_signatures(
    bags: ShingleBags,
    ranks_per_pass: np.ndarray,
    poisson_table: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Fill ``signatures`` in place from unit weight-by-rank areas, ``ranks_per_pass`` ranks at a time."""
    strip_hashes = bags.shingles.repeat(bags.weights) + arrays.concat_ranges(
        0, bags.weights
    ).view(np.uint64)
    strip_hashes = arrays.mix64(strip_hashes)
    bag_indices = arrays.repeat_indices(bags.sums(bags.weights))
    length, n_passes = signatures.shape[1], 0
    while len(strip_hashes):
        rank_counts = ranks_per_pass[bag_indices]
        ranks = arrays.concat_ranges(rank_counts * n_passes, rank_counts).view(
            np.uint64
        )
        area_hashes = arrays.mix64(strip_hashes.repeat(rank_counts) + ranks)
        dart_counts = poisson_table.take(area_hashes.astype(np.uint16))
        area_indices = arrays.repeat_indices(dart_counts)
        index_in_area = np.arange(len(area_indices)) - arrays.sizes_to_bounds(
            dart_counts
        ).take(area_indices)
        dart_hashes = arrays.mix64(
            area_hashes.take(area_indices) + index_in_area.view(np.uint64)
        )

        coordinates = dart_hashes.astype(np.uint32).astype(np.int64) * length >> 32
        flat_indices = (bag_indices * length).repeat(rank_counts).take(
            area_indices
        ) + coordinates
        exact_ranks = ranks.take(area_indices) << np.uint64(
            48
        ) | dart_hashes >> np.uint64(16)
        np.minimum.at(signatures.reshape(-1), flat_indices, exact_ranks)

        is_incomplete = (signatures == _EMPTY_SIGNATURE_VALUE).any(axis=1)[bag_indices]
        strip_hashes = strip_hashes[is_incomplete]
        bag_indices = bag_indices[is_incomplete]
        n_passes = n_passes + 1
