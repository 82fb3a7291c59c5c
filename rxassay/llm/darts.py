"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020). This code runs on executors.

Each shingle maps to a region of a plane, as wide as its weight and unbounded along a rank axis. Hashing places darts
in the plane, identically for all texts, and assigns each dart to a signature coordinate. For each coordinate, a text's
signature holds the lowest-ranked dart within its regions. Two texts then agree in a coordinate with probability equal
to their weighted Jaccard similarity. Only low ranks are examined, so the cost is the text's weight plus ``k log k``
for ``k`` coordinates, whereas classic MinHash costs the weight times ``k``.
"""

import math
import re

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD_PATTERN = re.compile(r"\w+")
# The increment and multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# CDF of the number of darts in a unit-area cell, which is Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values + _STEP
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def _to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _expand_seeds(
    seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``counts`` hashes per seed and each hash's seed index. A smaller count gives a prefix of the same hashes."""
    seed_indices = np.repeat(np.arange(len(seeds)), counts)
    offsets = np.arange(len(seed_indices)) - (np.cumsum(counts) - counts)[seed_indices]
    return (
        _mix_hashes(seeds[seed_indices] + offsets.view(np.uint64) * _STEP),
        seed_indices,
    )


def weighted_shingles(text: str, words_per_shingle: int) -> np.ndarray:
    """Return one hash per unit of shingle weight. The Jaccard similarity of these sets is the weighted similarity.

    A shingle has weight 1, plus 1 each time its count doubles, so that a repeated passage does not dominate.
    Case and punctuation are ignored. A text with too few words yields one shingle, and one with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, _WORD_PATTERN.findall(text.lower()))),
        np.uint64,
    )
    window_size = min(words_per_shingle, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - window_size + 1]
    for shift in range(1, window_size):
        shingles = shingles * _FIRST + word_hashes[shift : shift + len(shingles)]
    unique_shingles, counts = np.unique(shingles, return_counts=True)
    return _expand_seeds(unique_shingles, np.frexp(counts)[1])[0]


def dart_signature(shingle_hashes: np.ndarray, num_coordinates: int) -> np.ndarray:
    """Return the lowest-ranked dart for each signature coordinate. ``shingle_hashes`` must not be empty.

    Regions are divided into unit-area cells. The rank limit doubles until every coordinate has a dart.
    """
    rank_limit = num_coordinates * (math.log(num_coordinates) + 2) / len(shingle_hashes)
    while True:
        num_levels = math.ceil(rank_limit)
        cells = _mix_hashes(
            shingle_hashes[:, None] + np.arange(num_levels, dtype=np.uint64) * _STEP
        ).ravel()
        darts, cell_indices = _expand_seeds(
            cells, np.searchsorted(_POISSON_CDF, _to_uniform(cells))
        )
        ranks = cell_indices % num_levels + _to_uniform(darts)
        darts = darts[ranks < rank_limit]
        ranks = ranks[ranks < rank_limit]
        slots = (_mix_hashes(darts) % num_coordinates).view(np.int64)
        min_ranks = np.full(num_coordinates, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        if min_ranks.max() < rank_limit:
            signature = np.empty(num_coordinates, np.uint64)
            is_min_rank = ranks == min_ranks[slots]
            signature[slots[is_min_rank]] = darts[is_min_rank]
            return signature
        rank_limit *= 2


def band_keys(
    shingle_hashes: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per band, or none for empty input. Each dart has one coordinate, so bands share no keys."""
    if not len(shingle_hashes):
        return np.empty(0, np.int64)
    return np.bitwise_xor.reduce(
        _mix_hashes(dart_signature(shingle_hashes, num_bands * rows_per_band)).reshape(
            num_bands, rows_per_band
        ),
        axis=1,
    ).view(np.int64)
