"""SetSketch: estimate set similarity from one-byte registers.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element
generates an exponentially distributed value per register. The register stores the minimum,
quantised to a power of ``_BASE``, as its negated exponent. The sketch of a union is therefore the
element-wise maximum, and the register collision probability is at least the Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from covermill.llm.hashing import GOLDEN_GAMMA, mix64
from covermill.llm.ragged import row_numbers

REGISTERS = 256

# These values let a one-byte register cover cardinalities from one to about ten million.
_BASE = 1.1
_RATE = 20.0

# Reject a pair when its log-likelihood at the threshold is this far below its maximum.
# This equals 5.5 standard errors, for a false negative rate below one in ten million.
_MAX_LOG_LIKELIHOOD_GAP = 15.0

_SIMILARITY_GRID = np.linspace(0, 1, 33) ** 0.5


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element generates ascending values as cumulative sums of exponential spacings, assigning
    each to a random register. It stops once it cannot lower any of its set's register minima,
    which happens immediately in a large set.
    """
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    rows = row_numbers(np.diff(offsets))
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        random_bits = mix64(elements + draw_indices[:, None] * GOLDEN_GAMMA).view(
            np.int64
        )
        uniform = ((random_bits >> 11 & 2**52 - 1) + 0.5) / 2**52
        spacings = -np.log(uniform) / REGISTERS
        spacings[0] += last_values
        values = np.cumsum(spacings, axis=0) if len(draw_indices) > 1 else spacings
        registers = rows * REGISTERS + (random_bits & REGISTERS - 1)
        np.minimum.at(minima.ravel(), registers.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1, active]
        num_draws += len(draw_indices)
    return (
        np.floor(1 - np.log(minima / _RATE) / np.log(_BASE))
        .clip(0, 255)
        .astype(np.uint8)
    )


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def registers_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` for pairs at the threshold."""
    for width in range(REGISTERS, 1, -1):
        if (1 - threshold**width) ** (REGISTERS // width) <= max_miss_rate:
            return width
    return 1


def estimate_similarity(
    sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between one set and each of the others."""
    grid = _max_similarity(size, sizes)[:, None] * _SIMILARITY_GRID
    best = _log_likelihood(sketch, size, sketches, sizes, grid).argmax(axis=1)
    return grid[np.arange(len(grid)), best]


def may_be_similar(
    sketch: np.ndarray,
    size: int,
    sketches: np.ndarray,
    sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of candidate pairs whose similarity may reach the threshold."""
    # Most pairs are pruned by their sizes or by a Hoeffding bound on the matching register count.
    margin = np.sqrt(_MAX_LOG_LIKELIHOOD_GAP / (2 * REGISTERS))
    num_equal = np.count_nonzero(sketches == sketch, axis=1)
    is_candidate = (num_equal >= (threshold - margin) * REGISTERS) & (
        _max_similarity(size, sizes) >= threshold
    )
    if is_candidate.any():
        pairs = sketch, size, sketches[is_candidate], sizes[is_candidate]
        estimate = estimate_similarity(*pairs)
        hypotheses = np.column_stack((estimate, np.maximum(estimate, threshold)))
        max_loglik, threshold_loglik = _log_likelihood(*pairs, hypotheses).T
        is_candidate[is_candidate] = (
            max_loglik - threshold_loglik <= _MAX_LOG_LIKELIHOOD_GAP
        )
    return is_candidate


def _max_similarity(size: int, sizes: np.ndarray) -> np.ndarray:
    return np.minimum(size, sizes) / np.maximum(size, sizes)


def _log_likelihood(
    sketch: np.ndarray,
    size: int,
    sketches: np.ndarray,
    sizes: np.ndarray,
    similarity: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood of greater/less/equal register counts per pair and similarity."""
    num_greater = np.count_nonzero(sketch > sketches, axis=1)[:, None]
    num_less = np.count_nonzero(sketch < sketches, axis=1)[:, None]
    relative_size = (size / (size + sizes))[:, None]
    p_greater = _greater_register_probability(
        relative_size - (1 - relative_size) * similarity
    )
    p_less = _greater_register_probability(
        1 - relative_size - relative_size * similarity
    )
    return (
        num_greater * np.log(p_greater)
        + num_less * np.log(p_less)
        + (REGISTERS - num_greater - num_less)
        * np.log(np.maximum(1 - p_greater - p_less, 1e-12))
    )


def _greater_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is greater given its exclusive share of the union."""
    return np.maximum(
        -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / np.log(_BASE), 1e-12
    )
