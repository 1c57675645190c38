"""SetSketch (Ertl, 2021): a MinHash whose minima are quantised on a logarithmic scale.

Register i stores floor(1 - log_b x), clipped to one byte, where x is the minimum of the
exponentially distributed values that hash function i assigns to the set's elements. The sketch of a
union is the element-wise maximum of the sets' sketches. Two sets match in a register with
probability at least their Jaccard similarity, which makes the registers suitable for LSH banding.
"""

from __future__ import annotations

import math

import numpy as np

from brewlake.llm import arrays

REGISTERS = 256

# With this base and rate, a register fits in one byte for sets of up to 100 million elements.
_BASE, _RATE = 1.1, 20.0

_MULTIPLIERS = (
    arrays.splitmix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)

# Grid points for evaluating the likelihood, as fractions of the maximum possible similarity.
_GRID = (np.arange(64) + 0.5) / 64


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set, given the sets' concatenated 64-bit hashes and sizes."""
    is_non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[is_non_empty]
    values = elements.astype(np.uint32)
    hashed = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=hashed), starts)
        for multiplier in _MULTIPLIERS
    ]
    exponential = -np.log1p(-(np.column_stack(minima) + 0.5) / 2**32) / _RATE
    registers = np.zeros((len(sizes), REGISTERS), np.uint8)
    registers[is_non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(_BASE)), 0, 255
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def estimate_similarity(
    query: np.ndarray, query_size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each of several others by maximum likelihood.

    The counts of greater, smaller and equal registers follow a multinomial distribution whose
    probabilities depend only on the similarity and the sets' relative sizes.
    """
    n_greater = np.count_nonzero(query > others, axis=1, keepdims=True)
    n_less = np.count_nonzero(query < others, axis=1, keepdims=True)
    query_fraction = (query_size / (query_size + other_sizes))[:, None]
    candidates = (
        np.minimum(
            query_fraction / (1 - query_fraction), (1 - query_fraction) / query_fraction
        )
        * _GRID
    )

    def probability_greater(fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (fraction - (1 - fraction) * candidates) * (1 / _BASE - 1)
        ) / math.log(_BASE)

    p_greater = probability_greater(query_fraction)
    p_less = probability_greater(1 - query_fraction)
    log_likelihood = n_greater * np.log(p_greater) + n_less * np.log(p_less)
    log_likelihood += (REGISTERS - n_greater - n_less) * np.log1p(-p_greater - p_less)
    return candidates[np.arange(len(other_sizes)), log_likelihood.argmax(axis=1)]


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= ``miss_rate`` at ``threshold``."""
    widths = range(1, REGISTERS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (REGISTERS // w) <= miss_rate),
        default=1,
    )


def estimate_lower_bound(threshold: float, miss_rate: float) -> float:
    """Return a Chernoff lower bound on the similarity estimate for sets at ``threshold``.

    The estimate falls below the bound with probability at most ``miss_rate``.
    """
    estimates = _GRID * threshold
    distance = max(1 - threshold, 1e-9)
    divergence = estimates * np.log(_GRID) + (1 - estimates) * np.log(
        (1 - estimates) / distance
    )
    return (
        estimates[REGISTERS * divergence >= -math.log(miss_rate)].max(initial=0)
        - _GRID[0]
    )
