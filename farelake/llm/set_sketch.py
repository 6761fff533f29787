"""SetSketch: a combined cardinality sketch and MinHash with one byte per register.

Each element draws an exponential random value per register. A register stores the negated logarithm
of the minimum value, quantised to an integer. The sketch of a union is therefore the element-wise
maximum of the sketches, and more similar sets have more matching registers. See O. Ertl,
"SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).
"""

import numpy as np

from farelake.llm.arrays import mix64

REGISTERS = 256
BASE = 1.1
RATE = 20.0
MAX_REGISTER_VALUE = 255
SEARCH_STEPS = 24

MULTIPLIERS = mix64(np.arange(REGISTERS)).astype(np.uint32) | 1


def sketch_sets(element_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashed elements. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    seeds = element_hashes.astype(np.uint32) | 1
    hashes = np.empty_like(seeds)
    min_hashes = np.empty((REGISTERS, len(non_empty)), np.uint32)
    for register, multiplier in enumerate(MULTIPLIERS):
        np.multiply(seeds, multiplier, out=hashes)
        min_hashes[register] = np.minimum.reduceat(hashes, starts)
    # The uniform-to-exponential transform is monotonic, so only the minima need transforming.
    exponential = -np.log1p(min_hashes.T / -(2.0**32)) / RATE
    registers = np.zeros((len(offsets) - 1, REGISTERS), np.uint8)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair of sketches into the sketch of their union."""
    return np.maximum(left, right)


def estimate_sizes(registers: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of each set, with a standard error of about 6%."""
    powers = BASE ** -registers.astype(np.float64)
    return (1 - 1 / BASE) / (RATE * np.log(BASE) * powers.mean(axis=-1))


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of non-empty set sketches.

    The likelihood is based on the counts of greater, smaller and equal registers. It is unimodal,
    so a vectorised ternary search finds the maximum for all pairs at once.
    """
    n_greater = (left > right).sum(axis=1)
    n_smaller = (left < right).sum(axis=1)
    counts = np.stack([n_greater, n_smaller, REGISTERS - n_greater - n_smaller])
    relative_sizes = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        exclusive_fractions = relative_sizes - relative_sizes[::-1] * similarity
        mismatch_probs = -np.log1p(-exclusive_fractions * (1 - 1 / BASE)) / np.log(BASE)
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (counts * np.log(np.maximum(probs, np.finfo(float).tiny))).sum(axis=0)

    low = np.zeros(len(left))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(SEARCH_STEPS):
        step = (high - low) / 3
        increasing = log_likelihood(low + step) < log_likelihood(high - step)
        low = np.where(increasing, low + step, low)
        high = np.where(increasing, high, high - step)
    return (low + high) / 2
