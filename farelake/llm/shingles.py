"""Build word shingle sets and compute their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import GOLDEN_GAMMA, mix64, run_start_mask
from farelake.llm.text import TextBlock, Words

SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_words` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle
    yields a single shingle of all its words; a text with no words yields none.
    """
    words = Words(TextBlock(texts, lower_case=True))
    positions, hashes = words.windows(shingle_words)
    sets = []
    for start, stop in pairwise(np.searchsorted(positions, words.bounds).tolist()):
        sorted_hashes = np.sort(hashes[start:stop])
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    for text_index in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    ):
        word_hashes = words.hashes[
            words.bounds[text_index] : words.bounds[text_index + 1]
        ]
        position_salts = np.arange(len(word_hashes), dtype=np.uint64) * GOLDEN_GAMMA
        sets[text_index] = mix64(word_hashes + position_salts).sum(keepdims=True)
    return sets


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a square matrix of intersection sizes. Intended for at most a few hundred sets."""
    sizes = [len(shingle_set) for shingle_set in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    batch_ids, columns = np.divmod(
        np.cumsum(is_run_start[is_shared]) - 1, SHINGLES_PER_PRODUCT
    )
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)), len(rows)]
    ):
        incidence = np.zeros((len(sets), columns[stop - 1] + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
