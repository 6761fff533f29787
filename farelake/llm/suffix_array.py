"""A suffix array over the words of one shard, with vectorized search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farelake.llm.arrays import run_start_mask


class PrefixMatch(NamedTuple):
    """The ranges `order[low:high]` that match the first `length` symbols of each of `suffixes`."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of `symbols` in lexicographic order. The last symbol must be unique."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, queries: np.ndarray, settle_after: int) -> Iterator[PrefixMatch]:
        """Yield prefix matches for every suffix of `queries`, extending one symbol at a time.

        `queries` must end in a sentinel that is absent from the array. A match longer than
        `settle_after` symbols is pruned if it only occurs as the tail of the preceding suffix's
        match, which makes the cost linear rather than quadratic in the passage length.
        """
        suffixes = np.arange(len(queries))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = queries[suffixes + length]
            prev_counts = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            length += 1
            is_active = low < high
            yield PrefixMatch(
                length, suffixes[is_active], low[is_active], high[is_active]
            )
            if length > settle_after:
                is_active[1:] &= (np.diff(suffixes) > 1) | (
                    (high - low)[:-1] != prev_counts[1:]
                )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the lower bound of its target symbol at `depth`.

        The suffixes in each range must share their first `depth` symbols.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    order = np.argsort(symbols)
    keys = symbols[order]
    positions = np.arange(size)
    rank = np.empty(size, np.int64)
    prefix_length = 1
    while len(positions):
        is_group_start = run_start_mask(keys)
        rank[order[positions]] = np.maximum.accumulate(positions * is_group_start)
        positions = positions[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = order[positions]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[positions], keys = tied_suffixes[key_order], keys[key_order]
        prefix_length *= 2
    return order
