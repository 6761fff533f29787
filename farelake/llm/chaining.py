"""Chain and extend seed matches between two documents into aligned passages.

Positions are word offsets. A *run* is a contiguous span of seed matches on one diagonal; a *chain*
is a sequence of runs whose positions increase in both documents.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, product
from operator import ne
from typing import NamedTuple

# Gap penalty per word that a chain skips in either document. A matched word scores 1.
GAP_COST = 0.1
# Alignments are split at gaps that need more edits than this; those words count as original text.
MAX_GAP_EDITS = 10
# An alignment is extended across edits only if each is followed by more matching words than this.
EDIT_COST = 3
MAX_EDITS_WITHOUT_GAIN = 4


class Run(NamedTuple):
    start: int
    source_start: int
    length: int

    @property
    def stop(self) -> int:
        return self.start + self.length

    @property
    def source_stop(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    length: int
    source_start: int
    source_length: int
    edits: int

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(self.length, self.source_length)


class PrefixMaximum:
    """A Fenwick tree supporting increase-only point updates and prefix maximum queries."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        """Update the entry at the 1-based `index` if `value` is greater."""
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        maximum = self.NOTHING
        while prefix_length:
            maximum = max(maximum, self._nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return maximum


def chain_scores(runs: Sequence[Run]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each run, and the index of the run's
    predecessor in that chain (-1 if none). `runs` must be sorted by start.

    The gap cost separates into one term for each of the two runs, so the best predecessor is a
    maximum over the runs that have ended in both documents. A sweep line handles one document
    and a Fenwick tree the other, in O(n log n).
    """
    source_stops = sorted({run.source_stop for run in runs})
    prefix_max = PrefixMaximum(len(source_stops))
    pending = sorted(range(len(runs)), key=lambda index: -runs[index].stop)
    scores, predecessors = [], []
    for run in runs:
        while runs[pending[-1]].stop <= run.start:
            prev_run = runs[index := pending.pop()]
            priority = scores[index] + GAP_COST * (prev_run.stop + prev_run.source_stop)
            prefix_max.offer(
                bisect_right(source_stops, prev_run.source_stop), (priority, index)
            )
        priority, index = prefix_max.best(bisect_right(source_stops, run.source_start))
        gain = priority - GAP_COST * (run.start + run.source_start)
        scores.append(run.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_chains(runs: Sequence[Run]) -> list[list[Run]]:
    """Greedily group runs into chains, highest score first. `runs` must be sorted by start."""
    if len(runs) == 1:
        return [list(runs)]
    scores, predecessors = chain_scores(runs)
    chains, visited = [], {-1}
    for index in sorted(range(len(runs)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Run], words: list[int], source: list[int]
) -> Iterator[Alignment]:
    """Align words along a chain and extend both ends, splitting at gaps with too many edits."""

    def count_mismatches(run: Run) -> int:
        span = words[run.start : run.stop]
        source_span = source[run.source_start : run.source_stop]
        return 0 if span == source_span else sum(map(ne, span, source_span))

    def build_alignment(
        first: Run, last: Run, edits: int, before: Run, after: Run
    ) -> Alignment:
        left, source_left, left_edits = extend_alignment(
            words[before.start : first.start][::-1],
            source[before.source_start : first.source_start][::-1],
        )
        right, source_right, right_edits = extend_alignment(
            words[last.stop : after.stop], source[last.source_stop : after.source_stop]
        )
        start = first.start - left
        source_start = first.source_start - source_left
        return Alignment(
            start,
            last.stop + right - start,
            source_start,
            last.source_stop + source_right - source_start,
            left_edits + edits + right_edits,
        )

    before, first, edits = Run(0, 0, 0), chain[0], count_mismatches(chain[0])
    for last, run in pairwise(chain):
        gap_edits = edit_distance(
            words[last.stop : run.start], source[last.source_stop : run.source_start]
        )
        if gap_edits is None:
            yield build_alignment(first, last, edits, before, run)
            before, first, edits = last, run, count_mismatches(run)
        else:
            edits += gap_edits + count_mismatches(run)
    yield build_alignment(
        first, chain[-1], edits, before, Run(len(words), len(source), 0)
    )


def alignments_through(
    run: Run, words: list[int], source: list[int], max_edits: int
) -> Iterator[Alignment]:
    """Yield the longest alignment through `run` for each edit count, up to `max_edits` per side.

    Each side ends at the run boundary or on a matching word.
    """
    run_edits = sum(
        map(ne, words[run.start : run.stop], source[run.source_start : run.source_stop])
    )
    before = _iter_furthest_matches(
        words[: run.start][::-1], source[: run.source_start][::-1], max_edits
    )
    after = _iter_furthest_matches(
        words[run.stop :], source[run.source_stop :], max_edits
    )
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        before, after
    ):
        yield Alignment(
            run.start - left,
            left + run.length + right,
            run.source_start - source_left,
            source_left + run.length + source_right,
            left_edits + run_edits + right_edits,
        )


def edit_distance(
    words: list[int], source: list[int], max_edits: int = MAX_GAP_EDITS
) -> int | None:
    """Return the Levenshtein distance between two lists, or None if it exceeds `max_edits`."""
    for edits, front in enumerate(islice(_wavefronts(words, source), max_edits + 1)):
        if front.get(len(source) - len(words)) == len(words):
            return edits
    return None


def extend_alignment(words: list[int], source: list[int]) -> tuple[int, int, int]:
    """Return (length, source length, edits) for the best-scoring prefix alignment of two lists."""
    best_score, best = -1, (0, 0, 0)
    for edits, front in enumerate(_wavefronts(words, source)):
        for diag, offset in front.items():
            score = offset + min(diag, 0) - (EDIT_COST + 1) * edits
            if score > best_score:
                best_score = score
                best = (offset, offset + diag, edits)
        upper_bound = min(len(words), len(source)) - (EDIT_COST + 1) * (edits + 1)
        if upper_bound <= best_score or edits - best[2] >= MAX_EDITS_WITHOUT_GAIN:
            break
    return best


def _iter_furthest_matches(
    words: list[int], source: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, source length, edits) for the furthest matching word at each edit count."""
    yield 0, 0, 0
    for edits, front in enumerate(islice(_wavefronts(words, source), max_edits + 1)):
        match_ends = [
            (offset, offset + diag, edits)
            for diag, offset in front.items()
            if offset
            and offset + diag > 0
            and words[offset - 1] == source[offset + diag - 1]
        ]
        if match_ends:
            yield max(match_ends)


def _wavefronts(words: list[int], source: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into `words` reached on each diagonal for 0, 1, 2, ... edits."""
    size, source_size = len(words), len(source)
    start_offsets = {0: 0}
    while True:
        front = {}
        for diag, offset in start_offsets.items():
            end = min(size, source_size - diag)
            while offset < end and words[offset] == source[offset + diag]:
                offset += 1
            front[diag] = min(offset, end)
        yield front
        start_offsets = {
            diag: max(
                front.get(diag, -1) + 1,
                front.get(diag + 1, -1) + 1,
                front.get(diag - 1, 0),
            )
            for diag in range(
                max(min(front) - 1, -size), min(max(front) + 1, source_size) + 1
            )
        }
