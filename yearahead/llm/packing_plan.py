"""Bin-packing planner that builds sequence layouts from a histogram of piece lengths.

The plan's size and cost depend on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern: ``n_sequences`` sequences, each with ``pieces[length]`` of each length."""

    pieces: Counter
    n_sequences: int

    @property
    def n_tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


class ComplementIndex:
    """An index of the remaining pieces by the total length of one, two or three of them.

    ``left`` holds the remaining count per length. The pair and triple indexes map a total to the
    longest piece of each combination; the remainder is a key into the next smaller index. Entries
    are built lazily, and combinations are pruned as their lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}

    def supply(self, pieces: Counter) -> int:
        """Return how many sequences with this pattern the remaining pieces can form."""
        return int(min(self.left[length] // count for length, count in pieces.items()))

    def consume(self, pieces: Counter) -> Layout:
        """Allocate as many sequences with this pattern as possible and decrement the counts."""
        n_sequences = self.supply(pieces)
        for length, count in pieces.items():
            self.left[length] -= count * n_sequences
        return Layout(pieces, n_sequences)

    def complete(self, pieces: Counter, gap: int) -> Counter | None:
        """Return ``pieces`` plus the fewest others (up to three) that sum to ``gap``, or None."""
        for iter_combinations in (self._single, self._pair, self._triple):
            for lengths in iter_combinations(gap):
                if self.supply(candidate := pieces + Counter(lengths)):
                    return candidate
        return None

    def _single(self, total: int) -> Iterator[tuple[int, ...]]:
        if self.left[total]:
            yield (total,)

    def _pair(self, total: int) -> Iterator[tuple[int, ...]]:
        """Return pairs summing to ``total``, most even first to save short pieces for small gaps."""
        longer = self._pairs.get(total)
        if longer is None:
            longer = np.arange((total + 1) // 2, total)
        if len(longer):
            longer = longer[(self.left[longer] > 0) & (self.left[total - longer] > 0)]
        self._pairs[total] = longer
        return ((length, total - length) for length in longer.tolist())

    def _triple(self, total: int) -> Iterator[tuple[int, ...]]:
        longest = self._triples.get(total)
        if longest is None:
            longest = np.arange((total + 2) // 3, total - 1)
        self._triples[total] = longest = longest[self.left[longest] > 0]
        for length in longest.tolist():
            for pair in self._pair(total - length):
                if pair[0] > length:
                    break
                yield (length, *pair)


def _find_exact_fill(
    index: ComplementIndex, first_length: int, capacity: int
) -> Counter | None:
    """Find an exact fit that starts with a piece of ``first_length``, or return None.

    If the gap is too large for three pieces, it is first reduced greedily with long pieces.
    """
    pieces = Counter([first_length])
    gap = capacity - first_length
    for length in np.flatnonzero(index.left[: first_length + 1])[::-1].tolist():
        n_needed = -((2 * length - gap) // length)
        if n_needed <= 0:
            break
        if count := min(n_needed, int(index.left[length]) - pieces[length]):
            pieces[length] += count
            gap -= count * length
    return index.complete(pieces, gap)


def _single_complement_layouts(
    index: ComplementIndex, capacity: int
) -> Iterator[Layout]:
    """Yield exact-fit layouts of one or two pieces; some optimal packing always contains them."""
    for length in range(capacity, (capacity - 1) // 2, -1):
        pieces = Counter(filter(None, [length, capacity - length]))
        if index.supply(pieces):
            yield index.consume(pieces)


def _multi_complement_layouts(
    index: ComplementIndex, capacity: int
) -> Iterator[Layout]:
    for length in range(capacity - 1, 0, -1):
        while index.left[length] and (
            pieces := _find_exact_fill(index, length, capacity)
        ):
            yield index.consume(pieces)


def _best_fit_layouts(remaining: np.ndarray, capacity: int) -> list[Layout]:
    """Pack with best-fit decreasing, updating all sequences of a layout in one step."""
    by_gap: list[tuple[int, Layout]] = []

    def insert_layout(gap: int, pieces: Counter, n_sequences: int) -> None:
        if n_sequences and pieces:
            insort(
                by_gap, (gap, Layout(pieces, n_sequences)), key=lambda entry: entry[0]
            )

    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = int(remaining[length])
        while count:
            idx = bisect_left(by_gap, length, key=lambda entry: entry[0])
            empty_entry = (capacity, Layout(Counter(), count))
            gap, (pieces, n_sequences) = (
                by_gap.pop(idx) if idx < len(by_gap) else empty_entry
            )
            per_sequence = min(gap // length, count)
            n_updated = min(n_sequences, count // per_sequence)
            insert_layout(
                gap - per_sequence * length,
                pieces + Counter({length: per_sequence}),
                n_updated,
            )
            insert_layout(gap, pieces, n_sequences - n_updated)
            count -= per_sequence * n_updated
    return [layout for _, layout in by_gap]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts that use every piece once: exact fits first, then best fit for the rest.

    The last exact fits can use up short pieces that would have fitted alongside the remaining ones.
    The planner backtracks and repacks them with best fit when that reduces the sequence count.
    """
    index = ComplementIndex(counts, capacity)
    fixed = list(_single_complement_layouts(index, capacity))
    exact = list(_multi_complement_layouts(index, capacity))
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )

    def count_sequences(layouts: list[Layout]) -> int:
        return sum(layout.n_sequences for layout in layouts)

    best = fixed + exact + _best_fit_layouts(index.left, capacity)
    n_backtrack = 1
    while exact and count_sequences(best) > lower_bound:
        for pieces, n_sequences in exact[-n_backtrack:]:
            index.left[list(pieces)] += [
                count * n_sequences for count in pieces.values()
            ]
        exact = exact[:-n_backtrack]
        n_backtrack = 2 * n_backtrack
        best = min(
            best,
            fixed + exact + _best_fit_layouts(index.left, capacity),
            key=count_sequences,
        )
    return best
