"""Bin packing for a bounded set of items: best-fit decreasing followed by swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the tightest bin that fits it. Each bin is a list of indices into `sizes`."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if fit_mask := free_space_mask >> sizes[item]:
            free_space = sizes[item] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - sizes[item]].append(target_bin)
        free_space_mask |= 1 << free_space - sizes[item]
    return bins


def improve_packing(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins until no swap helps or the bin count reaches its lower bound.

    Every swap moves load from an emptier bin to a fuller one. This increases the sum of squared loads, which guarantees
    termination, and concentrates the free space in a few bins until they are empty.
    """
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound and _run_swap_pass(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(bins: list[list[int]], sizes: Sequence[int], capacity: int) -> bool:
    """For each underfull bin, fullest first, apply its best swaps with emptier bins. Return True if any were made."""

    def get_free_space(items: list[int]) -> int:
        return capacity - sum(sizes[item] for item in items)

    underfull_bins = sorted(filter(get_free_space, bins), key=get_free_space)
    candidates = _SwapCandidates(sizes)
    for items in underfull_bins:
        candidates.add(items)
    changed = False
    for target_bin in underfull_bins:
        candidates.withdraw(target_bin)
        while target_bin and (
            swap := candidates.best_exchange(target_bin, get_free_space(target_bin))
        ):
            outgoing, incoming = swap
            source_bin = candidates.home[incoming[0]]
            candidates.withdraw(incoming)
            target_bin[:] = [
                item for item in target_bin if item not in outgoing
            ] + list(incoming)
            source_bin[:] = [
                item for item in source_bin if item not in incoming
            ] + list(outgoing)
            candidates.add(source_bin)
            changed = True
    return changed


class _SwapCandidates:
    """Index of swappable items and item pairs, keyed by total size. Stale entries are removed lazily."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes = sizes
        self.home: dict[int, list[int]] = {}
        self.by_size: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        self.offered = 0  # Bit s is set while a candidate of size s may still be valid.

    def add(self, items: list[int]) -> None:
        self.home.update(dict.fromkeys(items, items))
        for size, candidate in self._lots(items):
            self.by_size[size].append(candidate)
            self.offered |= 1 << size

    def withdraw(self, items: Sequence[int]) -> None:
        for item in items:
            del self.home[item]

    def best_exchange(
        self, items: list[int], free_space: int
    ) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
        """Return the outgoing (0-2) and incoming (1-2) items that minimize free space, or None if no swap helps."""
        best_swap, gain = None, 0
        for outgoing_size, outgoing in [(0, ()), *self._lots(items)]:
            if gain < free_space and (
                size := self._largest(
                    outgoing_size + gain + 1, outgoing_size + free_space
                )
            ):
                best_swap = (outgoing, self.by_size[size][-1])
                gain = size - outgoing_size
        return best_swap

    def _largest(self, min_size: int, max_size: int) -> int:
        while (
            size := (self.offered & (2 << max_size) - 1).bit_length() - 1
        ) >= min_size:
            candidates = self.by_size[size]
            while candidates and not self._stands(candidates[-1]):
                candidates.pop()
            if candidates:
                return size
            self.offered ^= 1 << size
        return 0

    def _stands(self, candidate: tuple[int, ...]) -> bool:
        return candidate[0] in self.home and self.home[candidate[0]] is self.home.get(
            candidate[-1]
        )

    def _lots(self, items: list[int]) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield items and pairs with their sizes. Equal-sized items are interchangeable, so two per size suffice."""
        by_size = sorted(items, key=self.sizes.__getitem__)
        subset = [
            item
            for i, item in enumerate(by_size)
            if i < 2 or self.sizes[item] != self.sizes[by_size[i - 2]]
        ]
        yield from ((self.sizes[item], (item,)) for item in subset)
        yield from (
            (self.sizes[a] + self.sizes[b], (a, b)) for a, b in combinations(subset, 2)
        )
