"""Bin packing for a single shard: best-fit decreasing, then exchange-based local search.

A bin is a list of item lengths, and its load is their sum. The search increases the sum of squared
loads, which concentrates items in the fuller bins and empties the others.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np

Bin = list[int]


class _DonorIndex:
    """Item subsets of underfull bins, in one stack per size with the least-loaded donor on top."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._stacks = [[] for _ in range(capacity + 1)]
        self._donor_keeps = np.full(capacity + 1, capacity)

    def publish(self, donor: Bin) -> None:
        for subset in _iter_item_subsets(donor):
            self._stacks[sum(subset)].append((donor, subset))
            self._donor_keeps[sum(subset)] = sum(donor) - sum(subset)

    def largest(
        self, receiver: Bin, retained_load: int, min_size: int
    ) -> tuple[Bin, tuple] | None:
        """Find the largest subset of at least ``min_size`` that fits alongside ``retained_load``.

        Returns ``(donor, subset)``, or None if no exchange improves the packing. The sum of squared
        loads increases if and only if the donor retains less load than the receiver.
        """
        candidate_mask = (
            self._donor_keeps[min_size : self._capacity - retained_load + 1]
            < retained_load
        )
        for size in candidate_mask.nonzero()[0][::-1] + min_size:
            stack = self._stacks[size]
            while stack and not self._stands(*stack[-1]):
                stack.pop()
            self._donor_keeps[size] = (
                sum(stack[-1][0]) - size if stack else self._capacity
            )
            candidates = (
                entry
                for entry in reversed(stack)
                if entry[0] is not receiver and self._stands(*entry)
            )
            if (candidate := next(candidates, None)) and sum(
                candidate[0]
            ) - size < retained_load:
                return candidate
        return None

    def _stands(self, donor: Bin, subset: tuple) -> bool:
        contains_subset = all(
            donor.count(length) >= subset.count(length) for length in subset
        )
        return contains_subset and sum(donor) < self._capacity


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    # Bit r of ``space_mask`` is set if any bin has exactly r tokens of free space.
    bins = []
    bins_by_space = [[] for _ in range(capacity + 1)]
    space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_space[free_space - length].append(target_bin)
        space_mask |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until the sum of squared loads stops increasing."""
    bins = [list(items) for items in bins]
    underfull = bins
    while True:
        underfull = [items for items in underfull if 0 < sum(items) < capacity]
        if not _run_exchange_pass(sorted(underfull, key=sum, reverse=True), capacity):
            return [items for items in bins if items]


def _run_exchange_pass(sorted_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin from the others and return whether any changed. Expects the fullest first."""
    donor_index = _DonorIndex(capacity)
    for donor in sorted_bins:
        donor_index.publish(donor)
    changed = False
    for receiver in sorted_bins:
        while receiver and (
            exchange := _find_best_exchange(receiver, capacity, donor_index)
        ):
            outgoing, donor, incoming = exchange
            _move_items(incoming, donor, receiver)
            _move_items(outgoing, receiver, donor)
            donor_index.publish(donor)
            changed = True
    return changed


def _find_best_exchange(
    receiver: Bin, capacity: int, donor_index: _DonorIndex
) -> tuple | None:
    """Return the ``(outgoing, donor, incoming)`` exchange that maximises the receiver's load.

    ``outgoing`` may be empty. Returns None if no exchange improves the packing.
    """
    best_exchange, best_load = None, sum(receiver)
    for outgoing in chain([()], _iter_item_subsets(receiver)):
        if best_load == capacity:
            break
        retained_load = sum(receiver) - sum(outgoing)
        if candidate := donor_index.largest(
            receiver, retained_load, best_load - retained_load + 1
        ):
            best_exchange = (outgoing, *candidate)
            best_load = retained_load + sum(candidate[1])
    return best_exchange


def _iter_item_subsets(items: Bin) -> Iterator[tuple]:
    """Yield every distinct subset of one or two items in a bin."""
    counts = Counter(items)
    yield from ((length,) for length in counts)
    yield from combinations(counts, 2)
    yield from ((length, length) for length, count in counts.items() if count > 1)


def _move_items(subset: tuple, source: Bin, target: Bin) -> None:
    for length in subset:
        source.remove(length)
        target.append(length)
