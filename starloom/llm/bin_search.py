"""Bin packing for one group of items: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

# (size, index in the input)
Item = tuple[int, int]
Bin = list[Item]
# (total size, items) for items from one bin that are moved together.
Bundle = tuple[int, tuple[Item, ...]]


def fill(items: Sequence[Item]) -> int:
    return sum(size for size, _ in items)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin with the least free space that still fits it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(zip(sizes, range(len(sizes))), reverse=True):
        best_fit = bisect_left(open_bins, (item[0], 0))
        if best_fit < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        if free_space > item[0]:
            insort(open_bins, (free_space - item[0], bin_idx))
    return bins


def _candidate_bundles(items: Bin) -> list[Bundle]:
    """Return bundles of one or two items. Equal sizes are interchangeable, so two items per size suffice."""
    sorted_items = sorted(items)
    representatives = [
        item
        for i, item in enumerate(sorted_items)
        if i < 2 or item[0] != sorted_items[i - 2][0]
    ]
    return [
        (fill(subset), subset)
        for count in (1, 2)
        for subset in combinations(representatives, count)
    ]


def _find_best_swap(
    receiver: Bin, free_space: int, candidates: list[Bundle]
) -> tuple[Bundle, Bundle] | None:
    """Return the (outgoing, incoming) bundles that fill the most free space, or None. Outgoing may be empty."""
    best_swap, best_gain = None, 0
    for outgoing in [(0, ()), *_candidate_bundles(receiver)]:
        n_fitting = bisect_left(candidates, (outgoing[0] + free_space + 1,))
        if (
            n_fitting
            and (gain := candidates[n_fitting - 1][0] - outgoing[0]) > best_gain
        ):
            best_swap = (outgoing, candidates[n_fitting - 1])
            best_gain = gain
            if gain == free_space:
                break
    return best_swap


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Swap items between each underfull bin, fullest first, and emptier bins. Return whether any moved.

    Every swap moves load from an emptier bin to a fuller one, so the sum of squared loads increases.
    """
    underfull_bins = sorted(
        (items for items in bins if fill(items) < capacity), key=fill, reverse=True
    )
    bin_by_item = {item: items for items in underfull_bins for item in items}
    candidates = sorted(
        bundle for items in underfull_bins for bundle in _candidate_bundles(items)
    )

    def remove_candidates(items: Bin) -> None:
        for bundle in _candidate_bundles(items):
            del candidates[bisect_left(candidates, bundle)]

    swapped = False
    for receiver in underfull_bins:
        remove_candidates(receiver)
        while (
            receiver
            and (free_space := capacity - fill(receiver))
            and (swap := _find_best_swap(receiver, free_space, candidates))
        ):
            (outgoing_size, outgoing), (incoming_size, incoming) = swap
            donor = bin_by_item[incoming[0]]
            if fill(receiver) + incoming_size - outgoing_size <= fill(donor):
                break
            remove_candidates(donor)
            receiver[:] = [
                *(item for item in receiver if item not in outgoing),
                *incoming,
            ]
            donor[:] = [*(item for item in donor if item not in incoming), *outgoing]
            bin_by_item.update(dict.fromkeys(outgoing, donor))
            for bundle in _candidate_bundles(donor):
                insort(candidates, bundle)
            swapped = True
    return swapped


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items until the bin count reaches its lower bound or no swap increases the sum of squared loads."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(fill, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins
