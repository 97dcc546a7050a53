"""Selects a sparse set of suffixes sufficient to find all long repeats, and computes repeat extents from it.

Every window of the minimum repeat length selects an anchor position based only on its content, as with
the minimizers of Roberts et al., 2004. Identical windows therefore have their anchors at the same
offset, and the suffixes there begin with the same core, a prefix one third of a window long. Many
consecutive windows share an anchor. Its left context runs from the start of the first window to the
anchor, and its suffix runs from the anchor to the end of the last window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import flatten_bytes, slices
from starloom.llm.suffix_runs import common_prefix

# Byte offsets: [left context start, suffix start, suffix end].
Anchor = list[int]

_CACHED_SLICE_BYTES = 1 << 16
# Periodic text can have an anchor at every byte, so anchors are yielded in batches.
ANCHORS_AT_ONCE = 10_000


def core_length(window: int) -> int:
    return max(1, window // 3)


def _minimizer_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position, among those where a full core fits."""
    core_size = core_length(window)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(
        8 * max(0, 8 - core_size)
    )
    position_mask = np.uint64(0xFFFFFFFF)
    keys = (ngrams * np.uint64(0x9E3779B97F4A7C15) & ~position_mask) | np.arange(
        len(data), dtype=np.uint64
    )
    covered = 1
    num_candidates = window - core_size + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & position_mask).view(np.int64)


def _iter_anchor_batches(
    minimizers: np.ndarray, start: int, window: int
) -> Iterator[list[Anchor]]:
    """Yield batches of anchors for the text at offset ``start``, given each window's minimizer position."""
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    boundaries = np.flatnonzero(is_boundary)
    for batch_start in range(0, len(boundaries) - 1, ANCHORS_AT_ONCE):
        batch = boundaries[batch_start : batch_start + ANCHORS_AT_ONCE + 1]
        yield np.column_stack(
            [batch[:-1], minimizers[batch[:-1]] - start, batch[1:] + window - 1]
        ).tolist()


def extract_anchors(
    contents: pa.Array, window: int
) -> Iterator[tuple[bytes, Iterable[list[Anchor]]]]:
    """Yield each non-null value with its ordered anchor batches. Values shorter than a window have no anchors."""
    for row_slice in slices(contents, _CACHED_SLICE_BYTES):
        data, offsets = flatten_bytes(contents[row_slice])
        minimizers = np.zeros(len(data), np.int32)
        for chunk_start in range(0, len(data) - window + 1, 2 * _CACHED_SLICE_BYTES):
            # Process very long texts in overlapping chunks to limit memory to four bytes per input byte.
            positions = _minimizer_positions(
                data[chunk_start : chunk_start + 2 * _CACHED_SLICE_BYTES + window],
                window,
            )
            minimizers[chunk_start : chunk_start + len(positions)] = (
                chunk_start + positions
            )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            anchor_batches = (
                _iter_anchor_batches(
                    minimizers[start : end - window + 1], start, window
                )
                if end - start >= window
                else ()
            )
            yield data[start:end].tobytes(), anchor_batches


class _LeftContextIndex:
    """Left contexts sorted by their reversed bytes, for longest-common-suffix queries on any pair."""

    def __init__(self, left_contexts: Sequence[bytes]):
        reversed_contexts = [context[::-1] for context in left_contexts]
        order = sorted(range(len(left_contexts)), key=reversed_contexts.__getitem__)
        self.rank = np.argsort(order)
        sorted_contexts = [reversed_contexts[index] for index in order]
        adjacent_lcps = np.array(
            [*map(common_prefix, sorted_contexts, sorted_contexts[1:]), 0], np.int32
        )
        # Sparse table: row k holds the minimum of the 2**k adjacent LCPs starting at each rank.
        self._least = np.tile(adjacent_lcps, (len(left_contexts).bit_length(), 1))
        for level in range(1, len(self._least)):
            step = 1 << level - 1
            prev_level = self._least[level - 1]
            self._least[level, :-step] = np.minimum(
                prev_level[:-step], prev_level[step:]
            )

    def agreement(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.log2(high - low).astype(np.int64)
        return np.minimum(
            self._least[level, low], self._least[level, high - (1 << level)]
        )


def repeat_extents(
    lcps: Sequence[int], left_contexts: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least ``window`` bytes extend left and right of each sorted suffix's anchor.

    Suffixes in an LCP interval with minimum ``depth`` share a prefix of that length. Within an interval,
    a suffix's longest left match is with a neighbour in left-context order. Intervals are split at their
    minimum LCP until none remain, which takes fewer than ``window`` passes.
    """
    left_extents, right_extents = np.zeros((2, len(left_contexts)), np.int64)
    context_index = _LeftContextIndex(left_contexts)
    suffix_ids = np.arange(len(left_contexts))
    active_lcps = np.array(lcps, np.int64)
    active_lcps[active_lcps < core_length(window)] = 0
    while active_lcps.any():
        shares_prefix = (active_lcps > 0) | (np.append(active_lcps[1:], 0) > 0)
        suffix_ids = suffix_ids[shares_prefix]
        active_lcps = active_lcps[shares_prefix]
        is_start = active_lcps == 0
        interval_ids = np.cumsum(is_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_start, active_lcps.max(), active_lcps), np.flatnonzero(is_start)
        )[interval_ids]
        context_order = suffix_ids[
            np.argsort(
                interval_ids * len(left_contexts) + context_index.rank[suffix_ids]
            )
        ]
        pair_ends = np.flatnonzero(~is_start)
        neighbours = context_order[pair_ends - 1], context_order[pair_ends]
        left_match_lengths = context_index.agreement(
            *(context_index.rank[side] for side in neighbours)
        )
        is_repeat = left_match_lengths + depth[pair_ends] >= window
        for side in neighbours:
            matched_ids = side[is_repeat]
            left_extents[matched_ids] = np.maximum(
                left_extents[matched_ids], left_match_lengths[is_repeat]
            )
            right_extents[matched_ids] = depth[pair_ends][is_repeat]
        active_lcps[active_lcps == depth] = 0
    return left_extents, right_extents
