"""Build an enhanced suffix array for a text shard and find maximal repeats via longest common prefix (LCP) intervals.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
)

_OCCURRENCES_PER_BATCH = 2**19


class Repeats(NamedTuple):
    """A batch of repeats. Repeat `i` is `lengths[i]` bytes long and occurs at `starts[offsets[i]:offsets[i + 1]]`."""

    lengths: np.ndarray
    offsets: np.ndarray
    strings: np.ndarray
    starts: np.ndarray


class EnhancedSuffixArray:
    """A generalised suffix array over multiple strings, limited to suffixes of at least `min_length` bytes.

    Stores each suffix's position in the data (`starts`), source string index (`strings`), LCP length with the previous
    suffix (`shared`), and preceding symbol (`preceding`). Each string ends with a unique sentinel, so matches never
    cross string boundaries, and the start of a string has a unique left context.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_length: int):
        n_strings = len(offsets) - 1
        symbols = np.insert(
            data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
        )
        order, ranks_by_level = _sort_suffixes(symbols)
        string_indices = offsets_to_parent_indices(offsets + np.arange(n_strings + 1))[
            order
        ]
        meets_min_length = (
            offsets[string_indices + 1] - (order - string_indices) >= min_length
        )
        order = order[meets_min_length]
        self.strings = string_indices[meets_min_length]
        self.starts = order - self.strings
        self.preceding = symbols[order - 1]
        self.shared = _build_lcp_array(order, ranks_by_level)
        self._offsets = offsets
        self._min_length = min_length

    def maximal_repeats(self, copy_counts: np.ndarray) -> Iterator[Repeats]:
        """Yield bounded batches of repeats that cannot be extended in either direction without losing an occurrence.

        `copy_counts` gives the number of identical copies that each string represents.
        """
        intervals = np.concatenate(
            [self._left_diverse_intervals(), self._copied_strings(copy_counts)]
        )
        for batch_slice in slice_by_size(intervals[:, 2], _OCCURRENCES_PER_BATCH):
            lengths, interval_starts, sizes = intervals[batch_slice].T
            suffix_indices = concat_ranges(interval_starts, sizes)
            yield Repeats(
                lengths,
                sizes_to_offsets(sizes),
                self.strings[suffix_indices],
                self.starts[suffix_indices],
            )

    def _left_diverse_intervals(self) -> np.ndarray:
        """Return (length, first suffix, size) for each LCP interval with more than one distinct preceding symbol.

        Traverses the tree bottom-up in one scan, using a stack of open intervals. Subtrees whose suffixes all have
        the same preceding symbol, which account for most of a long repeat, are pruned beforehand.
        """
        depths = np.where(self.shared >= self._min_length, self.shared, 0)
        left_run_ids = np.cumsum(run_start_mask(self.preceding))
        subtree_offsets = np.append(np.flatnonzero(depths == 0), len(depths))
        is_left_diverse = (
            left_run_ids[subtree_offsets[1:] - 1] > left_run_ids[subtree_offsets[:-1]]
        )
        suffix_indices = concat_ranges(
            subtree_offsets[:-1][is_left_diverse],
            np.diff(subtree_offsets)[is_left_diverse],
        )

        flat_intervals = []
        stack = [(0, 0)]
        left_run_ids = left_run_ids[suffix_indices].tolist()
        for end, depth in enumerate([*depths[suffix_indices[1:]].tolist(), 0], 1):
            start = end - 1
            while depth < stack[-1][0]:
                length, start = stack.pop()
                if left_run_ids[end - 1] > left_run_ids[start]:
                    flat_intervals += length, start, end - start
            if depth > stack[-1][0]:
                stack.append((depth, start))
        intervals = np.array(flat_intervals, np.int64).reshape(-1, 3)
        intervals[:, 1] = suffix_indices[intervals[:, 1]]
        return intervals

    def _copied_strings(self, copy_counts: np.ndarray) -> np.ndarray:
        """Return leaves that would be intervals without deduplication: duplicated strings not contained in another."""
        full_suffixes = np.flatnonzero(
            (self.starts == self._offsets[self.strings])
            & (copy_counts[self.strings] > 1)
        )
        lengths = np.diff(self._offsets)[self.strings[full_suffixes]]
        lcp = np.append(self.shared, 0)
        is_leaf = lengths > np.maximum(lcp[full_suffixes], lcp[full_suffixes + 1])
        return np.column_stack([lengths, full_suffixes, np.ones_like(full_suffixes)])[
            is_leaf
        ]


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling, re-sorting only ties. Level `k` ranks them by their first 2**k symbols."""
    keys = symbols.astype(np.int64)
    ranks_by_level = []
    # Doubling needs no sort while the symbols can still be packed into one key.
    while 0 < (bits := int(keys.max()).bit_length()) < 32:
        ranks_by_level.append(keys.astype(np.int32))
        keys = keys << bits | np.roll(keys, -(1 << len(ranks_by_level) - 1))
    order, tied_indices, suffixes = (np.arange(len(symbols)) for _ in range(3))
    ranks = np.empty(len(symbols), np.int32)
    while True:
        keys, sort_indices = _sort_with_indices(keys)
        order[tied_indices] = suffixes = suffixes.take(sort_indices)
        is_run_start = run_start_mask(keys)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(tied_indices * is_run_start)
        unresolved = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        if not len(unresolved):
            return order, ranks_by_level
        tied_indices = tied_indices.take(unresolved)
        suffixes = suffixes.take(unresolved)
        keys = new_ranks.take(unresolved) * len(symbols) + ranks[
            1 << len(ranks_by_level) :
        ].take(suffixes)
        ranks_by_level.append(ranks.copy())


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and sort indices. If both fit an int64, sort them packed: several times faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys.take(order), order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _build_lcp_array(order: np.ndarray, ranks_by_level: list[np.ndarray]) -> np.ndarray:
    prev_positions = order[:-1].copy()
    positions = order[1:].copy()
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        step = (ranks.take(prev_positions) == ranks.take(positions)) * (1 << level)
        prev_positions += step
        positions += step
    return np.concatenate([np.zeros_like(order[:1]), positions - order[1:]])
