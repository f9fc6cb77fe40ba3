"""External-memory suffix sorting for a string collection, column by column with sequential I/O.

Implements the Bauer, Cox and Rosone (2013) construction with their longest common prefix (LCP)
extension. Strings are processed from the last column to the first. Each step takes one symbol from
every string and makes one pass: it reads the sorted suffixes from one ``SpillBuffer``, merges in
the new ones, and writes the result to the next. The same pass computes the ranks of the next
column's suffixes. Suffixes are never compared, so repetitive text adds no cost, and a pass keeps
only one block of suffixes and a few integers per string in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airtime.llm.tape import SpillBuffer
from airtime.llm.tasks import TextBatch, lengths_to_offsets

BLOCK_SUFFIXES = 1 << 19

# Start-of-string marker in the BWT. This byte never occurs in UTF-8.
_START_SENTINEL = 0xFF
_SYMBOLS = np.arange(256, dtype=np.uint8)
_UNBOUNDED = np.iinfo(np.int32).max


class SuffixBlock(NamedTuple):
    """A block of consecutive suffixes in sorted order.

    Stores each suffix's preceding byte (the Burrows-Wheeler transform), its LCP length with the
    previous suffix, and its start offset in the string data.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    starts: np.ndarray


class _PendingSuffixes(NamedTuple):
    """One column's suffixes in ascending rank order, with their predecessor and successor LCPs."""

    strings: np.ndarray
    ranks: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # reduceat also reduces from each stop to the next start; descending starts avoid that cost.
    desc_order = np.argsort(starts)[::-1]
    last_indices = stops[desc_order] - 1
    bounds = np.column_stack((starts[desc_order], last_indices)).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[desc_order] = np.minimum(
        np.minimum.reduceat(values, bounds)[::2], values[last_indices]
    )
    return minima


class _SuffixExtender:
    """Scans the blocks of a pass to rank each new suffix once its BWT symbol is prepended.

    Suffixes starting with the same symbol sort in the order of that symbol's BWT occurrences. The
    LCP of two adjacent ones is one more than the minimum LCP between those occurrences.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        self._earlier, self._above, self._below = np.zeros((3, len(symbols)), np.int64)
        # Per-symbol state: occurrence count, minimum LCP since the last occurrence, and the index
        # of the pending suffix at that occurrence. The last two are -1 when there is none.
        self._seen = np.zeros(len(_SYMBOLS), np.int64)
        self._shortest, self._waiting = np.full((2, len(_SYMBOLS)), -1)

    def watch(
        self, block: SuffixBlock, positions: np.ndarray, suffix_ids: np.ndarray
    ) -> None:
        """Process the next block, which has the new suffixes ``suffix_ids`` at ``positions``."""
        symbol_order = np.argsort(self._symbols[suffix_ids], kind="stable")
        positions = positions[symbol_order]
        suffix_ids = suffix_ids[symbol_order]
        symbols = self._symbols[suffix_ids]
        is_new = np.zeros(len(block.bwt), bool)
        is_new[positions] = True
        # A stable sort of bytes is a counting sort, and lists each symbol's positions in order.
        occurrences = np.argsort(block.bwt, kind="stable")
        new_indices = np.flatnonzero(is_new.take(occurrences))
        bounds = np.append(
            np.searchsorted(block.bwt, _SYMBOLS, sorter=occurrences), len(is_new)
        )
        present = np.flatnonzero(np.diff(bounds))
        first_pos = occurrences[bounds[present]]
        last_pos = occurrences[bounds[present + 1] - 1]
        cross_block_lcp = self._bridge(block.lcp, present, first_pos, last_pos)

        has_prev = new_indices > bounds[:-1][symbols]
        has_next = new_indices + 1 < bounds[1:][symbols]
        left_pos = np.concatenate(
            (occurrences[new_indices[has_prev] - 1], positions[has_next])
        )
        right_pos = np.concatenate(
            (positions[has_prev], occurrences[new_indices[has_next] + 1])
        )
        pair_lcp = _range_minima(block.lcp, left_pos + 1, right_pos + 1) + 1
        self._above[suffix_ids] = cross_block_lcp[symbols]
        self._above[suffix_ids[has_prev]], self._below[suffix_ids[has_next]] = np.split(
            pair_lcp, [np.count_nonzero(has_prev)]
        )
        self._waiting[symbols[~has_next]] = suffix_ids[~has_next]
        self._earlier[suffix_ids] = (self._seen - bounds[:-1])[symbols] + new_indices
        self._seen += np.diff(bounds)

    def _bridge(
        self,
        lcp: np.ndarray,
        present: np.ndarray,
        first_pos: np.ndarray,
        last_pos: np.ndarray,
    ) -> np.ndarray:
        """Return each symbol's LCP between its first occurrence in this block and the prior one."""
        bounds = np.sort(np.concatenate(([0], first_pos + 1, last_pos + 1, [len(lcp)])))
        bounds = bounds[np.append(True, bounds[1:] > bounds[:-1])]
        segment_min = np.append(np.minimum.reduceat(lcp, bounds[:-1]), _UNBOUNDED)
        prefix_min = np.minimum.accumulate(segment_min)[
            np.searchsorted(bounds, first_pos + 1) - 1
        ]
        suffix_min = np.minimum.accumulate(segment_min[::-1])[::-1]

        cross_block_lcp = np.zeros(len(_SYMBOLS), np.int64)
        cross_block_lcp[present] = np.minimum(self._shortest[present], prefix_min) + 1
        pending_symbols = present[self._waiting[present] >= 0]
        self._below[self._waiting[pending_symbols]] = cross_block_lcp[pending_symbols]
        self._waiting[pending_symbols] = -1
        self._shortest = np.minimum(self._shortest, suffix_min[0])
        self._shortest[present] = suffix_min[np.searchsorted(bounds, last_pos + 1)]
        return cross_block_lcp

    def extended(self, string_ids: np.ndarray, num_empty: int) -> _PendingSuffixes:
        """Return the extended suffixes, ranked after the empty ones. Call after the last block."""
        ranks = (
            num_empty + lengths_to_offsets(self._seen)[self._symbols] + self._earlier
        )
        order = np.argsort(self._symbols, kind="stable")
        return _PendingSuffixes(
            string_ids[order], ranks[order], self._above[order], self._below[order]
        )


def _merged(
    old: SuffixBlock, new: SuffixBlock, next_lcp: np.ndarray, positions: np.ndarray
) -> SuffixBlock:
    is_old = np.ones(len(old.bwt) + len(positions), bool)
    is_old[positions] = False
    block = SuffixBlock(*(np.empty(len(is_old), values.dtype) for values in old))
    for values, old_values, new_values in zip(block, old, new):
        values[is_old], values[positions] = old_values, new_values
    block.lcp[positions + 1] = next_lcp
    return block


def _insert_suffixes(
    source: SpillBuffer,
    target: SpillBuffer,
    new: SuffixBlock,
    pending: _PendingSuffixes,
) -> _SuffixExtender:
    """Copy suffixes from ``source`` to ``target``, inserting the new ones at their ranks."""
    extender, num_read = _SuffixExtender(new.bwt), 0
    insertion_points = pending.ranks - np.arange(len(pending.ranks))
    for old in map(SuffixBlock._make, source.drain()):
        start, stop = np.searchsorted(
            insertion_points, [num_read, num_read + len(old.bwt)]
        )
        block_slice = slice(start, stop)
        positions = pending.ranks[block_slice] - num_read - start
        block = _merged(
            old,
            SuffixBlock(*(v[block_slice] for v in new)),
            pending.below[block_slice],
            positions,
        )
        extender.watch(block, positions, np.arange(start, stop))
        target.append(block)
        num_read += len(old.bwt)
    return extender


def iter_sorted_suffixes(
    strings: TextBatch, spill_dir: str, block_size: int = BLOCK_SUFFIXES
) -> Iterator[SuffixBlock]:
    """Iterate over the sorted suffixes of UTF-8 fragments in blocks, breaking ties by string order.

    Empty suffixes come first, and a sentinel entry with an ``lcp`` of zero comes last. Both have
    their start offset at the end of the data. Runtime is O(total length * maximum string length).
    Data beyond ``block_size`` suffixes is spilled to files in ``spill_dir`` until it is read.
    """
    lengths = np.diff(strings.offsets)
    end_offset = len(strings.data)
    max_length = int(lengths.max(initial=0))
    data = np.append(strings.data, np.uint8(_START_SENTINEL))
    buffer = SpillBuffer(spill_dir, block_size)
    lcp = np.zeros(1, np.min_scalar_type(max_length))
    starts = np.full(1, end_offset, np.uint32)
    buffer.append(SuffixBlock(data[end_offset:], lcp, starts))
    active_ids = np.zeros(0, np.int64)
    extender = _SuffixExtender(data[:0])
    for column in range(max_length, -1, -1):
        # A string becomes active at the column where it ends, starting with its empty suffix.
        started_ids = np.flatnonzero(lengths >= column)
        ranks = np.flatnonzero(lengths[started_ids] == column)
        empty_suffixes = _PendingSuffixes(
            started_ids[ranks], ranks, np.zeros_like(ranks), np.zeros_like(ranks)
        )
        extended_suffixes = extender.extended(active_ids, len(started_ids))
        pending = _PendingSuffixes(
            *map(np.concatenate, zip(empty_suffixes, extended_suffixes))
        )

        active_ids = pending.strings
        starts = strings.offsets[active_ids] + column
        symbols = (
            data[starts - 1]
            if column
            else np.full(len(active_ids), _START_SENTINEL, np.uint8)
        )
        starts[: len(ranks)] = end_offset
        source = buffer
        buffer = SpillBuffer(spill_dir, block_size)
        extender = _insert_suffixes(
            source, buffer, SuffixBlock(symbols, pending.above, starts), pending
        )
    return map(SuffixBlock._make, buffer.drain())


def find_longest_repeats(
    strings: TextBatch, spill_dir: str, block_size: int = BLOCK_SUFFIXES
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte offset."""
    repeat_lengths = np.zeros(len(strings.data) + 1, np.int32)
    prev_start = -1
    for _, lcp, starts in iter_sorted_suffixes(strings, spill_dir, block_size):
        repeat_lengths[prev_start] = max(repeat_lengths[prev_start], lcp[0])
        repeat_lengths[starts] = np.maximum(lcp, np.append(lcp[1:], 0))
        prev_start = starts[-1]
    return repeat_lengths[:-1]
