"""Suffix array construction by two-stage induced sorting, and longest common prefix (LCP) arrays.

Only S-type suffixes (smaller than their successor, about half of all suffixes) are sorted directly.
The order of the L-type suffixes (larger than their successor) is then induced in one scan over the
first-symbol buckets (Itoh and Tanaka 1999; Ko and Aluru 2003).

The input text must be a byte array terminated by END. No other symbol may be END or PADDING.
"""

from __future__ import annotations

import itertools

import numpy as np

from edgeflow.llm import arrays

END, PADDING = 0, 255


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    is_s_type = mark_s_type_suffixes(text)
    return _induce_sort(
        text, is_s_type, _sort_s_type_suffixes(text, np.flatnonzero(is_s_type))
    )


def mark_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes: those smaller than their successor, plus the last suffix.

    All positions in a run of equal symbols have the same type.
    """
    run_starts = np.flatnonzero(arrays.mark_run_starts(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with the previous entry in `suffixes`, or zero for the first.

    If both are preceded by the same symbol, the value is that of the previous text position minus one.
    Only the remaining (irreducible) values are computed by comparison, eight symbols at a time
    (Kärkkäinen, Manzini and Puglisi 2009).
    """
    irreducible = np.flatnonzero(arrays.mark_run_starts(text.take(suffixes - 1)))[1:]
    current = suffixes.take(irreducible)
    previous = suffixes.take(irreducible - 1)
    byte_windows = arrays.read_8byte_windows(text)
    match_ends = np.arange(len(text))
    for depth in itertools.count(0, 8):
        if not len(current):
            break
        diff_bits = byte_windows[current + depth] ^ byte_windows[previous + depth]
        match_lengths = np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
        match_ends[current] += match_lengths
        current = current.compress(match_lengths == 8)
        previous = previous.compress(match_lengths == 8)
    return np.maximum.accumulate(match_ends).take(suffixes) - suffixes


class _RankRefiner:
    """A sort order refined one key at a time. Tied items share the rank of the first item in their group."""

    def __init__(self, count: int):
        self.order = np.arange(count)
        self.ranks = np.zeros(count, np.int64)
        self.key_bits = 63 - count.bit_length()
        self._tied_places = np.arange(count if count > 1 else 0)

    def tied(self) -> np.ndarray:
        return self.order.take(self._tied_places)

    def refine(self, keys: np.ndarray, mask: np.ndarray) -> None:
        """Sort the tied items selected by `mask` by their `keys`. The mask must select whole tie groups."""
        positions = self._tied_places.compress(mask)
        items = self.order.take(positions)
        composite_keys = self.ranks.take(items) << self.key_bits | keys
        sort_order = np.argsort(composite_keys)
        self.order[positions] = items = items.take(sort_order)
        is_group_start = arrays.mark_run_starts(composite_keys.take(sort_order))
        self.ranks[items] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        still_tied = np.ones(len(mask), bool)
        still_tied[mask] = ~(is_group_start & np.append(is_group_start[1:], True))
        self._tied_places = self._tied_places.compress(still_tied)


def _sort_s_type_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the S-type suffixes, given their start positions.

    Suffixes are first compared up to the next S-type position. Ties are then broken by prefix doubling,
    using the ranks of the S-type suffixes 1, 2, 4, ... steps ahead, so long repeats need few passes.
    """
    refiner = _RankRefiner(len(starts))
    byte_windows = arrays.read_8byte_windows(text, ">u8")
    lengths = np.diff(starts, append=starts[-1]) + 1
    key_bytes = refiner.key_bits // 8
    for depth in itertools.count(0, key_bytes):
        is_active = lengths.take(refiner.tied()) >= depth
        if not is_active.any():
            break
        items = refiner.tied().compress(is_active)
        symbols = (
            byte_windows[starts.take(items) + depth] >> 8 * (8 - key_bytes)
        ).astype(np.int64)
        # If one substring is a prefix of another, the shorter is S-type where it ends, so padding must sort last.
        padding = (1 << 8 * np.maximum(depth + key_bytes - lengths.take(items), 0)) - 1
        refiner.refine(symbols | padding, is_active)

    step = 1
    while len(items := refiner.tied()):
        refiner.refine(refiner.ranks.take(items + step), np.ones(len(items), bool))
        step *= 2
    return starts.take(refiner.order)


def _induce_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the buckets in ascending order, appending each suffix's L-type predecessor to the predecessor's bucket."""
    bucket_sizes = np.bincount(text, minlength=256)
    s_type_counts = np.bincount(text.take(sorted_s_suffixes), minlength=256)
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)
    suffixes = np.empty(len(text), np.int64)
    bucket_heads = bucket_offsets[:-1].copy()
    suffixes[
        arrays.concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)
    ] = sorted_s_suffixes

    def induce_from_range(start: int, end: int) -> None:
        induced = suffixes[start:end] - 1
        induced = induced.compress(~is_s_type.take(induced))
        symbols = text.take(induced)
        counts = np.bincount(symbols, minlength=256)
        suffixes[arrays.concat_ranges(bucket_heads, counts)] = induced.take(
            np.argsort(symbols, kind="stable")
        )
        bucket_heads[:] += counts

    for symbol in np.flatnonzero(bucket_sizes):
        scan_start = bucket_offsets[symbol]
        # A run of equal symbols appends to the bucket being scanned, so repeat until it stops growing.
        while scan_start < (scan_end := bucket_heads[symbol]):
            induce_from_range(scan_start, scan_end)
            scan_start = scan_end
        induce_from_range(scan_start, bucket_offsets[symbol + 1])
    return suffixes
