"""Minimizer-based text segmentation, used to group equal byte windows regardless of their position.

A window's anchor (minimizer) is the smallest hash among its fixed-length substrings, so equal windows
have equal anchors. Adjacent windows usually share an anchor. A segment is the text covered by such a
run of windows, and every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from edgeflow.llm import arrays
from edgeflow.llm.texts import TextBatch

# Limits memory usage on very long texts.
WINDOWS_PER_BATCH = 1024**2


class AnchoredSegments(NamedTuple):
    """Byte ranges of a batch, each with its anchor and a digest of its bytes.

    `echoes` flags segments that contain their anchor more than once. Only those can contain two equal windows.
    """

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    echoes: np.ndarray


def split_into_segments(
    texts: TextBatch, window: int, choices: int
) -> Iterator[AnchoredSegments]:
    """Group windows of `window` bytes into segments. Each window has `choices` candidate anchor substrings."""
    windows_per_text = np.maximum(texts.lengths - window + 1, 0)
    is_full_window = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([windows_per_text, texts.lengths - windows_per_text]).ravel(),
    )
    is_text_start = texts.first_bytes()
    data_view = memoryview(texts.data)
    for chunk_start in range(0, len(texts.data) - window + 1, WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            texts.data[chunk_start : chunk_start + WINDOWS_PER_BATCH + window - 1],
            window - choices + 1,
        )
        anchors = arrays.reduce_sliding_windows(hashes, choices, np.minimum)
        chunk = slice(chunk_start, chunk_start + len(anchors))
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(anchors, is_full_window[chunk])
            | is_text_start[chunk]
        )
        run_lengths = (
            np.diff(run_starts, append=len(anchors)) * is_full_window[chunk][run_starts]
        )

        # Only periodic text keeps an anchor for more than `choices` windows. Splitting it yields identical segments.
        segments_per_run = -(-run_lengths // choices)
        starts = np.repeat(
            run_starts, segments_per_run
        ) + choices * arrays.concat_ranges(0, segments_per_run)
        window_counts = np.minimum(
            choices, np.repeat(run_starts + run_lengths, segments_per_run) - starts
        )
        segment_anchors = anchors[starts]
        substring_counts = window_counts + choices - 1
        is_anchor = hashes.take(
            arrays.concat_ranges(starts, substring_counts)
        ) == np.repeat(segment_anchors, substring_counts)
        has_repeated_anchor = arrays.row_sums(is_anchor, substring_counts) > 1

        starts, ends = (
            chunk_start + starts,
            chunk_start + starts + window_counts + window - 1,
        )
        digests = np.uint64(
            [
                xxh3_64_intdigest(data_view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        yield AnchoredSegments(
            starts,
            ends,
            segment_anchors.view(np.int64),
            digests.view(np.int64),
            has_repeated_anchor,
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    prefix_length = min(length, 8)
    prefixes = arrays.read_8byte_windows(data)[: len(data) - prefix_length + 1] << 8 * (
        8 - prefix_length
    )
    return arrays.reduce_sliding_windows(prefixes, length, arrays.chain, prefix_length)
