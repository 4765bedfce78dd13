"""Text batches stored as flat UTF-8 byte buffers, with vectorized word tokenization."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from edgeflow.llm import arrays


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_class(b" \t\n\v\f\r")
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow large binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBatch:
        """Return a new batch with ASCII letters lowercased."""
        return TextBatch(_ASCII_LOWER.take(self.data), self.offsets)

    def first_bytes(self) -> np.ndarray:
        """Return a mask marking the start of each text and the position after the last byte."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[self.offsets] = True
        return mask

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the byte `positions` fall in each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def words(self, word_bytes: np.ndarray = NON_WHITESPACE) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes allowed by the `word_bytes` lookup table."""
        is_word_byte = word_bytes.take(self.data)
        is_boundary = self.first_bytes()
        is_boundary[1:-1] |= is_word_byte[1:] != is_word_byte[:-1]
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(is_word_byte.take(boundaries[:-1]))
        return WordSpans(
            self, boundaries.take(start_indices), boundaries.take(start_indices + 1)
        )


@dataclass(frozen=True)
class WordSpans:
    """The byte ranges of the words in a batch, ordered by position."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.texts.count_per_text(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return arrays.hash_ranges(self.texts.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, first-word indices and per-text counts of the `width`-word n-grams within each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        first_word_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.counts)[:-1], counts
        )
        return (
            arrays.reduce_sliding_windows(self.hashes, width, arrays.chain).take(
                first_word_indices
            ),
            first_word_indices,
            counts,
        )
