"""Per-document text quality metrics: counts of symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np

from edgeflow.llm import arrays
from edgeflow.llm.texts import NON_WHITESPACE, TextBatch, WordSpans, byte_class

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PHRASE_WORDS = 5

_SYMBOLS = byte_class(b"#*$%&|<>")
_NOT_LINE_FEED = ~byte_class(b"\n")
_IS_WORD_CHAR_START = NON_WHITESPACE & (np.arange(256) >> 6 != 2)


def measure(texts: TextBatch) -> list[np.ndarray]:
    """Compute the METRIC_COLUMNS for each text. Words are delimited by ASCII whitespace."""
    words = texts.words()
    return [
        words.counts,
        arrays.row_sums(_IS_WORD_CHAR_START.take(texts.data), texts.lengths),
        texts.count_per_text(np.flatnonzero(_SYMBOLS.take(texts.data))),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    lines = words.texts.words(_NOT_LINE_FEED)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_indices = arrays.lengths_to_row_indices(lines.counts)[has_words]
    _, first_occurrences = np.unique(
        lines.hashes[has_words] + arrays.mix64(row_indices), return_index=True
    )
    return np.bincount(
        np.delete(row_indices, first_occurrences), minlength=len(words.texts)
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text covered by a phrase (word n-gram) that occurs more than once in that text."""
    hashes, first_word_indices, counts = words.windows(PHRASE_WORDS)
    _, phrase_ids = arrays.factorize(
        hashes + np.repeat(arrays.mix64(np.arange(len(counts))), counts)
    )
    repeat_starts = first_word_indices[np.bincount(phrase_ids).take(phrase_ids) > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(PHRASE_WORDS):
        is_repeated[repeat_starts + offset] = True
    return arrays.row_sums(is_repeated, words.counts)
