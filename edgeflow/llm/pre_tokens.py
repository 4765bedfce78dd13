"""Byte-level BPE pre-tokenization, vectorized over a batch of texts.

A pre-token is an English contraction; a run of letters, digits or other symbols with at most one
leading space; or a run of whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from edgeflow.llm import arrays
from edgeflow.llm.texts import TextBatch

LETTER, DIGIT, SIGN, SPACE = range(4)

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS: Sequence[bytes] = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_class(code_point: int) -> int:
    """Classify a character by probing the tokenizer library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return SPACE


def mark_pre_token_boundaries(texts: TextBatch) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token, plus the position after the last byte."""
    data = texts.data
    byte_classes = _classify_bytes(texts.data)
    is_text_start = texts.first_bytes()
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, it becomes part of the word.
    is_space = byte_classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces + 1] = data.take(last_spaces) != ord(" ")
    while (is_continuation := data.take(last_spaces) >> 6 == 2).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_classes = np.array(
        [character_class(byte % 128) for byte in range(256)], np.uint8
    ).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = arrays.factorize(code_points)
    char_classes = np.array(
        [character_class(code_point) for code_point in unique_code_points.tolist()],
        np.uint8,
    )
    byte_classes[non_ascii] = np.repeat(
        char_classes[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes
