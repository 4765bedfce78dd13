"""Count byte-level BPE tokens using vectorized merges.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. In each iteration, every
sequence merges all occurrences of its lowest-ranked pair, so the whole batch is processed at once.
A sequence is finished when it has no mergeable pair left, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgeflow.llm import arrays, tasks
from edgeflow.llm.pre_tokens import mark_pre_token_boundaries
from edgeflow.llm.texts import TextBatch
from edgeflow.llm.vocabularies import resolve_tokenizer_path

NO_MERGE = np.iinfo(np.int32).max

# Larger than the default chunk size, because each distinct pre-token is merged only once per chunk.
CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class BpeMergeTable:
    """The merge rules of a byte-level BPE tokenizer, stored as lookup arrays."""

    byte_symbols: np.ndarray
    ranks: arrays.SortedHashMap
    products: np.ndarray
    inside_a_token: np.ndarray
    special_tokens: re.Pattern[bytes] | None

    @classmethod
    def load(cls, path: str | os.PathLike) -> BpeMergeTable:
        """Load a `tokenizers` JSON file. Raise ValueError if the tokenizer is not a supported byte-level BPE."""
        config = json.loads(resolve_tokenizer_path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).T

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        mergeable_byte_pairs = np.zeros(1 << 16, bool)
        mergeable_byte_pairs[
            [char_to_byte[a[-1]] << 8 | char_to_byte[b[0]] for a, b in pairs]
        ] = True
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            arrays.SortedHashMap(
                arrays.pack_pair_keys(left, right),
                np.arange(len(pairs), dtype=np.int32),
                NO_MERGE,
            ),
            merged_ids.copy(),
            mergeable_byte_pairs,
            (
                re.compile(b"|".join(map(re.escape, special_tokens)))
                if special_tokens
                else None
            ),
        )

    def count(self, texts: TextBatch) -> np.ndarray:
        """Return the number of tokens in each text. Each special token counts as one token."""
        if not self.special_tokens or not self.special_tokens.search(texts.data):
            return self._count_ordinary(texts)
        segments = [
            self.special_tokens.split(text) for text in texts.to_arrow().to_pylist()
        ]
        segments_per_text = np.array([len(text_segments) for text_segments in segments])
        token_counts = self._count_ordinary(
            TextBatch.of(pa.array(segments, pa.list_(pa.large_binary())).flatten())
        )
        return arrays.row_sums(token_counts, segments_per_text) + segments_per_text - 1

    def _count_ordinary(self, texts: TextBatch) -> np.ndarray:
        is_boundary = mark_pre_token_boundaries(texts)
        # Bytes that are never adjacent in a token cannot merge, so splitting there shortens sequences without changing counts.
        is_boundary[1:-1] |= ~self.inside_a_token.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        sequences = TextBatch(texts.data, np.flatnonzero(is_boundary))
        encoded = sequences.to_arrow().dictionary_encode()
        token_counts = self._surviving_symbols(TextBatch.of(encoded.dictionary))
        sequences_per_text = texts.count_per_text(sequences.offsets[:-1])
        return arrays.row_sums(
            token_counts.take(encoded.indices.to_numpy()), sequences_per_text
        )

    def _surviving_symbols(self, sequences: TextBatch) -> np.ndarray:
        """Apply merges to all sequences in lockstep until none remain, and return each sequence's token count."""
        token_counts = np.zeros(len(sequences), np.int64)
        active = np.arange(len(sequences))
        lengths = sequences.lengths
        symbols = self.byte_symbols.take(sequences.data)
        # `ranks[i]` is the rank of the pair starting at symbol i; `stale` holds the indices that need a new lookup.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.arange(len(symbols))
        while len(active):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[stale] = self.ranks[
                arrays.pack_pair_keys(
                    symbols.take(stale), symbols.take(stale + 1, mode="clip")
                )
            ]
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            token_counts[active] = lengths

            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_indices] = self.products.take(ranks.take(merge_indices))
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            keep_mask[merge_indices + 1] = False

            has_merge = min_ranks != NO_MERGE
            keep_indices = np.flatnonzero(keep_mask)
            active = active[has_merge]
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                has_merge
            ]
            symbols = symbols.take(keep_indices)
            ranks = ranks.take(keep_indices)
            stale = np.flatnonzero(ranks < 0)
        return token_counts


def count_tokens(documents: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row, without a shuffle.

    `tokenizer` is the path to a byte-level BPE tokenizer's JSON file. Counts match those of the
    `tokenizers` library with no special tokens added. Null or empty text has zero bytes and zero
    tokens, and long text is never truncated. Null ids and duplicate rows are preserved, empty
    input produces empty output, and other columns are ignored.
    """
    merge_table = BpeMergeTable.load(tokenizer)

    def count_batch(batch: pa.RecordBatch) -> list:
        texts = TextBatch.of(batch["text"])
        return [batch["doc_id"], texts.lengths, merge_table.count(texts)]

    texts_df = documents.select(tasks.id_column(), tasks.text_column())
    return tasks.map_texts(
        texts_df,
        count_batch,
        "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT",
        CHUNK_BYTES,
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting from the left."""
    is_run_start = arrays.mark_run_starts(positions - np.arange(len(positions)))
    if is_run_start.all():
        return positions
    return positions[
        (positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))) % 2
        == 0
    ]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no normalizer is supported"
        )
