"""A SentencePiece BPE model stored as lookup arrays for vectorized batch encoding and decoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from edgeflow.llm import arrays
from edgeflow.llm.merge_agenda import MERGED_SYMBOL, MergeQueue, MergeTable
from edgeflow.llm.texts import TextBatch
from edgeflow.llm.vocabularies import resolve_tokenizer_path

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Characters processed per chunk, which bounds memory use on very long texts.
LETTERS_AT_ONCE = 1024**2

# Any normalization or trimming would change this text.
_PROBE = " \N{LATIN SMALL LIGATURE FI}  A \t"


class PieceModel:
    """Load a BPE model with byte fallback and no normalization. Any other model raises a ValueError."""

    def __init__(self, path: str | os.PathLike):
        processor = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(path)))
        ids = list(range(processor.get_piece_size()))
        scores = np.array(processor.get_score(ids))
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (scores != np.round(scores)).any():
            raise ValueError(
                "merge-dropout needs a BPE model, whose scores are merge ranks"
            )
        preserves_text = processor.normalize(_PROBE) == f" {_PROBE}".replace(
            " ", SPACE_MARK
        )
        if not preserves_text or not all(processor.is_byte(self._byte_pieces.tolist())):
            raise ValueError(
                "lossless encoding needs a model with byte fallback, a dummy prefix and no normalization"
            )

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([is_special(ids) for is_special in special_checks], axis=0)
        ).tolist()
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        # Sentinel id just past the vocabulary, for characters that have no piece and need byte fallback.
        self._no_piece = len(ids)
        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._letters = np.full(max(char_to_id) + 2, self._no_piece, np.int32)
        self._letters[list(char_to_id)] = list(char_to_id.values())

        splits = [(text[:i], text[i:]) for text in vocab for i in range(1, len(text))]
        splits = [
            (left, right) for left, right in splits if left in vocab and right in vocab
        ]
        merge_rules = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in splits
        }
        self._merges = MergeTable(
            merge_rules, np.unique(-scores, return_inverse=True)[1]
        )
        mergeable_pairs = np.array(
            list({(ord(left[-1]), ord(right[0])) for left, right in splits})
        )
        self._may_join = arrays.SortedHashMap(
            arrays.pack_pair_keys(*mergeable_pairs.T),
            np.ones(len(mergeable_pairs), bool),
            False,
        )

        id_to_bytes = {piece_id: text.encode() for text, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in [*ids, self._no_piece]],
            pa.large_binary(),
        )

    def encode(
        self, texts: TextBatch, keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and the piece count per text. `keys` seed the dropout for each text."""
        non_empty = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][non_empty], ord(" "))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        text_offsets = arrays.lengths_to_offsets(
            arrays.row_sums(data >> 6 != 2, texts.lengths + non_empty, np.int32)
        )
        boundaries = self._segment_borders(code_points, text_offsets)
        text_seeds = arrays.mix64(keys).view(np.int64)

        id_chunks = [np.zeros(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for segments in arrays.chunk_slices(np.diff(boundaries), LETTERS_AT_ONCE):
            bounds = boundaries[segments.start : segments.stop + 1]
            chars = code_points[bounds[0] : bounds[-1]]
            starts = text_offsets.clip(bounds[0], bounds[-1])
            symbols = self._letters.take(chars, mode="clip")
            seeds = arrays.concat_ranges(
                text_seeds + (starts - text_offsets)[:-1], np.diff(starts)
            ).view(np.uint64)
            MergeQueue(self._merges, symbols, seeds, dropout).work_off(
                bounds - bounds[0]
            )
            piece_ids, pieces_per_char = self._with_byte_fallback(symbols, chars)
            id_chunks.append(piece_ids)
            counts += arrays.row_sums(pieces_per_char, np.diff(starts))
        return np.concatenate(id_chunks), counts

    def decode(self, piece_ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes. Control pieces and out-of-vocabulary ids produce no output."""
        safe_ids = np.where(
            (piece_ids >= 0) & (piece_ids < self._no_piece), piece_ids, self._no_piece
        )
        piece_bytes = TextBatch.of(self._spellings.take(safe_ids))
        decoded = TextBatch(
            piece_bytes.data, piece_bytes.offsets[arrays.lengths_to_offsets(counts)]
        ).to_arrow()
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _segment_borders(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return offsets that split texts into short segments between characters that no merge, and so no piece, spans."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        for start in range(0, len(code_points), LETTERS_AT_ONCE):
            chars = code_points[start : start + LETTERS_AT_ONCE + 1]
            is_boundary[start + 1 : start + len(chars)] = ~self._may_join[
                arrays.pack_pair_keys(chars[:-1], chars[1:])
            ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _with_byte_fallback(
        self, symbols: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to merged `symbols`, returning the piece ids and how many start at each character."""
        pieces_per_char = (symbols != MERGED_SYMBOL).astype(np.int64)
        is_unknown = symbols == self._no_piece
        utf8_bytes = np.frombuffer(
            letters[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        pieces_per_char[is_unknown] = np.diff(
            np.flatnonzero(utf8_bytes >> 6 != 2), append=len(utf8_bytes)
        )
        piece_ids = np.repeat(symbols, pieces_per_char)
        piece_ids[piece_ids == self._no_piece] = self._byte_pieces[utf8_bytes]
        return piece_ids, pieces_per_char
