"""SentencePiece encoding with seeded BPE-dropout, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, tasks
from edgeflow.llm.piece_model import PieceModel
from edgeflow.llm.texts import TextBatch


def encode_pieces(
    documents: DataFrame,
    model_path: str | os.PathLike,
    dropout: float = 0.1,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `doc_id`, `piece_ids`, `n_pieces` and `lossless` for each input row, without a shuffle.

    Each candidate merge is skipped with probability `dropout`, based on a hash of `seed`, the
    `key_columns`, the position and the piece. Reruns are therefore deterministic, and a different
    seed, such as the epoch number, gives a new segmentation. `lossless` reports whether decoding the
    ids reproduced the original text.

    Without dropout the ids match those of the `sentencepiece` library, with one exception: a literal
    U+2581, which that library would turn into a space, is encoded as byte pieces.

    A null or empty text has no pieces, and texts are never truncated. Rows with equal keys (including
    null keys) and equal texts get equal ids. Empty input produces empty output, and other columns
    are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}")
    tokenizer = PieceModel(model_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        texts = TextBatch.of(batch["text"])
        piece_ids, counts = tokenizer.encode(texts, batch["key"].to_numpy(), dropout)
        lossless = pc.equal(tokenizer.decode(piece_ids, counts), texts.to_arrow())
        return [
            batch["doc_id"],
            arrays.to_list_array(piece_ids, counts),
            counts,
            lossless,
        ]

    keyed_df = documents.select(
        tasks.id_column(),
        F.xxhash64(F.lit(seed), *key_columns).alias("key"),
        tasks.text_column(),
    )
    return tasks.map_texts(
        keyed_df,
        encode_batch,
        "doc_id BIGINT, piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Decode rows of `doc_id` and `piece_ids` into `doc_id` and `text`.

    A null or empty list decodes to an empty text. Null ids, control pieces and out-of-vocabulary ids
    produce no output, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    tokenizer = PieceModel(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            counts = batch["piece_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in arrays.chunk_slices(counts, tasks.CHUNK_BYTES):
                piece_ids = (
                    batch["piece_ids"][row_slice].flatten().fill_null(-1).to_numpy()
                )
                yield [
                    batch["doc_id"][row_slice],
                    tokenizer.decode(piece_ids, counts[row_slice]),
                ]

    decoded_df = tasks.map_partitions(
        encoded_df.select(tasks.id_column(), "piece_ids"),
        decode_batches,
        "doc_id BIGINT, text BINARY",
    )
    return decoded_df.select("doc_id", tasks.text_column())
