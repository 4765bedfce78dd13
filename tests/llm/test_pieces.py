"""Test that encoding round-trips and matches SentencePiece (without dropout) or a naive BPE encoder (with dropout)."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from edgeflow.llm import arrays, piece_model, queries
from edgeflow.llm.piece_model import PieceModel
from edgeflow.llm.pieces import decode_pieces, encode_pieces
from edgeflow.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import samples

TEXTS = st.lists(
    st.one_of(
        st.text(),
        st.lists(st.sampled_from([*"the \né😀", "ing", " " * 9, "a" * 30])).map(
            "".join
        ),
    )
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


def encode(model, texts, dropout, first_key=0) -> list[list[int]]:
    piece_ids, counts = model.encode(
        samples.make_text_batch(texts), first_key + np.arange(len(texts)), dropout
    )
    return arrays.to_list_array(piece_ids, counts).to_pylist()


def encode_one_merge_at_a_time(
    processor, text: str, key: int, dropout: float
) -> list[int]:
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        merge_candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = processor.piece_to_id(left + right)
            if (
                piece_id
                and arrays.mix64_scalar(
                    arrays.mix64_scalar(key) + position + (piece_id << 32)
                )
                >= dropout * 2**64
            ):
                merge_candidates.append(
                    (-processor.get_score(piece_id), index, left + right)
                )
        if not merge_candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, merged = min(merge_candidates)
        symbols[index : index + 2] = [(symbols[index][0], merged)]


@settings(deadline=None)
@given(TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(model, texts, 0) == [library.encode(text) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 0.1, 0.6, 1]))
def test_encoding_round_trips_at_any_dropout(model, library, texts, dropout):
    texts = [*texts, "▁ ▁a"]
    piece_ids, counts = model.encode(
        samples.make_text_batch(texts), np.arange(len(texts)), dropout
    )
    assert model.decode(piece_ids, counts).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [library.decode(ids) for ids in encode(model, texts, dropout)] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_short_and_long_segments_match_naive_bpe(model, library, dropout):
    rng = random.Random(2)
    texts = [
        samples.generate_text(rng, 25),
        samples.generate_text(rng, 25).replace(" ", ""),
        "a" * 150,
        " " * 70 + "x",
    ]
    expected = [
        encode_one_merge_at_a_time(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]
    assert encode(model, texts, dropout) == expected
    assert encode(model, texts[1:], dropout, first_key=1) == expected[1:]


@pytest.mark.parametrize("letters", [1, 7, 100])
def test_encoding_is_independent_of_chunk_size(model, monkeypatch, letters):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        samples.generate_text(random.Random(4), 80, "fr"),
        "",
        "a" * 150 + "😀\n" * 9,
    ]
    expected = encode(model, texts, 0.3)
    monkeypatch.setattr(piece_model, "LETTERS_AT_ONCE", letters)
    assert encode(model, texts, 0.3) == expected


def test_piece_count_increases_with_dropout_up_to_character_level(model):
    text = "the international community is interested in understanding everything " * 20
    lengths = [len(encode(model, [text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert lengths == sorted(set(lengths))
    assert lengths[-1] == len(text) + 1


def test_segmentation_is_determined_by_seed_and_key(spark):
    text = samples.generate_text(random.Random(3), 200)
    duplicates_df = samples.create_documents_df(
        spark,
        [
            samples.make_document(1, text),
            samples.make_document(1, text),
            samples.make_document(2, text),
        ],
    )
    baseline, coalesced, reseeded = (
        [
            ids
            for _, ids, *_ in sorted(
                to_tuples(encode_pieces(df, queries.PIECE_MODEL, seed=seed))
            )
        ]
        for df, seed in (
            (duplicates_df, 0),
            (duplicates_df.coalesce(1), 0),
            (duplicates_df, 1),
        )
    )
    assert baseline == coalesced
    assert baseline[0] == baseline[1] != baseline[2]
    assert baseline[0] != reseeded[0]


def test_edge_case_rows_round_trip(spark):
    rows = samples.make_edge_case_documents()
    encoded_df = encode_pieces(
        samples.with_clashing_columns(samples.create_documents_df(spark, rows)),
        queries.PIECE_MODEL,
    )
    assert_same_rows(
        decode_pieces(encoded_df, queries.PIECE_MODEL),
        [(doc_id, text or "") for doc_id, text, *_ in rows],
    )


def test_decoding_skips_invalid_piece_ids(spark, library):
    hello_ids = library.encode("hello")
    # The IDs in the last two rows are deliberately corrupted.
    rows = [
        (1, None),
        (2, []),
        (3, [1, None, *hello_ids, -5, 10**6, 2]),
        (4, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        frame(spark, rows, "doc_id BIGINT, piece_ids ARRAY<INT>"), queries.PIECE_MODEL
    )
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, "hello"), (4, "\ufffd")])


def test_query_encodes_all_documents_losslessly(spark, library):
    encoded = to_tuples(queries.piece_encoding(spark, samples.get_test_data_dir()))
    assert all(lossless and count == len(ids) for _, ids, count, lossless in encoded)
    decoded = [(doc_id, library.decode(ids)) for doc_id, ids, *_ in encoded]
    assert_same_rows(decoded, [row[:2] for row in samples.read_test_rows()])
