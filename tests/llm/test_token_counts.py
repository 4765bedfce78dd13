"""Tests that token counts match the tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeflow.llm import queries
from edgeflow.llm.token_counts import BpeMergeTable, count_tokens
from edgeflow.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import samples

TEXT_FRAGMENTS = [
    *"abst'1! \n\té 　中😀\x00\x1c\x85",
    "'ll",
    "re",
    "  ",
    "aaaa",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return BpeMergeTable.load(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
    )
)
def test_counts_match_library_for_arbitrary_batches(vocabulary, library_count, texts):
    assert vocabulary.count(samples.make_text_batch(texts)).tolist() == [
        library_count(text) for text in texts
    ]


def test_counts_match_library_for_long_character_runs(vocabulary, library_count):
    texts = [
        "a" * 50_001,
        " " * 3001,
        "ab" * 999,
        "=" * 777,
        "".join(random.Random(1).choices("ethanior", k=20_000)),
    ]
    assert vocabulary.count(samples.make_text_batch(texts)).tolist() == [
        library_count(text) for text in texts
    ]


def test_counts_tokens_for_edge_case_documents(spark, library_count):
    rows = samples.make_edge_case_documents()
    counts_df = count_tokens(
        samples.with_clashing_columns(samples.create_documents_df(spark, rows)),
        queries.BYTE_TOKENIZER,
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), library_count(text))
            for doc_id, text, *_ in rows
        ],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_count):
    # The invalid bytes are synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert to_tuples(count_tokens(invalid_df, queries.BYTE_TOKENIZER)) == [
        (1, 5, library_count("a�b"))
    ]


def test_query_flags_texts_exceeding_context_length(spark, library_count):
    sizes = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text, *_ in samples.read_test_rows()
    ]
    assert_same_rows(
        queries.token_counts(spark, samples.get_test_data_dir()),
        [(*row, row[2] > 512) for row in sizes],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeMergeTable.load("word_bpe_49k.json")
