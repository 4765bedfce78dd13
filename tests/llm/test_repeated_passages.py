"""Test suffix arrays and repeated-passage detection against brute-force sorting and counting."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeflow.llm import queries, repeated_passages, stretches
from edgeflow.llm.repeated_passages import find_repeats, remove_repeats
from edgeflow.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import definitions, samples

RUNS = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([1, 1, 1, 2, 9, 20])), max_size=40
)


def assert_finds_all_repeats(repeats_df, rows: list[tuple], window: int) -> None:
    texts = [(text or "").encode() for _, text, *_ in rows]
    expected = [
        (
            row[0],
            len(text),
            [{"start": start, "end": end} for start, end in spans],
            definitions.remove_spans(text, spans),
        )
        for row, text, spans in zip(
            rows, texts, definitions.find_repeated_spans(texts, window)
        )
    ]
    assert_same_rows(repeats_df, expected)


@settings(deadline=None, max_examples=300)
@given(RUNS, st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_brute_force(runs, num_copies):
    text = (
        bytes(symbol for symbol, length in runs for _ in range(length)) * num_copies
        + b"\0"
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    symbols = np.frombuffer(text, np.uint8)
    assert build_suffix_array(symbols).tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(symbols, np.array(expected)).tolist() == [0, *lcp_lengths]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60)), st.integers(1, 20), st.integers(1, 20))
def test_each_window_is_in_exactly_one_segment_and_equal_windows_share_an_anchor(
    texts, window, num_anchor_candidates
):
    batch = samples.make_text_batch(texts)
    anchor_by_window = {}
    window_starts = []
    for segments in stretches.split_into_segments(
        batch, window, min(num_anchor_candidates, window)
    ):
        for segment_start, segment_end, anchor in zip(
            segments.starts, segments.ends, segments.anchors
        ):
            for start in range(segment_start, segment_end - window + 1):
                assert (
                    anchor_by_window.setdefault(
                        batch.data[start : start + window].tobytes(), anchor
                    )
                    == anchor
                )
                window_starts.append(start)
    assert window_starts == [
        offset
        for text_start, text_end in zip(batch.offsets, batch.offsets[1:])
        for offset in range(text_start, text_end - window + 1)
    ]


def test_handles_edge_case_rows_and_repeats_of_exact_window_size(crowded):
    rng = random.Random(7)
    exact_passage, short_passage = (
        samples.generate_text(rng, 80)[:size] for size in (200, 199)
    )
    texts = [
        f"<{exact_passage}>",
        f"[{exact_passage}]",
        f"<{short_passage}>",
        f"[{short_passage}]",
        "z" * 200,
        "y" * 201,
        "start" + "abc" * 68,
    ]
    split_passage = samples.generate_text(rng, 80)[:300]
    texts += [split_passage[:150], split_passage[150:], split_passage]
    rows = samples.make_edge_case_documents() + [
        samples.make_document(600 + i, text) for i, text in enumerate(texts)
    ]
    repeats_df = find_repeats(
        samples.with_clashing_columns(samples.create_documents_df(crowded, rows)), 200
    )
    assert_finds_all_repeats(repeats_df, rows, 200)


@pytest.mark.parametrize("window", [1, 14])
def test_finds_dense_overlapping_repeats(spark, window):
    rng = random.Random(window)
    rows = samples.make_numbered_documents(
        ["c", *("".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60))]
    )
    assert_finds_all_repeats(
        find_repeats(samples.create_documents_df(spark, rows), window), rows, window
    )


def test_splitting_skewed_anchor_loses_no_repeats(spark):
    rng = random.Random(8)
    footer = samples.generate_text(rng, 30)
    line = samples.generate_text(rng, 30)[:110]

    def generate_filler() -> str:
        return samples.generate_text(rng, 20)

    rows = samples.make_numbered_documents(
        f"{generate_filler()}{footer}{generate_filler()}{line}{generate_filler()}"
        for _ in range(300)
    )
    assert_finds_all_repeats(
        find_repeats(samples.create_documents_df(spark, rows), 116, max_variants=4),
        rows,
        116,
    )


def test_sorts_only_two_copies_of_large_duplicate_group(spark, monkeypatch):
    text = samples.generate_text(random.Random(9), 200)
    sorted_bytes = []
    original_compare = repeated_passages._sort_and_compare

    def counting_compare(excerpts, window):
        sorted_bytes.append(excerpts.variable_bytes)
        return original_compare(excerpts, window)

    monkeypatch.setattr(repeated_passages, "_sort_and_compare", counting_compare)
    for num_copies in (2, 500):
        rows = samples.make_numbered_documents([text] * num_copies)
        assert_finds_all_repeats(
            find_repeats(samples.create_documents_df(spark, rows), 100), rows, 100
        )
    assert sorted_bytes[0] == sorted_bytes[1] >= 2 * len(text)


def test_remove_repeats_preserves_multibyte_characters_nulls_and_columns(spark):
    shared_passage = "0123456789abcdef"
    rows = samples.make_numbered_documents(
        [
            f"xé{shared_passage}é!",
            f"yũ{shared_passage}è?",
            None,
            "untouched",
            shared_passage,
        ]
    )
    docs_df = samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    cleaned_df = remove_repeats(docs_df, 16)
    assert cleaned_df.columns == docs_df.columns
    expected = [(0, "xéé!"), (1, "yũè?"), (2, None), (3, "untouched"), (4, "")]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "ranges", "id"),
        [(*row, "mine", "mine") for row in expected],
    )


def test_query_returns_removal_stats_and_hash_of_cleaned_text(spark):
    rows, expected = samples.read_test_rows(), []
    texts = [text.encode() for _, text, *_ in rows]
    for row, text, spans in zip(
        rows, texts, definitions.find_repeated_spans(texts, 400)
    ):
        cleaned_text = definitions.remove_spans(text, spans)
        expected.append(
            (
                row[0],
                len(text),
                len(text) - len(cleaned_text),
                len(spans),
                hashlib.sha256(cleaned_text).hexdigest(),
            )
        )
    assert any(
        0 < removed_bytes < total_bytes
        for _, total_bytes, removed_bytes, *_ in expected
    )
    assert sorted(
        to_tuples(queries.repeated_passages(spark, samples.get_test_data_dir()))
    ) == sorted(expected)
