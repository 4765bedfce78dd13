"""Test detection of license names anywhere in a text and fuzzy matching of edited license notices."""

import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeflow.llm import queries
from edgeflow.llm.license_texts import LICENSE_NOTICES
from edgeflow.llm.licenses import LicenseScanner, scan_licenses
from edgeflow.llm.suffix_automaton import SuffixAutomaton
from edgeflow.sources.tables import table_path
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import samples

SEQUENCE = st.text("abc", min_size=1, max_size=12)
LICENSE_MENTIONS = [
    "MIT License",
    "the mit, the license",
    "mit mit-LICENSE; mit_license",
    "summit license",
    "mité license",
    "mit",
    "license general public",
    "GNU Lesser General Public License",
    "apache\nlicense apache licenses",
]


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCE, max_size=4), st.text("abcd", max_size=30))
def test_automaton_matching_statistics_and_occurrences_match_brute_force(
    sequences, text
):
    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), start=1):
        match_lengths = {
            (sequence_id, stop): max(
                size
                for size in range(end + 1)
                if sequence[:stop].endswith(text[end - size : end])
            )
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        }
        assert length == max(match_lengths.values(), default=0)
        assert set(automaton.occurrences(state, length, 2)) == {
            (n, *location) for location, n in match_lengths.items() if n >= 2
        }
        full_matches = [
            sequence_id
            for sequence_id, sequence in enumerate(sequences)
            if text[:end].endswith(sequence)
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_matches


@pytest.mark.parametrize("label", LICENSE_NOTICES)
def test_notice_in_code_comment_matches_only_its_own_license(scanner, label):
    commented_notice = LICENSE_NOTICES[label].upper().replace("\n", "\n // ")
    [num_words], _, [[notice]] = scanner.scan(
        samples.make_text_batch([f"three words first {commented_notice} two after"])
    )
    assert notice[:4] == (label, 3, num_words - 2, 1.0)
    assert notice.template_spans == [(0, num_words - 5)]


def test_chains_matches_across_substitutions_insertions_and_deletions(scanner):
    text = (
        LICENSE_NOTICES["mit"]
        .replace("any person", "anyone")
        .replace("publish,", "publish, print, post and mail,")
    )
    _, _, [[notice]] = scanner.scan(
        samples.make_text_batch([text.replace("following conditions", "")])
    )
    assert (notice.label, len(notice.template_spans)) == ("mit", 4)
    assert 0.9 < notice.coverage < 1


def test_out_of_order_or_distant_fragments_do_not_match_notice(scanner):
    words = LICENSE_NOTICES["bsd"].split()
    filler = samples.generate_text(random.Random(1), 40)
    fragment_size = len(words) // 3 + 1
    fragments = [
        " ".join(words[start : start + fragment_size])
        for start in range(0, len(words), fragment_size)
    ]
    texts = [
        " ".join(fragments[::-1]),
        f" {filler} ".join(fragments),
        " x ".join(fragments),
    ]
    assert [
        len(notices) for notices in scanner.scan(samples.make_text_batch(texts))[2]
    ] == [0, 0, 1]


def test_matches_do_not_cross_document_boundaries(scanner):
    assert scanner.scan(
        samples.make_text_batch(["the mit", "license of the general", "public license"])
    )[1] == [[], [], []]


def test_scanner_supports_license_names_of_any_length():
    custom_scanner = LicenseScanner({"wtfpl": "wtfpl", "do what you want": "wtfpl"}, {})
    [mentions] = custom_scanner.scan(
        samples.make_text_batch(["a WTFPL b, do what you want"])
    )[1]
    assert [mention.start for mention in mentions] == [1, 3]


def test_scan_licenses_returns_labels_and_scores(spark):
    rows = samples.make_numbered_documents(
        [None, "All rights reserved. MIT License", LICENSE_NOTICES["apache"]]
    )
    result_df = scan_licenses(
        samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    )
    expected = [
        (0, [], 0.0),
        (1, ["mit", "rights-reserved"], 0.5),
        (2, ["apache"], 1.0),
    ]
    assert sorted(to_tuples(result_df.select("doc_id", "labels", "score"))) == expected


def test_query_matches_reference_sql_on_test_data_and_edge_cases(spark, tmp_path):
    text_with_trailing_mention = (
        samples.generate_text(random.Random(2), 100_000) + " Apache License"
    )
    rows = (
        samples.read_test_rows()
        + samples.make_edge_case_documents()
        + samples.make_numbered_documents(
            [*LICENSE_MENTIONS, *LICENSE_NOTICES.values()]
        )
    )
    data_dir = samples.write_data_dir(
        tmp_path,
        documents=[*rows, samples.make_document(1, text_with_trailing_mention)],
    )
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create("documents")
        expected = conn.sql(queries.BASE_LICENSE_MENTIONS_SQL).to_arrow_table()
    actual = queries.license_scan(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for base_labels, labels in to_tuples(actual.select(["base_labels", "labels"])):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
