"""Test the Kneser-Ney model against a reference implementation, and the quality filters on synthetic low-quality text."""

import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeflow.llm import arrays, kneser_ney, queries
from edgeflow.llm.quality import assess_quality, drop_low_quality
from edgeflow.llm.text_measures import measure
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import definitions, samples

MODEL_TEXTS_SCHEMA = "model BIGINT, text STRING"
TEXT_FRAGMENTS = [
    "a b c d e ",
    "a ",
    "é",
    "#",
    "<|>",
    "\n",
    "\n",
    "\r\n",
    " ",
    "line\n",
    "\xa0",
]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return {
        1: [samples.generate_text(rng, 60) for _ in range(12)],
        -2: [samples.generate_text(rng, 40, "fr"), "", "a"],
        3: [],
    }


@pytest.fixture(scope="module")
def model(crowded, training):
    return kneser_ney.fit(
        frame(
            crowded,
            [(key, text) for key in training for text in training[key]],
            MODEL_TEXTS_SCHEMA,
        ),
        4,
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_text_metrics_match_reference(texts):
    assert list(zip(*measure(samples.make_text_batch(texts)))) == [
        definitions.compute_text_metrics(text) for text in texts
    ]


@pytest.mark.parametrize("at_once", [1, 5, 1000])
def test_iter_byte_ngrams_yields_all_ngrams_for_any_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(kneser_ney, "GRAMS_AT_ONCE", at_once)
    texts = [b"", b"a", b"a longer text", b"", "é".encode()]
    actual = [[] for _ in texts]
    for ngrams, counts_per_text in kneser_ney.iter_byte_ngrams(
        samples.make_text_batch(texts), 3
    ):
        assert len(ngrams) <= at_once
        for row_index, ngram in zip(
            arrays.lengths_to_row_indices(counts_per_text), ngrams.tolist(), strict=True
        ):
            actual[row_index].append(ngram.to_bytes(4)[1:])
    assert actual == [
        [(b"\xfe\xfe" + text + b"\xff")[i : i + 3] for i in range(len(text) + 1)]
        for text in texts
    ]


def test_reference_model_probabilities_sum_to_one_for_any_context(training):
    reference_model = definitions.KneserNey([text.encode() for text in training[1]], 4)
    for context in (b"\xfe\xfe\xfe", b" th", b"zth", b"???"):
        assert sum(
            reference_model.probability(context + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "max_broadcast_entries", [10**6, 0], ids=["broadcast", "joined"]
)
def test_scores_match_reference_model(
    crowded, training, model, monkeypatch, max_broadcast_entries
):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 1000)
    texts = [
        training[1][0],
        samples.generate_text(random.Random(9), 30),
        "",
        "😀 unseen",
        "eau",
    ]
    reference_models = {
        key: definitions.KneserNey([text.encode() for text in training_texts], 4)
        for key, training_texts in training.items()
    }
    input_df = frame(
        crowded, [(key, text) for key in training for text in texts], MODEL_TEXTS_SCHEMA
    )
    scored_df = model.score(
        input_df.selectExpr("*", "model AS key"),
        lambda batch, surprisals: [batch["key"], batch["text"], surprisals],
        f"{MODEL_TEXTS_SCHEMA}, surprisal DOUBLE",
        max_broadcast_entries,
    )
    expected = [
        (key, text, reference_models[key].surprisal(text.encode()))
        for key in training
        for text in texts
    ]
    assert_same_rows(scored_df, expected, tolerance=1e-5)


def test_rejects_high_and_low_perplexity_per_language_despite_duplicated_gibberish(
    spark,
):
    rng = random.Random(2)
    clean_docs = [
        (lang, samples.generate_text(rng, rng.randint(80, 200), lang))
        for lang in ("en", "de")
        for _ in range(150)
    ]
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100)
    )
    boilerplate = " ".join(f"menu{i}" for i in range(80))
    high_perplexity_docs = [("en", gibberish)] * 150 + [
        ("en", samples.generate_text(rng, 100, "de"))
    ]
    high_perplexity_docs += [("de", f"{boilerplate} {i}") for i in range(20)]
    # Synthetic filler that is highly predictable, although no two texts are near-duplicates.
    low_perplexity_docs = [
        ("de", " ".join(rng.choices(string.digits, k=80))) for _ in range(20)
    ]
    rows = [
        samples.make_document(doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(
            clean_docs + high_perplexity_docs + low_perplexity_docs
        )
    ]
    quality_df = assess_quality(samples.create_documents_df(spark, rows))
    flags = to_tuples(
        quality_df.selectExpr(
            "doc_id", "kept", "log_perplexity > band_high", "log_perplexity < band_low"
        )
    )
    expected = (
        [(True, False, False)] * 300
        + [(False, True, False)] * 171
        + [(False, False, True)] * 20
    )
    assert [row[1:] for row in sorted(flags)] == expected


@pytest.mark.parametrize(
    ("session", "copies", "words"),
    [("spark", 50, 150), ("spark", 150, 150), ("crowded", 150, 40)],
    ids=["a seventh", "a third", "a third and short"],
)
def test_near_duplicates_do_not_skew_thresholds_or_perplexity(
    request, session, copies, words
):
    rng = random.Random(3)
    clean_texts = [
        samples.generate_text(rng, words),
        *(samples.generate_text(rng, rng.randint(80, 200)) for _ in range(289)),
    ]
    # The partly garbled texts and the near-duplicates are synthetic.
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(25))
        for _ in range(10)
    ]
    texts = [
        *clean_texts,
        *(f"{samples.generate_text(rng, 75)} {garbled}" for garbled in noise),
    ]
    for _ in range(copies):
        edited_words = clean_texts[0].split()
        for index in rng.sample(range(words), 2):
            edited_words[index] = samples.generate_text(rng, 1)
        texts.append(" ".join(edited_words))

    def assess_corpus(corpus):
        quality_df = assess_quality(
            samples.create_documents_df(
                request.getfixturevalue(session),
                samples.make_numbered_documents(corpus),
            )
        )
        return quality_df.toArrow().sort_by("doc_id").to_pydict()

    baseline = assess_corpus(texts[:300])
    with_duplicates = assess_corpus(texts)
    assert with_duplicates["kept"] == [True] * 290 + [False] * 10 + [True] * copies
    for column in ("band_low", "band_high", "log_perplexity"):
        assert with_duplicates[column][0] == pytest.approx(
            baseline[column][0], rel=0.05
        )


def test_computes_metrics_and_drops_rejected_rows_for_edge_cases(crowded):
    rows = samples.make_edge_case_documents()
    docs_df = samples.with_clashing_columns(samples.create_documents_df(crowded, rows))
    assessments = to_tuples(assess_quality(docs_df))
    expected_metrics = [
        (doc_id, *definitions.compute_text_metrics(text)) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        [row[:7] for row in assessments],
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected_metrics],
    )
    assert all(row[7] is False for row in assessments if row[6])

    filtered_df = drop_low_quality(docs_df)
    kept_ids = to_tuples(filtered_df.select("doc_id"))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(kept_ids, [row[:1] for row in assessments if row[7]])
    assert {(8,), (9,), (None,), (200,)} <= set(kept_ids)


def test_query_keeps_most_good_documents_and_rejects_bad_ones_at_higher_rate(spark):
    labels = {
        doc_id: label for doc_id, label, _ in samples.read_test_rows("labels", "sf0.01")
    }
    quality_df = queries.quality_verdicts(
        spark, samples.get_test_data_dir("sf0.01")
    ).where("NOT base_failed")
    decisions = to_tuples(quality_df.select("doc_id", "kept"))
    bad_kept_flags, good_kept_flags = (
        [is_kept for doc_id, is_kept in decisions if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    assert sum(good_kept_flags) >= 0.97 * len(good_kept_flags)
    assert sum(bad_kept_flags) <= 0.65 * len(bad_kept_flags)
