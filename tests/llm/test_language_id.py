"""Test language identification from text, with markup and URL as fallbacks. All pages are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgeflow.llm import queries, web_pages
from edgeflow.llm.language_id import identify_languages
from edgeflow.llm.language_profiles import LanguageProfiles
from edgeflow.llm.tables import SCHEMAS, read_corpus
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import samples


def make_html_page(text: str = "", declared_lang: str | None = None) -> str:
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        samples.make_document(0, samples.generate_text(rng, 3000, lang), lang)
        for lang in samples.SYLLABLES
    ]
    rows += [samples.make_document(1, None), samples.make_document(2, "x", None)]
    return LanguageProfiles.fit(samples.create_documents_df(spark, rows))


@pytest.fixture(scope="module")
def answers(crowded, profiles):
    rng = random.Random(2)

    def make_site_pages(
        host: str, lang: str, declared_lang: str | None, num_pages: int
    ) -> list[tuple]:
        return [
            (
                None,
                f"https://{host}/{n}",
                make_html_page(samples.generate_text(rng, 30, lang), declared_lang),
            )
            for n in range(num_pages)
        ]

    rows = make_site_pages("news.example.com", "en", "en", 90) + make_site_pages(
        "www.journal.example", "fr", None, 30
    )
    rows += make_site_pages("de.journal.example", "de", None, 15) + make_site_pages(
        "odd.test", "de", "xx", 20
    )
    rows += [
        (
            1,
            "https://news.example.com/a",
            make_html_page(samples.generate_text(rng, 40, "de"), "en"),
        ),
        (2, "https://unknown.invalid/", make_html_page("123", "FR-ca")),
        (3, "https://de.journal.example/gallery", make_html_page()),
        (4, "https://new.journal.example/", make_html_page()),
        (5, "HTTP://user@Example.DE.:80/", None),
        (6, None, ""),
        (7, "https://elsewhere.invalid/", make_html_page("", "xx")),
        (
            8,
            "not an address",
            "<!--"
            + samples.generate_text(rng, 500)
            + "-->" * 2
            + " " * 10**6
            + "eauoument queoiaux",
        ),
        (6, None, ""),
    ]
    pages_df = samples.with_clashing_columns(frame(crowded, rows, SCHEMAS["pages"]))
    predictions = identify_languages(pages_df, profiles).toArrow().to_pylist()
    assert len(predictions) == len(rows)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in predictions)
    return {row["page_id"]: row for row in predictions}


@pytest.mark.parametrize(
    ("page_id", "lang", "text_lang"),
    [
        pytest.param(1, "de", "de", id="text outweighs markup and host"),
        pytest.param(2, "fr", None, id="declaration"),
        pytest.param(3, "de", None, id="host outweighs its domain"),
        pytest.param(4, "fr", None, id="new host leans on its domain"),
        pytest.param(5, "de", None, id="country suffix"),
        pytest.param(6, "en", None, id="nothing but the prior"),
        pytest.param(7, "de", None, id="meaning of a declaration is learned"),
        pytest.param(8, "fr", "fr", id="text at the end of a long page"),
    ],
)
def test_strongest_signal_determines_language(answers, page_id, lang, text_lang):
    assert (answers[page_id]["lang"], answers[page_id]["text_lang"]) == (
        lang,
        text_lang,
    )


def test_page_is_excluded_from_its_own_prior_and_ties_resolve_to_first_language(
    spark, profiles
):
    [log_likelihoods], _ = profiles.log_likelihoods(samples.make_text_batch(["er"]))
    likelihoods = [2.718281828459045**value for value in log_likelihoods]
    single_page_df = identify_languages(
        frame(spark, [(1, "https://a.example/", "er")], SCHEMAS["pages"]), profiles
    )
    assert to_tuples(single_page_df.select("confidence")) == [
        (pytest.approx(max(likelihoods) / sum(likelihoods)),)
    ]
    null_page_df = identify_languages(
        frame(spark, [(1, None, None)], SCHEMAS["pages"]), profiles
    )
    assert_same_rows(null_page_df.select("lang", "confidence"), [("de", 1 / 3)])


def test_language_is_null_without_training_data(spark):
    empty_profiles = LanguageProfiles.fit(samples.create_documents_df(spark, []))
    result_df = identify_languages(
        frame(
            spark,
            [(1, "https://a.example/", make_html_page("text", "en"))],
            SCHEMAS["pages"],
        ),
        empty_profiles,
    )
    assert to_tuples(result_df) == [(1, None, None, None, "en", "a.example")]


def test_extracts_only_visible_text():
    markup = '<style>p{}</style><script>a="</p>"</script><!-- <b>no</b> -->caf&eacute; 1 < 2<br><a href="x'
    assert web_pages.extract_visible_text(pa.array([markup]))[0].as_py().split() == [
        "café",
        "1",
        "<",
        "2",
    ]


def test_extracts_declared_language_from_root_element_or_meta_tag():
    markups = [
        '<HTML xml:lang="pt-BR">',
        "<meta http-equiv=Content-Language content='de'>",
        '<p lang="fr">',
        "",
    ]
    assert web_pages.extract_declared_language(pa.array(markups)).to_pylist() == [
        "pt",
        "de",
        None,
        None,
    ]


def test_parses_url_into_host_domain_and_suffix(spark):
    urls_df = frame(
        spark,
        [("https://a.b.example.co.uk/x",), ("//localhost?q=a.b",), ("mailto:x",)],
        "url STRING",
    )
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "uk"),
        ("localhost",) * 3,
        ("",) * 3,
    ]
    assert_same_rows(urls_df.select(*web_pages.parse_url_parts(F.col("url"))), expected)


def test_classifies_holdout_documents_from_short_snippets(spark):
    corpus_df = read_corpus(spark, samples.get_test_data_dir("sf0.01"))
    fitted_profiles = LanguageProfiles.fit(corpus_df.where("doc_id % 2 = 0"))
    holdout = [
        (text[-80:], lang)
        for doc_id, text, lang, *_ in samples.read_test_rows(scale="sf0.01")
        if doc_id % 2
    ]
    predicted_indices = fitted_profiles.log_likelihoods(
        samples.make_text_batch(text for text, _ in holdout)
    )[0].argmax(axis=1)
    assert sum(
        fitted_profiles.languages[index] == lang
        for index, (_, lang) in zip(predicted_indices, holdout)
    ) >= 0.95 * len(holdout)


def test_query_predictions_match_language_in_url_path(spark):
    predicted = dict(
        to_tuples(
            queries.page_languages(spark, samples.get_test_data_dir("sf0.01")).select(
                "page_id", "lang"
            )
        )
    )
    expected = {
        page_id: url.split("/")[3]
        for page_id, url, _ in samples.read_test_rows("pages", "sf0.01")
    }
    assert predicted.keys() == expected.keys()
    assert len(predicted.items() & expected.items()) >= 0.97 * len(expected)
