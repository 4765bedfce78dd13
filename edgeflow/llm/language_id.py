"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    posterior(language) ~ P(text | language) * P(declaration | language) * P(language | host)

Each page casts a soft vote based on its text alone, and the votes are aggregated by declared language,
host, domain and URL suffix. The totals estimate how reliable each declaration is, since "en" is often
just a template default. They also give a hierarchically smoothed prior: a host is smoothed towards the
rest of its domain, a domain towards the rest of its suffix, and a suffix towards its country's language
and all other pages. All estimates are leave-one-out, so a page's own text is counted only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import arrays, tasks, web_pages
from edgeflow.llm.language_profiles import LanguageProfiles
from edgeflow.llm.texts import TextBatch
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Primary language for selected country-code top-level domains.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Prior probabilities that a URL suffix and a declaration indicate the correct language.
SUFFIX_CONFIDENCE = 0.8
DECLARATION_CONFIDENCE = 0.9


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    smoothing: float = 5.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Return `page_id`, `lang`, `confidence`, `text_lang`, `declared_lang` and `host` for each input row.

    `pages` has the columns `page_id`, `url` and `html`. `confidence` is the posterior of `lang`, and
    `text_lang` is the prediction from the text alone. `smoothing` is each prior's pseudo-count, in pages.

    A page that is null or has no letters casts no vote, has a null `text_lang` and is classified from
    the remaining evidence. Pages are never truncated. A page without a host uses the global prior,
    and a missing declaration is ignored. Ties resolve to the first language in sorted order.
    Null IDs and duplicate rows are preserved, empty input gives empty output, and other columns
    are ignored. If `profiles` has no languages, `lang` and `confidence` are null.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, not {smoothing}")
    vector_ops = _LanguageVectorOps(profiles.languages)
    evidence = materialize(_extract_page_evidence(pages, profiles))
    declaration_votes = materialize(
        evidence.frame.groupBy("declared").agg(
            vector_ops.sum("vote").alias("declaring")
        )
    )
    global_votes = F.lit(
        declaration_votes.frame.agg(vector_ops.sum("declaring")).first()[0]
    ).cast("array<double>")
    host_priors = _compute_host_priors(
        evidence, global_votes, vector_ops, smoothing, suffix_languages
    )

    page_vote = F.col("vote")
    declared = F.col("declared")
    host_prior = vector_ops.smoothed(
        F.col("host_votes"), page_vote, F.col("belief"), smoothing
    )
    prior = F.when(F.col("host") != "", host_prior).otherwise(
        vector_ops.smoothed(global_votes, page_vote, vector_ops.uniform, smoothing)
    )

    def declaration_likelihood(language: Column, index: Column) -> Column:
        declaration_prior = F.when(
            declared == language, DECLARATION_CONFIDENCE
        ).otherwise((1 - DECLARATION_CONFIDENCE) / vector_ops.count)
        matching_votes, language_votes = (
            _leave_one_out_votes(votes, page_vote, index)
            for votes in (F.col("declaring"), global_votes)
        )
        return F.when(declared == "", 1.0).otherwise(
            (matching_votes + smoothing * declaration_prior)
            / (language_votes + smoothing)
        )

    def joint_probability(language: Column, index: Column) -> Column:
        return (
            F.col("likelihood")[index]
            * declaration_likelihood(language, index)
            * F.col("prior")[index]
        )

    joined = attach(evidence, declaration_votes, host_priors, how="left").withColumn(
        "prior", prior
    )
    return joined.withColumn("joint", vector_ops.each(joint_probability)).select(
        "page_id",
        vector_ops.best("joint").alias("lang"),
        F.try_divide(
            F.array_max("joint"), F.aggregate("joint", F.lit(0.0), _add_columns)
        ).alias("confidence"),
        F.when(F.array_max("vote") > 0, vector_ops.best("vote")).alias("text_lang"),
        F.nullif(declared, F.lit("")).alias("declared_lang"),
        F.nullif("host", F.lit("")).alias("host"),
    )


class _LanguageVectorOps:
    """Builds column expressions over arrays with one element per language."""

    def __init__(self, languages: list[str]):
        self._names = F.lit(languages).cast("array<string>")
        self._numbers = range(len(languages))
        self.count = max(1, len(languages))
        self.uniform = F.array_repeat(F.lit(1 / self.count), len(languages))

    def each(self, func: Callable[[Column, Column], Column]) -> Column:
        """Build an array by applying `func` to each language's name and index."""
        return F.transform(self._names, func)

    def has(self, language: Column) -> Column:
        return F.array_contains(self._names, language)

    def sum(self, column: str) -> Column:
        sums = [
            F.coalesce(F.sum(F.col(column)[index]), F.lit(0.0))
            for index in self._numbers
        ]
        return F.array(*sums).cast("array<double>")

    def best(self, column: str) -> Column:
        return F.get(
            self._names, F.array_position(column, F.array_max(column)).cast("int") - 1
        )

    def smoothed(
        self, votes: Column, excluded_votes: Column, prior: Column, smoothing: float
    ) -> Column:
        """Return the normalized distribution of `votes` minus `excluded_votes`, smoothed towards `prior`."""
        weights = self.each(
            lambda _, index: _leave_one_out_votes(votes, excluded_votes, index)
            + smoothing * prior[index]
        )
        return F.aggregate(
            weights,
            F.lit(0.0),
            _add_columns,
            lambda total: F.transform(weights, lambda part: part / total),
        )


def _extract_page_evidence(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Extract each page's URL parts, declared language, text `likelihood` (normalized to sum to 1) and `vote`."""
    broadcast_profiles = pages.sparkSession.sparkContext.broadcast(profiles)

    def extract_batch(batch: pa.RecordBatch) -> list:
        log_likelihoods, trigram_counts = broadcast_profiles.value.log_likelihoods(
            TextBatch.of(web_pages.extract_visible_text(batch["text"]))
        )
        likelihoods = np.exp(
            log_likelihoods
            - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        votes = likelihoods * (trigram_counts > 0)[:, None]
        list_lengths = np.full(len(batch), likelihoods.shape[1])
        columns = [
            arrays.to_list_array(values.ravel(), list_lengths)
            for values in (likelihoods, votes)
        ]
        return [
            batch["page_id"],
            batch["url"],
            web_pages.extract_declared_language(batch["text"]).fill_null(""),
            *columns,
        ]

    input_df = pages.select(
        tasks.id_column("page_id"),
        tasks.text_column("url").alias("url"),
        tasks.text_column("html"),
    )
    schema = "page_id BIGINT, url STRING, declared STRING, likelihood ARRAY<DOUBLE>, vote ARRAY<DOUBLE>"
    return (
        tasks.map_texts(input_df, extract_batch, schema)
        .select("*", *web_pages.parse_url_parts(F.col("url")))
        .drop("url")
    )


def _compute_host_priors(
    evidence: MaterializedTable,
    global_votes: Column,
    vector_ops: _LanguageVectorOps,
    smoothing: float,
    suffix_languages: Mapping[str, str],
) -> MaterializedTable:
    """Return each `host` with its `host_votes` and the prior (`belief`) from the domain, suffix and global levels."""
    hosts = materialize(
        evidence.frame.groupBy("suffix", "domain", "host").agg(
            vector_ops.sum("vote").alias("host_votes")
        )
    )
    domains = materialize(
        hosts.frame.groupBy("suffix", "domain").agg(
            vector_ops.sum("host_votes").alias("domain_votes")
        )
    )
    suffixes = materialize(
        domains.frame.groupBy("suffix").agg(
            vector_ops.sum("domain_votes").alias("suffix_votes")
        )
    )

    suffix_map = F.create_map(
        *(F.lit(code) for pair in suffix_languages.items() for code in pair)
    )
    country_language = F.try_element_at(
        suffix_map.cast("map<string, string>"), F.col("suffix")
    )
    global_prior = vector_ops.smoothed(
        global_votes, F.col("suffix_votes"), vector_ops.uniform, smoothing
    )

    def blend_country_prior(language: Column, index: Column) -> Column:
        country_weight = F.when(
            vector_ops.has(country_language), SUFFIX_CONFIDENCE
        ).otherwise(0.0)
        return (1 - country_weight) * F.col("belief")[index] + F.when(
            language == country_language, country_weight
        ).otherwise(0.0)

    hierarchy = attach(hosts, domains, suffixes, how="left").withColumn(
        "belief", global_prior
    )
    hierarchy = hierarchy.withColumn("belief", vector_ops.each(blend_country_prior))
    for parent_col, child_col in (
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "host_votes"),
    ):
        prior = vector_ops.smoothed(
            F.col(parent_col), F.col(child_col), F.col("belief"), smoothing
        )
        hierarchy = hierarchy.withColumn("belief", prior)
    return materialize(hierarchy.select("host", "host_votes", "belief"))


def _leave_one_out_votes(
    votes: Column, excluded_votes: Column, index: Column
) -> Column:
    return F.greatest(votes[index] - excluded_votes[index], F.lit(0.0))


def _add_columns(total: Column, part: Column) -> Column:
    return total + part
