"""Quality filtering based on per-text count heuristics and per-language n-gram perplexity bounds.

Gibberish has much higher perplexity than prose, and templated or padded text much lower. The model is
trained on the corpus itself. Since a model assigns low perplexity even to gibberish it was trained on,
each language is split into two folds, and each fold is scored by the model of the other. A cluster of
exact and near duplicates is assigned to a single fold to prevent leakage. It counts once in that fold's
model and once towards the bounds, so its size does not bias the results for other texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.llm import kneser_ney, tasks
from edgeflow.llm.families import find_duplicate_clusters
from edgeflow.llm.rows import ROW_KEY, drop_rows, row_key_columns, join_row_results
from edgeflow.llm.text_measures import METRIC_COLUMNS, measure
from edgeflow.llm.texts import TextBatch
from edgeflow.plans.scratch import (
    MaterializedTable,
    freeing_shuffles,
    materialize,
    temporary_tables,
)
from edgeflow.plans.skew import attach

# Quartiles are computed on values quantized to a relative precision of 1 / STEPS, which bounds the histogram size.
STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in repeated
    phrases. Its log perplexity per word, under a byte n-gram model of order `order`, may be up to
    `lower_fence` interquartile ranges (IQRs) below the first quartile of its language, and up to
    `upper_fence` IQRs above the third. The IQR is floored at `min_spread` times the third quartile and
    is widened for languages with few texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 5
    lower_fence: float = 3.0
    upper_fence: float = 5.0
    min_spread: float = 0.02


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    max_broadcast_entries: int = kneser_ney.MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return each row's `doc_id`, count metrics, `base_failed`, `kept`, `lang`, `log_perplexity` and its bounds.

    A document is kept if it passes the count-based rules and its log perplexity is between `band_low`
    and `band_high`, inclusive. Log perplexity is in nats per word, counting the end of the text as an
    extra word. `max_broadcast_entries` only controls whether the model is broadcast.

    A null or empty text has no words and fails, and texts are never truncated. A null `lang` is treated
    as a separate language. Duplicate rows each produce an output row with the same result. Exact and
    near duplicates are each scored, but count once towards the model and the bounds. Null ids pass
    through, empty input produces empty output, and other columns are ignored.
    """
    return _evaluate_documents(documents, rules, max_broadcast_entries).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "lang",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with all their columns."""
    evaluated_df = _evaluate_documents(
        documents, rules, kneser_ney.MAX_BROADCAST_ENTRIES
    )
    return drop_rows(
        documents,
        materialize(evaluated_df.where("NOT kept").select(*ROW_KEY).distinct()),
        "lang",
        "text",
    )


def _evaluate_documents(
    documents: DataFrame, rules: QualityRules, max_broadcast_entries: int
) -> DataFrame:
    lang = F.col("lang").cast("string").alias("lang")
    df = documents.select(
        tasks.id_column(), *row_key_columns("lang", "text"), lang, tasks.text_column()
    )
    df = df.withColumns(
        {"language": F.xxhash64("lang"), "text_hash": F.xxhash64("lang", "text")}
    )
    passthrough_columns = ["doc_id", *ROW_KEY, "language", "text_hash", "family"]
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in (*passthrough_columns, *METRIC_COLUMNS)),
            "lang STRING",
            "surprisal DOUBLE",
        ]
    )

    def build_output(batch: pa.RecordBatch, surprisals: np.ndarray) -> list:
        return [
            *(batch[name] for name in passthrough_columns),
            *measure(TextBatch.of(batch["text"])),
            batch["lang"],
            surprisals,
        ]

    with freeing_shuffles(documents.sparkSession), temporary_tables() as temp_tables:
        df = join_row_results(df, find_duplicate_clusters(df)).withColumn(
            "family", F.coalesce("family", "text_hash")
        )
        folds_df = df.select(_fold_model_key(0).alias("model"), "text", "leads")
        model = kneser_ney.fit(
            folds_df.where("leads IS NULL").union(folds_df.where("leads").distinct()),
            rules.order,
        )
        scored_df = model.score(
            df.withColumn("model", _fold_model_key(1)),
            build_output,
            schema,
            max_broadcast_entries,
        )
        failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        log_perplexity_expr = "surprisal / (n_words + 1) AS log_perplexity"
        flagged_df = scored_df.selectExpr(
            "*", log_perplexity_expr, f"{failed_expr} AS base_failed"
        )
        scores = temp_tables.keep(materialize(flagged_df))
        bounds = temp_tables.keep(_compute_perplexity_bounds(scores, rules))
    kept_expr = (
        "NOT base_failed AND log_perplexity BETWEEN band_low AND band_high AS kept"
    )
    return attach(scores, bounds, how="left").selectExpr("*", kept_expr)


def _fold_model_key(fold_offset: int) -> Column:
    """Return the per-language model key for a cluster's own fold, or for the other fold if `fold_offset` is 1."""
    return F.xxhash64("lang", F.expr(f"(family ^ {fold_offset}) & 1"))


def _compute_perplexity_bounds(
    scores: MaterializedTable, rules: QualityRules
) -> MaterializedTable:
    """Compute IQR bounds per `language`, using one text per cluster among those that pass the count-based rules."""
    bin_expr = f"int(round(log1p(min_by(log_perplexity, text_hash)) * {STEPS})) AS step"
    binned_df = (
        scores.frame.where("NOT base_failed")
        .groupBy("language", "family")
        .agg(F.expr(bin_expr))
    )
    histogram_df = binned_df.groupBy("language", "step").count()
    quartiles_df = histogram_df.groupBy("language").agg(
        F.expr(f"expm1(percentile(step, 0.25, count) / {STEPS}) AS low"),
        F.expr(f"expm1(percentile(step, 0.75, count) / {STEPS}) AS high"),
        F.sum("count").alias("texts"),
    )
    spread_expr = f"(greatest(high - low, {rules.min_spread}D * high) + high / texts)"
    return materialize(
        quartiles_df.selectExpr(
            "language",
            f"low - {rules.lower_fence}D * {spread_expr} AS band_low",
            f"high + {rules.upper_fence}D * {spread_expr} AS band_high",
        )
    )
