"""Resample sources to match target weights, using only DataFrame functions.

Word counts are aggregated per source, and each source gets a target size and a sampling rate. Each
document is emitted `floor(rate)` times, plus once more with probability equal to the fractional part,
decided by a hash. The texts are never shuffled unless the sources table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.draws import uniform
from edgeflow.plans.metrics import collect_metrics
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

_SOURCE_KEY = ["unnamed", "name"]


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` for each input row.

    `weights` has the columns `source` and `weight`. A total of `budget` times the corpus word count is
    allocated to the sources in proportion to their weights. Each target is capped at `max_repeats`
    times the source's word count, and the excess is redistributed proportionally among the others.

    Null is treated as a separate source. A source with no positive weight or no words gets a target
    of 0, and multiple weights for one source are summed. A null or empty text has size 0, and texts
    are never truncated. Sampling is deterministic in `seed`, the ID and the text, so reruns and
    duplicate rows get the same result. Empty input gives empty output, and other columns are ignored.
    """
    plan_df = _with_copy_counts(
        documents, ["doc_id", "source"], weights, budget, max_repeats, seed
    )
    return plan_df.select("row.*", "size", "source_size", "target", "rate", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of `copies` that `plan_mix` assigns to it."""
    plan_df = _with_copy_counts(documents, ["*"], weights, budget, max_repeats, seed)
    return plan_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted in code point order with nulls last."""
    sources = materialize(
        documents.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("corpus", F.lit(0))
    )
    numbered_df = add_row_numbers(
        sources, ["corpus"], [F.col("source").asc_nulls_last()]
    )
    cycle_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), cycle_index).alias(
            "weight"
        ),
    )


def _with_copy_counts(
    documents: DataFrame,
    columns: list[str],
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Pack each document's `columns` into the struct `row`, and add its source's statistics and its `copies` count."""
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats must not be negative")
    keyed_df = documents.select(
        *_null_safe_source_key(),
        F.struct(*columns).alias("row"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
        uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    source_sizes = keyed_df.groupBy(*_SOURCE_KEY).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy(*_null_safe_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_stats = source_sizes.join(source_weights, _SOURCE_KEY, "left").fillna(
        {"weight": 0.0}
    )
    sources = materialize(
        source_stats.withColumn("ceiling", F.col("source_size") * float(max_repeats)),
        words="coalesce(sum(source_size), 0)",
        documents="coalesce(sum(documents), 0)",
    )

    target = F.least(
        F.col("weight")
        * _solve_words_per_weight(sources, budget * sources.metrics["words"]),
        "ceiling",
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    rates = sources.view(
        sources.frame.select(
            *_SOURCE_KEY, "source_size", target.alias("target"), rate.alias("rate")
        )
    )
    joined_df = attach(
        MaterializedTable(keyed_df, sources.metrics["documents"]), rates, how="left"
    )
    return joined_df.withColumn(
        "copies", F.expr("floor(rate) + IF(draw < rate - floor(rate), 1, 0)")
    )


def _solve_words_per_weight(sources: MaterializedTable, word_budget: float) -> float:
    """Find the words per unit weight at which the targets sum to `word_budget`.

    Uses water-filling: each iteration raises the value until no more sources reach their cap.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("ceiling")
        totals = collect_metrics(
            sources.frame.agg(
                F.count_if(is_capped).alias("full"),
                F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)).alias(
                    "words"
                ),
                F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
            )
        )
        if totals["full"] <= prev_capped_count or not totals["open_weight"]:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - totals["words"]) / totals["open_weight"]
        )
        prev_capped_count = totals["full"]


def _null_safe_source_key() -> list[Column]:
    """Return null-safe join key columns for `source`, so that null sources match each other."""
    return [
        F.isnull("source").alias("unnamed"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
    ]
