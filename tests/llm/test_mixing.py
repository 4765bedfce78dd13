"""Test that source mixing meets its targets, caps document repeats and runs no Python on the executors."""

import math
from collections import Counter

import pytest

from edgeflow.llm import mixing, queries
from edgeflow.plans.metrics import describe_plan
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import samples

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def make_corpus(**doc_counts: int) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        samples.make_document(doc_id, "word\t\n" * 10, source=source)
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(crowded):
    sources = [
        "",
        "B",
        "a",
        "a10",
        "a2",
        "é",
        "\uffff",
        "😀",
        *(f"😀{i}" for i in range(10, 40)),
        None,
    ]
    docs_df = samples.create_documents_df(
        crowded, [samples.make_document(0, "", source=source) for source in sources * 2]
    )
    expected = [
        (source, (5.0, 2.0, 1.0)[index % 3]) for index, source in enumerate(sources)
    ]
    assert_same_rows(mixing.assign_cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, tmp_path):
    data_dir = samples.write_data_dir(
        tmp_path, documents=make_corpus(a=100, b=1800, c=8100)
    )
    mix_df = queries.source_mix(spark, data_dir)
    source_totals = to_tuples(
        mix_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert_same_rows(
        [row[:3] for row in source_totals],
        [("a", 1000, 3e3), ("b", 18_000, 54e3), ("c", 81_000, 43e3)],
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for *_, target, sampled_size in source_totals
    )
    assert mix_df.where("taken > 3 * size").isEmpty()
    assert not any(
        keyword in describe_plan(mix_df)
        for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_copy_count_is_floor_or_ceil_of_rate_and_deterministic_per_seed(spark, crowded):
    rows = make_corpus(hot=600, small=150, unweighted=50)
    weights = [("hot", 1.0), ("small", 0.5), ("small", 0.25), ("x", 9.0)]
    plan = to_tuples(
        mixing.plan_mix(
            samples.create_documents_df(spark, rows),
            frame(spark, weights, WEIGHTS_SCHEMA),
        )
    )
    assert all(
        copies in (math.floor(rate), math.ceil(rate)) for *_, rate, copies in plan
    )
    assert {row[1]: row[5] for row in plan} == pytest.approx(
        {"hot": 16 / 21, "small": 16 / 7, "unweighted": 0}
    )

    mixed_df = mixing.mix_sources(
        samples.create_documents_df(crowded, rows[::-1]),
        frame(crowded, weights, WEIGHTS_SCHEMA),
    )
    assert Counter(to_tuples(mixed_df)) == {
        rows[doc_id]: copies for doc_id, *_, copies in plan if copies
    }
    reseeded_df = mixing.plan_mix(
        samples.create_documents_df(spark, rows),
        frame(spark, weights, WEIGHTS_SCHEMA),
        seed=1,
    )
    assert sorted(to_tuples(reseeded_df)) != sorted(plan)


def test_computes_sizes_and_preserves_columns_for_edge_case_rows(spark):
    rows = [
        *samples.make_edge_case_documents(),
        samples.make_document(1, " ", source="wordless"),
    ]
    docs_df = samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    weights_df = mixing.assign_cyclic_weights(docs_df, (1,))
    sizes_df = mixing.plan_mix(docs_df, weights_df).select("doc_id", "source", "size")
    assert_same_rows(
        sizes_df,
        [(row[0], row[3], len((row[1] or "").encode().split())) for row in rows],
    )
    extra_values = ("mine",) * len(samples.CLASHING_COLUMNS)
    mixed_df = mixing.mix_sources(docs_df, weights_df, budget=9, max_repeats=2)
    assert_same_rows(mixed_df, [row + extra_values for row in rows[:-1]] * 2)
