"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from edgeflow.llm import arrays, near_duplicates, queries, super_minhash
from edgeflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from edgeflow.llm.super_minhash import NUM_SLOTS
from edgeflow.llm.union_find import LINK_SCHEMA, resolve_component_roots
from edgeflow.plans.scratch import materialize
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import definitions, samples


def signature_without_early_stopping(elements: list[int]) -> list[int]:
    signature = [2**64] * NUM_SLOTS
    for element in elements:
        permutation = list(range(NUM_SLOTS))
        for rank in range(NUM_SLOTS):
            random_bits = arrays.mix64_scalar(element + rank * int(arrays.GOLDEN_GAMMA))
            swap_index = rank + ((random_bits >> 32) * (NUM_SLOTS - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 40, 400])
    elements = arrays.mix64(np.arange(sizes.sum()))
    for signature, set_elements in zip(
        super_minhash.compute_signatures(elements, sizes),
        np.split(elements, sizes.cumsum()),
    ):
        assert not len(
            set_elements
        ) or signature.tolist() == signature_without_early_stopping(
            set_elements.tolist()
        )


def test_jaccard_estimate_has_lower_variance_than_standard_minhash():
    unions = arrays.mix64(np.arange(600 * 50)).reshape(600, 50)
    left, right = (
        super_minhash.compute_signatures(side.ravel(), np.full(600, 45))
        for side in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / NUM_SLOTS


def test_pairs_at_threshold_collide_in_at_least_one_band():
    unions = arrays.mix64(np.arange(2000 * 100)).reshape(2000, 100)
    band_width = super_minhash.choose_band_width(0.8, 1e-5)
    signatures = (
        super_minhash.compute_signatures(side.ravel(), np.full(2000, 90))
        for side in (unions[:, :90], unions[:, 10:])
    )
    assert (
        np.equal(*(super_minhash.hash_bands(side, band_width) for side in signatures))
        .any(axis=1)
        .all()
    )


def test_union_find_merges_chains_and_stars_across_partitions(crowded):
    chain = random.Random(1).sample(range(10, 1510), 1500)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (9000, leaf) for leaf in range(5000, 5300)
    ]
    expected = [(node, 10) for node in range(11, 1510)] + [
        (node, 5000) for node in [*range(5001, 5300), 9000]
    ]
    assert_same_rows(
        resolve_component_roots(materialize(frame(crowded, edges, LINK_SCHEMA))).frame,
        expected,
    )


def test_handles_edge_case_rows_and_threshold_boundary(crowded):
    words = [f"word{i}" for i in range(104)]
    rows = samples.make_edge_case_documents()
    rows += [
        samples.make_document(500, " ".join(words)),
        samples.make_document(501, "\n".join(words[:84])),
    ]
    rows += [samples.make_document(502, " ".join(words[21:]))]
    actual = to_tuples(
        find_near_duplicate_groups(
            samples.with_clashing_columns(samples.create_documents_df(crowded, rows))
        )
    )
    assert_same_rows(actual, definitions.near_duplicate_groups(rows, 5, "0.8"))
    assert {(501, 80, 500, False), (502, 79, 502, True)} <= set(actual)


def test_cluster_spanning_many_tiles_loses_no_edges(crowded):
    rng = random.Random(4)
    original = samples.generate_text(rng, 100)
    texts = [
        samples.replace_random_words(rng, original, rng.randint(1, 3))
        for _ in range(150)
    ]
    texts += [samples.replace_random_words(rng, text, 1) for text in texts[:60]]
    rows = samples.make_numbered_documents(rng.sample(texts, len(texts)))
    expected = definitions.near_duplicate_groups(rows, 3, "0.85")
    assert 10 < len({row[2] for row in expected}) < 100
    groups_df = find_near_duplicate_groups(
        samples.create_documents_df(crowded, rows),
        SimilarityConfig(3, 0.85),
        chunk_bytes=6000,
    )
    assert_same_rows(groups_df, expected)


def test_verification_cost_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(6)
    verified_row_counts = []
    original_verify = near_duplicates._verify
    original = samples.generate_text(rng, 150)
    rows = samples.make_numbered_documents(
        samples.replace_random_words(rng, original, 1) for _ in range(3000)
    )

    def counting_verify(candidates, *args):
        verified_row_counts.append(candidates.rows)
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", counting_verify)
    groups_df = find_near_duplicate_groups(
        samples.create_documents_df(spark, rows), chunk_bytes=60_000
    )
    assert to_tuples(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(verified_row_counts) < 15 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = samples.make_edge_case_documents()
    docs_df = samples.with_clashing_columns(samples.create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assignments = definitions.near_duplicate_groups(rows, 5, "0.8")
    extra_values = ("mine",) * len(samples.CLASHING_COLUMNS)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        {
            row + extra_values
            for row, assignment in zip(rows, assignments)
            if assignment[3]
        },
    )


def test_query_matches_brute_force_on_test_data(spark):
    expected = definitions.near_duplicate_groups(samples.read_test_rows(), 3, "0.85")
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(
        queries.near_duplicates(spark, samples.get_test_data_dir()), expected
    )
