"""Tests for operators on worst-case inputs: long chains, hubs on both sides and skewed keys."""

import itertools
import math
import random
import threading
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F
from edgeflow.operators import (
    adjacency,
    cascades,
    components,
    cover,
    farms,
    folds,
    pages,
)
from edgeflow.operators.edges import reverse_edges
from edgeflow.operators.paths import list_paths
from edgeflow.plans.links import PartitionedEdges
from edgeflow.plans.scratch import materialize
from edgeflow.sources.tables import EVENT_SCHEMA, read_table
from tests import brute_force
from tests.helpers import assert_same_rows, frame, to_tuples

RING_EDGES = [(page, page % 3000 + 1) for page in range(1, 3001)]


def test_reverse_edges_swaps_src_and_dst(spark):
    assert to_tuples(reverse_edges(frame(spark, [(1, 2)]))) == [(2, 1)]


def test_list_paths_can_require_distinct_endpoints(spark):
    assert_same_rows(
        list_paths(frame(spark, [(1, 2), (2, 1), (2, 3)]), distinct_ends=True),
        [(1, 2, 3)],
    )


def test_fold_by_key_handles_skewed_keys_and_duplicates(spark):
    rows = (
        [(1, value) for value in range(1, 400)]
        + [(1, 3)] * 777
        + [(2, 5), (2, 5), (None, 9)]
    )
    folded_df = folds.fold_by_key(
        frame(spark, rows),
        "src",
        "dst",
        F.lit(1).cast("long"),
        lambda x, y: x * y % 1009,
        fan_in=6,
    )
    assert_same_rows(folded_df, [(1, math.factorial(399) * 3**777 % 1009), (2, 25)])


def test_aggregate_by_key_supports_custom_state_type_and_null_values(spark):
    def append_null_flag(acc, value):
        return F.concat(acc, F.array(F.isnull(value)))

    df = frame(spark, [(1, 4), (1, None), (1, 4)])
    initial_state = F.array().cast("array<boolean>")
    states_df = folds.aggregate_by_key(
        df, "src", "dst", initial_state, append_null_flag, lambda x, y: F.concat(x, y)
    )
    assert to_tuples(states_df.select(F.sort_array("state"))) == [
        ([False, False, True],)
    ]


def test_hot_account_chunks_concatenate_to_full_follower_list(crowded):
    chunks = adjacency.follower_chunks(
        frame(crowded, [(follower, 1) for follower in range(250)] * 2 + [(1, 2)]),
        size=40,
    )
    expected = [
        (1, chunk_index, list(ids))
        for chunk_index, ids in enumerate(itertools.batched(range(250), 40))
    ]
    assert_same_rows(chunks, [*expected, (2, 0, [1])])


def test_follower_sample_is_independent_of_row_order(spark):
    edges = [(follower, 0) for follower in range(1, 200)]
    assert_same_rows(
        *(
            adjacency.follower_sample(frame(spark, rows), 20)
            for rows in (edges, edges[::-1] + edges)
        )
    )


def test_long_cycle_is_one_component_and_one_rank_sink(spark):
    edges_df = frame(spark, [*RING_EDGES, (5000, 7)])
    ring_component = [(page, 1, 3000) for page in range(1, 3001)]
    assert_same_rows(components.find_rank_sinks(edges_df), ring_component)
    assert_same_rows(
        components.strongly_connected_components(edges_df),
        [*ring_component, (5000, 5000, 1)],
    )


def test_weak_components_converge_in_few_supersteps_on_long_chain(spark, monkeypatch):
    session = spark.newSession()
    original_send = PartitionedEdges.send
    sessions = []

    def spy_send(links, senders):
        sessions.append(senders.spark)
        return original_send(links, senders)

    monkeypatch.setattr(PartitionedEdges, "send", spy_send)
    actual = components.weakly_connected_components(
        frame(session, RING_EDGES[:-1]), frame(session, [], "user_id BIGINT")
    )
    assert_same_rows(actual, [(account, 1, 3000) for account in range(1, 3001)])
    assert 0 < sessions.count(session) < 25


@pytest.mark.parametrize("length", [2, 3])
def test_chain_of_cycles_has_one_strong_component_per_cycle(spark, length):
    last = 20 * length
    edges = [(node, node + 1) for node in range(last)] + [
        (node + length - 1, node) for node in range(0, last, length)
    ]
    expected = [(node, node - node % length, length) for node in range(last)]
    assert_same_rows(
        components.strongly_connected_components(frame(spark, edges)),
        [*expected, (last, last, 1)],
    )


def test_finds_ends_of_long_chains(spark):
    ends_df = pages.find_chain_ends(pages.generate_chain_graph(spark, 70))
    assert_same_rows(
        ends_df,
        [(page, "dummy", -page % 70 + 1, page + -page % 70) for page in range(1, 4901)],
    )


def test_sharing_only_popular_followees_generates_no_candidate_pairs(spark):
    eight_shared_four_unique = "IF(id % 12 < 8, -1 - id % 12, id) AS dst"
    followees_df = spark.range(12_000).selectExpr(
        "id DIV 12 AS owner", eight_shared_four_unique, "12L AS size"
    )
    assert farms.generate_candidate_pairs(materialize(followees_df), 0.8).isEmpty()


def test_bow_tie_decomposition_finds_every_region(spark):
    edges = {
        (1, 2),
        (2, 1),
        (3, 1),
        (2, 4),
        (3, 5),
        (5, 6),
        (6, 4),
        (3, 7),
        (8, 4),
        (9, 7),
        (10, 11),
        (11, 10),
    }
    expected = brute_force.bow_tie(edges)
    assert len(set(expected.values())) == 6
    assert_same_rows(
        components.bow_tie_decomposition(frame(spark, edges)), expected.items()
    )


def test_greedy_coverage_matches_reference_when_candidates_are_exhausted(spark):
    rng = random.Random(2)
    edges = {(rng.randrange(40), 100 + rng.randrange(15)) for _ in range(150)}
    assert_same_rows(
        cover.greedy_max_coverage(frame(spark, edges), 6, contenders=3),
        brute_force.greedy_cover(edges, 6),
    )


def test_deep_cascade_is_not_truncated(spark):
    now = datetime(2025, 3, 3)
    edges_df = frame(spark, [(account + 1, account) for account in range(99)])
    events_df = frame(
        spark,
        [(account, account, -1, "follow", now, now) for account in range(100)],
        EVENT_SCHEMA,
    )
    expected = [
        (account, account, -1, account - 1 if account else None, 0, account, 100)
        for account in range(100)
    ]
    assert_same_rows(cascades.build_follow_cascades(edges_df, events_df), expected)
