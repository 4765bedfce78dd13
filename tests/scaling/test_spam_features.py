"""Tests for spam features of accounts whose neighbours are split across partitions."""

import math
from collections import Counter

from edgeflow.learning.spam import build_account_features
from edgeflow.plans.metrics import describe_plan
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def test_features_require_no_join_and_are_exact_for_hubs(watched, hub_edges):
    edges = {(a, b) for a, b in hub_edges if a != b}
    adjacency = brute_force.successors(edges | {(b, a) for a, b in edges})
    followees, followers = map(Counter, zip(*edges))
    expected = []
    for account, neighbours in adjacency.items():
        triangles = (
            sum(
                len(set(neighbours) & set(adjacency[neighbour]))
                for neighbour in neighbours
            )
            // 2
        )
        counts = (
            followers[account],
            followees[account],
            followers[account] + followees[account] - len(neighbours),
        )
        mean_log_followers = sum(
            math.log1p(followers[neighbour]) for neighbour in neighbours
        ) / len(neighbours)
        expected.append(
            (account, *map(math.log1p, (*counts, triangles)), mean_log_followers)
        )
    features_df = build_account_features(frame(watched, hub_edges))
    assert "Join" not in describe_plan(features_df)
    assert_same_rows(
        features_df.drop("followed_back", "follower_share", "clustering"), expected
    )
