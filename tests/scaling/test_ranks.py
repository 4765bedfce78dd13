"""Tests for PageRank across multiple blocks."""

from edgeflow.operators.pagerank import RankGraph, pagerank
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def test_propagates_ranks_without_per_edge_messages(crowded, edges, letters):
    accounts = brute_force.ends(edges)
    successors = brute_force.successors(edges)
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(3):
        base_rank = (
            0.15 + 0.85 * sum(ranks[account] for account in accounts - set(successors))
        ) / len(accounts)
        ranks = {
            dst: base_rank
            + 0.85 * sum(ranks[a] / len(successors[a]) for a, b in edges if b == dst)
            for dst in accounts
        }
    assert_same_rows(
        pagerank(RankGraph.of_follows(frame(crowded, edges)), 3).ranks("id"),
        ranks.items(),
    )
    assert 0 < letters[0] < len(edges) / 10
