"""Tests for topic-sensitive PageRank across multiple blocks."""

from edgeflow.operators.influence import topic_pagerank
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def test_propagates_topic_ranks_without_per_edge_messages(crowded, edges, letters):
    topics = {"tea": [1, 60, 99], "jazz": [70]}
    successors = brute_force.successors(edges)
    expected = []
    for topic, seeds in topics.items():
        ranks = teleport = {
            account: (account in seeds) / len(seeds)
            for account in brute_force.ends(edges) | set(seeds)
        }
        for _ in range(2):
            restart = 0.15 + 0.85 * sum(
                rank for account, rank in ranks.items() if not successors[account]
            )
            contributions = {
                dst: sum(ranks[a] / len(successors[a]) for a, b in edges if b == dst)
                for dst in teleport
            }
            ranks = {
                dst: restart * teleport[dst] + 0.85 * contributions[dst]
                for dst in teleport
            }
        expected += [
            (topic, account, rank) for account, rank in ranks.items() if rank > 0
        ]
    seed_rows = [(seed, topic) for topic, seeds in topics.items() for seed in seeds]
    actual = topic_pagerank(
        frame(crowded, edges),
        frame(crowded, seed_rows, "user_id BIGINT, topic STRING"),
        2,
    )
    assert_same_rows(actual, expected)
    assert 0 < letters[0] < len(edges) / 10
