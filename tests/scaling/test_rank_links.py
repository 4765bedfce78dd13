"""Tests that link weights are normalized in the same pass that aggregates duplicate links."""

from collections import Counter

from edgeflow.operators.pagerank import RankGraph
from tests.helpers import assert_same_rows, frame


def test_normalizes_link_weights_of_salted_accounts_without_per_edge_shuffle(
    watched, hub_edges, edge_shuffles
):
    rows = [*hub_edges, (1, -1)]
    links = RankGraph.of_follows(frame(watched, rows)).links
    out_degrees = Counter(src for src, _ in rows)
    assert not edge_shuffles
    expected = [
        (src, dst, False, count / out_degrees[src])
        for (src, dst), count in Counter(rows).items()
    ]
    expected += [
        (dangling, dangling, True, 1.0)
        for dangling in {dst for _, dst in rows} - set(out_degrees)
    ]
    assert links.rows == len(expected)
    assert_same_rows(links.frame, expected)
