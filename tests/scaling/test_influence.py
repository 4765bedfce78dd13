"""Tests that the influence report aggregates its edges in a single pass."""

from edgeflow.operators.influence import influence_report
from edgeflow.queries.ranks import INFLUENCE_REPORT_SQL
from tests.helpers import assert_same_rows, frame


def test_report_avoids_per_edge_shuffle_and_ranks_accounts_without_followers(
    watched, edges, edge_shuffles, by_sql
):
    rows = [*edges, (0, 60), (3, 3), (None, 1)]
    report = influence_report(frame(watched, rows), 100)
    assert not edge_shuffles
    assert_same_rows(report, by_sql(INFLUENCE_REPORT_SQL, follow_edges=rows))
