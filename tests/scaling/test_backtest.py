"""Tests that the backtest skips already-followed top accounts within each user's task."""

from edgeflow.operators.backtest import backtest_recommendations
from edgeflow.queries.changes import RECOMMENDATION_BACKTEST_SQL
from edgeflow.sources.tables import EVENT_SCHEMA
from tests.helpers import assert_same_rows, frame


def test_backtest_matches_reference_sql_without_per_edge_shuffle(
    watched, edges, edge_shuffles, by_sql
):
    events = [
        (event_id, event_id % 83, event_id * 7 % 41, "follow", None, None)
        for event_id in range(400)
    ]
    metrics_df = backtest_recommendations(
        frame(watched, edges), frame(watched, events * 2, EVENT_SCHEMA), 10
    )
    assert not edge_shuffles
    assert_same_rows(
        metrics_df,
        by_sql(RECOMMENDATION_BACKTEST_SQL, follow_edges=edges, follow_events=events),
    )
