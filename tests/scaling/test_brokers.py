"""Tests for betweenness centrality across multiple blocks and batches of targets."""

import pytest

from edgeflow.operators.distances import broker_scores
from tests import brute_force
from tests.helpers import frame, to_tuples


def test_batches_targets_without_per_edge_messages(crowded, edges, letters):
    targets_df = frame(crowded, zip([1, 2, 2, 71, 999, None]), "user_id BIGINT")
    actual = dict(to_tuples(broker_scores(frame(crowded, edges), targets_df)))
    assert actual == pytest.approx(brute_force.betweenness(edges, {1, 2, 71}))
    assert 0 < letters[0] <= 16
