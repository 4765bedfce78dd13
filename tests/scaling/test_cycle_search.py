"""Tests that probe edges are matched against the index's adjacency lists in packed form."""

from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.plans.metrics import describe_plan
from edgeflow.plans.scratch import materialize
from edgeflow.plans.sizing import MIN_SALT_BUCKET_ROWS_SETTING
from edgeflow.sources.follow_index import FollowIndex
from tests import brute_force
from tests.helpers import assert_same_rows, frame


def test_probes_on_salted_hubs_find_each_closing_account_once(
    watched, hub_edges, edge_shuffles, tmp_path
):
    edges = {(a, b) for a, b in hub_edges if a != b}
    probe_edges = [
        pair
        for other in range(8, 700)
        for pair in ((7, other), (other, 7), (other, other - 1))
    ]
    index = FollowIndex(watched, str(tmp_path))
    watched.conf.set(MIN_SALT_BUCKET_ROWS_SETTING, "200")
    index.add(frame(watched, hub_edges).where("src <> dst"))
    probes = index.missing(materialize(frame(watched, probe_edges)))
    closing_df = CycleSearch(*index.sides(probes)).closing_accounts(probes)
    successors = brute_force.successors(edges)
    assert not edge_shuffles
    assert "hashpartitioning" not in describe_plan(closing_df)
    expected = [
        (a, b, via)
        for a, b in set(probe_edges) - edges
        for via in successors.get(b, ())
        if (via, a) in edges
    ]
    assert_same_rows(closing_df, expected)
