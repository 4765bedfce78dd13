"""Tests for strongly connected components when the giant component is contracted first."""

import itertools

import pytest

from edgeflow.operators import components
from edgeflow.plans import scratch
from edgeflow.plans.sizing import MIN_SALT_BUCKET_ROWS_SETTING
from tests import brute_force
from tests.helpers import assert_same_rows, frame


@pytest.mark.parametrize(
    "detour",
    [[], [3, *range(-12, 0), 4]],
    ids=["nothing else", "longer than the search"],
)
def test_giant_component_edges_are_excluded_from_joins(spark, joined_rows, detour):
    join_sizes = joined_rows(components)
    session = spark.newSession()
    session.conf.set(MIN_SALT_BUCKET_ROWS_SETTING, "200")
    spokes = {pair for other in range(1, 900) for pair in ((0, other), (other, 0))}
    edges = spokes | set(itertools.pairwise(detour))
    actual = components.strongly_connected_components(frame(session, edges))
    assert_same_rows(actual, brute_force.label_components([brute_force.ends(edges)]))
    assert max(join_sizes) <= len(brute_force.ends(edges))


def test_materializes_no_per_edge_table_with_salted_hubs(
    watched, hub_edges, monkeypatch
):
    table_sizes = []
    original_store_at = scratch.store_at

    def spy_store_at(df, path, **options):
        table = original_store_at(df, path, **options)
        if df.sparkSession is watched:
            table_sizes.append(table.rows)
        return table

    monkeypatch.setattr(scratch, "store_at", spy_store_at)
    rows = [
        *hub_edges,
        (3, 800),
        (800, 801),
        (801, 802),
        (802, 800),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    edges = {(src, dst) for src, dst in rows if src != dst}
    adjacency_maps = brute_force.successors(edges), brute_force.predecessors(edges)
    actual = components.strongly_connected_components(
        frame(watched, [*rows, (None, 7)])
    )
    assert_same_rows(
        actual,
        brute_force.label_components(
            brute_force.components(brute_force.ends(edges), *adjacency_maps)
        ),
    )
    assert max(table_sizes) < len(edges) / 2
