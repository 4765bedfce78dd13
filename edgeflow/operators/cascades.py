"""Trace follow cascades: how following an account propagates from users to their followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.operators.edges import follows
from edgeflow.operators.events import IS_FOLLOW
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach, anti_join


def get_first_follows(graph: MaterializedTable, events: DataFrame) -> MaterializedTable:
    """Return the earliest follow event (src, dst, event_time, event_id) for each pair not already in `graph`."""
    earliest_events = (
        events.where(IS_FOLLOW)
        .groupBy("src", "dst")
        .agg(F.expr("min(struct(event_time, event_id)) AS first"))
    )
    first_follows = materialize(earliest_events.select("src", "dst", "first.*"))
    return advance(first_follows, anti_join(first_follows, graph.frame))


def build_follow_cascades(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each new follow with its `parent_event_id`, `root_event_id`, `depth` and `cascade_size`.

    The parent is the most recent prior new follow of the same account by a user whom the follower
    already followed.
    """
    graph = materialize(follows(edges))
    new_follows = get_first_follows(graph, events)
    with_roots = _resolve_roots(
        new_follows.frame.drop("event_time").join(
            _find_parent_events(graph, new_follows), "event_id", "left"
        )
    )
    cascade_sizes = materialize(
        with_roots.frame.groupBy("root_event_id").agg(
            F.expr("count(1) AS cascade_size")
        )
    )
    return attach(with_roots, cascade_sizes).select(
        "event_id",
        "src",
        "dst",
        "parent_event_id",
        "root_event_id",
        "depth",
        "cascade_size",
    )


def _find_parent_events(
    graph: MaterializedTable, new_follows: MaterializedTable
) -> DataFrame:
    """Find each new follow's latest candidate parent by searching src -> via -> dst paths from the lower-degree end."""
    all_edges = MaterializedTable(
        graph.frame.union(new_follows.frame.select("src", "dst")),
        graph.rows + new_follows.rows,
    )
    probes = new_follows.select("dst AS src", "src AS dst")
    paths = materialize(
        CycleSearch.around(all_edges, probes)
        .closing_accounts(probes)
        .toDF("dst", "src", "via")
    )
    paths_via_existing_edges = materialize(
        attach(paths, new_follows.select("src", "dst AS via"), how="anti")
    )
    candidate_parents = new_follows.select(
        "src AS via", "dst", "struct(event_time, event_id) AS example"
    )
    prior_events = attach(
        paths_via_existing_edges, candidate_parents, new_follows
    ).where("example < struct(event_time, event_id)")
    return prior_events.groupBy("event_id").agg(
        F.expr("max(example).event_id AS parent_event_id")
    )


def _resolve_roots(events_with_parents: DataFrame) -> MaterializedTable:
    """Find each event's root and depth by pointer jumping, which doubles the path length in each iteration."""
    initial_columns = (
        "coalesce(parent_event_id, event_id) AS root_event_id",
        "bigint(parent_event_id IS NOT NULL) AS depth",
        "parent_event_id IS NULL AS arrived",
    )
    paths = materialize(
        events_with_parents.selectExpr("*", *initial_columns),
        open="count_if(NOT arrived)",
    )
    while paths.metrics["open"]:
        ancestors = paths.select(
            "event_id AS root_event_id",
            "root_event_id AS above",
            "depth AS more",
            "arrived AS ends",
        )
        with_ancestors = attach(
            paths.where("NOT arrived", rows=paths.metrics["open"]), ancestors
        )
        extended_paths = with_ancestors.selectExpr(
            *events_with_parents.columns, "above", "depth + more", "ends"
        )
        paths = advance(
            paths,
            paths.frame.where("arrived").union(extended_paths),
            open="count_if(NOT arrived)",
        )
    return paths
