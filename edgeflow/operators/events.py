"""Process the follow/unfollow event log and compute the resulting graph changes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.routing import HELD, reduce_by_pair
from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.parcels import build_partition_grid, meet, pack_by_partition
from edgeflow.plans.scratch import MaterializedTable, materialize

IS_CHANGE = "coalesce(src IS NOT NULL AND dst IS NOT NULL AND kind IN ('follow', 'unfollow'), false)"
IS_FOLLOW = "kind = 'follow' AND src <> dst"


def filter_change_events(events: DataFrame) -> DataFrame:
    """Keep events with non-null endpoints and a `kind` of exactly 'follow' or 'unfollow'."""
    return events.where(IS_CHANGE)


def filter_ignored_events(events: DataFrame) -> DataFrame:
    """Return the events rejected by `filter_change_events`, each with a `reason`."""
    return events.where(f"NOT {IS_CHANGE}").selectExpr(
        "*",
        "IF(src IS NULL OR dst IS NULL, 'missing_account', 'unknown_kind') AS reason",
    )


def get_latest_changes(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per (src, dst) and any `extra_keys`, with the resulting `following` state."""
    return (
        filter_change_events(events)
        .groupBy("src", "dst", *extra_keys)
        .agg(
            F.expr(
                "max(struct(event_time, event_id, kind = 'follow' AS following)) AS latest"
            )
        )
        .select("src", "dst", *extra_keys, "latest.*")
    )


def build_follow_periods(history: MaterializedTable) -> DataFrame:
    """Build each pair's numbered follow periods from distinct rows (src, dst, event_time, event_id, following).

    Null event times sort first. Each row is matched to its predecessor by a self-join on row number
    instead of a window, so even a single pair's very long history is distributed across tasks.
    """
    key_cols = ["src", "dst"]
    order_cols = ["event_time", "event_id"]
    numbered = materialize(add_row_numbers(history, key_cols, order_cols)).frame
    previous = numbered.selectExpr(
        *key_cols, "position + 1 AS position", "following AS was_following"
    )
    transitions = numbered.join(previous, [*key_cols, "position"], "left").where(
        "following <> coalesce(was_following, false)"
    )
    return (
        add_row_numbers(
            materialize(transitions.select(*key_cols, *order_cols, "following")),
            key_cols,
            order_cols,
        )
        .groupBy(*key_cols, F.expr("(position + 1) DIV 2 AS period_no"))
        .agg(
            F.expr("max(IF(following, event_time, NULL)) AS valid_from"),
            F.expr("max(IF(following, NULL, event_time)) AS valid_to"),
        )
    )


def compare_follow_states(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return whether each edge exists `before` and `after` applying all events, excluding self-loops."""
    present_flag = 1
    followed_flag = 2
    unfollowed_flag = 4
    all_pairs = drop_null_endpoints(edges).union(
        drop_null_endpoints(filter_change_events(events))
    )
    grid = build_partition_grid(MaterializedTable(all_pairs, all_pairs.count()))

    def route(*columns):
        return grid.deal(HELD, *reduce_by_pair(*columns, merge=np.bitwise_or))

    def resolve_states(partition_id, inbox):
        src, dst, flags = reduce_by_pair(*inbox.whole(HELD, 3), merge=np.bitwise_or)
        yield src, dst, flags & present_flag > 0, flags & unfollowed_flag == 0

    latest_changes = get_latest_changes(events).selectExpr(
        "src", "dst", f"IF(following, {followed_flag}, {unfollowed_flag})"
    )
    flagged_edges = (
        drop_null_endpoints(edges)
        .withColumn("fact", F.lit(present_flag))
        .union(latest_changes)
        .where("src <> dst")
    )
    return meet(
        grid,
        resolve_states,
        pack_by_partition(flagged_edges, route),
        schema="src BIGINT, dst BIGINT, before BOOLEAN, after BOOLEAN",
    )


def find_cycle_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the cycles (a, b, c) 'made' or 'broken' by the events, searching only from the changed edges."""
    edge_states = materialize(
        compare_follow_states(edges, events),
        added="count_if(after AND NOT before)",
        removed="count_if(before AND NOT after)",
    )
    added = edge_states.where("after AND NOT before", rows=edge_states.metrics["added"])
    removed = edge_states.where(
        "before AND NOT after", rows=edge_states.metrics["removed"]
    )
    new_cycles = CycleSearch.around(
        edge_states.where("after").select("src", "dst"), added
    ).cycles_through(added)
    broken_cycles = CycleSearch.around(
        edge_states.where("before").select("src", "dst"), removed
    ).cycles_through(removed)
    return new_cycles.selectExpr("*", "'made' AS outcome").union(
        broken_cycles.selectExpr("*", "'broken'")
    )
