"""Shortest-path distances and betweenness with respect to a set of target accounts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.packed import downcast_counts, concat_ranges, sum_by_pair
from edgeflow.operators.edges import follows
from edgeflow.plans.blocks import (
    BlockPartitionedGraph,
    keep,
    select_messages,
    transform,
    unpack_blocks,
)
from edgeflow.plans.links import PartitionedEdges
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, union_materialized, materialize
from edgeflow.plans.skew import anti_join

# Once the frontier is at most this fraction of the visited set, the visited set is no longer shuffled each step.
TAIL_SHARE = 0.02
# Estimated bytes sent per edge, search and step. A search traverses each edge in only one of its steps.
SEARCH_BYTES = 1.5


def topic_distances(edges: DataFrame, topic_accounts: DataFrame) -> DataFrame:
    """For each topic and account that can reach it, return the `hops` to the closest topic account, `nearest_id`."""
    targets = topic_accounts.selectExpr(
        "topic AS search", "bigint(user_id) AS id", "bigint(user_id) AS value"
    )
    levels = _search_backward(materialize(follows(edges)), targets.distinct(), "min")
    return union_materialized(levels).frame.selectExpr(
        "search AS topic", "id AS user_id", "hops", "value AS nearest_id"
    )


def broker_scores(edges: DataFrame, target_accounts: DataFrame) -> DataFrame:
    """Return each account's `betweenness` over the shortest paths from all accounts to the targets.

    A multi-source BFS from the targets counts shortest paths level by level. A reverse pass over the
    levels then accumulates dependencies (Brandes, 2001). Large target sets are processed in batches.
    """
    graph = keep(follows(edges))
    ids = keep(graph.frame.selectExpr("explode(array(src, dst)) AS id").distinct())
    target_ids = target_accounts.selectExpr("bigint(user_id) AS id")
    targets = materialize(
        ids.frame.join(target_ids, "id", "semi").selectExpr("id", "0 AS everyone")
    )
    searches = targets.view(
        add_row_numbers(targets, ["everyone"], ["id"]).selectExpr(
            "id", "position - 1 AS search"
        )
    )
    accounts = ids.view(
        ids.frame.join(searches.build_side(), "id", "left").fillna(-1, "search")
    )

    with BlockPartitionedGraph(
        graph.select("dst AS src", "src AS dst"), accounts
    ) as reversed_graph, BlockPartitionedGraph(graph, accounts) as forward_graph:
        scores = ids.view(
            transform(
                forward_graph.nodes,
                lambda nodes: ((nodes[0], np.zeros(len(nodes[0]))), None, 0),
            )
        )
        for batch in reversed_graph.slices(targets.rows, SEARCH_BYTES):
            levels = _count_shortest_paths(reversed_graph, batch)
            while len(levels) > 1:
                level = levels.pop()
                updated_scores = _accumulate_dependencies(
                    forward_graph,
                    scores.frame,
                    level.frame,
                    batch.stop - batch.start,
                    onward=len(levels) > 1,
                )
                scores = keep(updated_scores, scores, level)
    return unpack_blocks(scores.frame, "user_id BIGINT, betweenness DOUBLE")


def _count_shortest_paths(
    reversed_graph: BlockPartitionedGraph, batch: slice
) -> list[MaterializedTable]:
    """Return one table per BFS level from the targets in `batch`, with shortest-path counts as its messages."""
    batch_size = batch.stop - batch.start

    def build_level(path_counts, visited):
        frontier = (path_counts > 0) & ~visited
        messages = (
            downcast_counts(frontier.sum(axis=1)),
            downcast_counts(np.flatnonzero(frontier) % batch_size),
            path_counts[frontier],
        )
        return (np.packbits(visited | frontier),), messages, len(messages[2])

    def initialize(nodes):
        is_target = nodes[1][:, None] == np.arange(batch.start, batch.stop)
        return build_level(is_target.astype(float), np.zeros_like(is_target))

    def update(state, previous_level, incoming):
        visited = np.unpackbits(
            state[0], count=len(previous_level[0]) * batch_size
        ).view(bool)
        path_counts = np.zeros(len(visited))
        for node_indices, searches, values in incoming:
            path_counts[node_indices * batch_size + searches] += values
        return build_level(
            path_counts.reshape(-1, batch_size), visited.reshape(-1, batch_size)
        )

    levels = [keep(transform(reversed_graph.nodes, initialize))]
    while levels[-1].metrics["figure"]:
        last_level = levels[-1].frame
        levels.append(
            keep(
                reversed_graph.combine(
                    update,
                    last_level,
                    select_messages(last_level),
                    letters=_send_search_messages(reversed_graph, last_level),
                )
            )
        )
    levels.pop().discard()
    return levels


def _accumulate_dependencies(
    forward_graph: BlockPartitionedGraph,
    scores: DataFrame,
    level: DataFrame,
    batch_size: int,
    onward: bool,
) -> DataFrame:
    """Add the dependencies of one `level` to the scores and, if `onward`, emit per-path values for the next step."""

    def update(state, level_paths, incoming):
        (ids, totals), (counts, searches, path_counts) = state, level_paths
        per_path = np.zeros(len(ids) * batch_size)
        for node_indices, incoming_searches, values in incoming:
            per_path[node_indices * batch_size + incoming_searches] += values
        node_indices = np.repeat(np.arange(len(ids)), counts)
        dependencies = path_counts * per_path[node_indices * batch_size + searches]
        messages = (
            (counts, searches, (1 + dependencies) / path_counts)
            if onward and len(path_counts)
            else None
        )
        return (
            (ids, totals + np.bincount(node_indices, dependencies, len(ids))),
            messages,
            0,
        )

    return forward_graph.combine(
        update,
        scores,
        select_messages(level),
        letters=_send_search_messages(forward_graph, scores),
    )


def _send_search_messages(graph: BlockPartitionedGraph, state: DataFrame) -> DataFrame:
    """Send sparse messages along the edges, encoded as an entry count per node and a search and value per entry."""

    def aggregate_messages(edges, messages):
        (senders, receivers), (counts, searches, values) = edges, messages
        lengths = counts[senders].astype(np.int64)
        entry_indices = concat_ranges(
            np.cumsum(counts, dtype=np.int64)[senders] - lengths, lengths
        )
        yield sum_by_pair(
            np.repeat(receivers, lengths),
            searches[entry_indices],
            values[entry_indices],
        )

    return graph.send(state, aggregate_messages)


def _search_backward(
    graph: MaterializedTable, targets: DataFrame, agg_func: str
) -> list[MaterializedTable]:
    """Run multiple breadth-first searches at once over the reversed edges.

    Returns one table (search, id, hops, value) per distance. A node's `value` is the SQL aggregate
    `agg_func` over the values of its followees that are one hop closer to the targets.
    """
    levels = [materialize(targets.selectExpr("search", "id", "0 AS hops", "value"))]

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("search", "id").agg(
            F.expr("min(hops) AS hops"), F.expr(f"{agg_func}(value) AS value")
        )

    with PartitionedEdges(graph.select("dst AS src", "src AS dst")) as reversed_edges:
        while True:
            visited = union_materialized(levels)
            candidates = reversed_edges.send(levels[-1]).selectExpr(
                "search", "dst AS id", "hops + 1 AS hops", "value"
            )
            if visited.fits_broadcast or levels[-1].rows > TAIL_SHARE * visited.rows:
                level = materialize(
                    aggregate_by_node(candidates.union(visited.frame)).where(
                        f"hops = {len(levels)}"
                    )
                )
            else:
                level = materialize(
                    anti_join(
                        materialize(aggregate_by_node(candidates)),
                        visited.frame.select("search", "id"),
                    )
                )
            if not level.rows:
                return levels
            levels.append(level)
