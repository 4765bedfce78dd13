"""Contract the core of a follower graph, a cheaply found set of strongly connected accounts, into one node.

A single shuffle packs each account's followers and followees into adjacency lists, deduplicates edges
and computes degrees. The lists stay in their partitions during a forward and backward breadth-first
search from a pivot account, so each step shuffles only the ids of the frontier's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.packed import (
    reduce_sorted_by_key,
    concat_ranges,
    find_run_starts,
)
from edgeflow.functions.routing import (
    HELD,
    PASSING,
    PINPOINTED,
    SkewPartitioner,
    search_sorted_ids,
    reduce_by_pair,
    seal,
)
from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.edges import drop_null_endpoints, follows
from edgeflow.plans import sizing
from edgeflow.plans.blocks import keep
from edgeflow.plans.parcels import (
    CachedPartitions,
    build_partition_grid,
    meet,
    pack_by_partition,
)
from edgeflow.plans.scratch import MaterializedTable, freeing_shuffles, materialize

# The core search stops after this many steps, or once the frontier is both shrinking and smaller than
# this fraction of all accounts. Long chains are left to a later pointer-jumping loop.
MAX_CORE_SEARCH_STEPS = 24
MIN_FRONTIER_FRACTION = 0.005

# Bit flags for the direction from one account to another: forward, backward or both.
AHEAD, BEHIND, BOTH = 1, 2, 3

_ADJACENCY_SCHEMA = (
    "part INT, arrays BINARY, accounts BIGINT, busiest BIGINT, paths DOUBLE"
)
_MESSAGE_SCHEMA = "part INT, side INT, arrays BINARY, figure DOUBLE"


@dataclass(frozen=True)
class ContractedGraph:
    """A `graph` in which one representative account replaces the strongly connected core, `bulk` (id).

    If the core contains most accounts, `known` holds the (forward, id) rows reached from it in either direction.
    """

    graph: MaterializedTable
    bulk: MaterializedTable | None = None
    known: MaterializedTable | None = None

    @property
    def stand_in(self) -> int:
        """The core's representative, which is its smallest id."""
        return self.bulk.metrics["stand_in"]

    def expand(self, table: MaterializedTable, *defaults: int | str) -> DataFrame:
        """Copy the representative's values in `table` (id, ...) to every core account, or `defaults` if it has no row."""
        representative_row = table.frame.where(f"id = {self.stand_in}L").first()
        members = self.bulk.frame.select(
            "id",
            *map(F.lit, representative_row[1:] if representative_row else defaults),
        )
        return table.frame.where(f"id <> {self.stand_in}L").union(members)


def contract_core(edges: DataFrame) -> ContractedGraph:
    """Return the follow graph, merging the accounts that a bounded search from the pivot reaches in both directions."""
    valid_edges = drop_null_endpoints(edges).where("src <> dst")
    edge_table = MaterializedTable(valid_edges, valid_edges.count())
    if edge_table.rows <= sizing.get_min_salt_bucket_rows(edge_table.spark):
        return ContractedGraph(keep(follows(valid_edges)))
    partitioner = build_partition_grid(
        edge_table.view(
            valid_edges.select("src").union(valid_edges.select("dst")),
            rows=2 * edge_table.rows,
        )
    )
    adjacency_table = _build_adjacency_lists(valid_edges, partitioner)
    with CachedPartitions(partitioner, adjacency_table) as adjacency:
        pivot = edge_table.spark.sql(
            f"SELECT {adjacency_table.metrics['first']}L AS id"
        )
        state = _search_forward_backward(
            adjacency, partitioner, pivot, adjacency_table.metrics["ids"]
        )
        marks = state.frame.where(f"side = {HELD}")
        marked_accounts = _collect_marked_accounts(adjacency, partitioner, marks)
        representative_id = marked_accounts.metrics["stand_in"]
        core_size = marked_accounts.metrics["inside"]
        graph = keep(
            _contract_edges(adjacency, partitioner, marks, representative_id), state
        )
    core = marked_accounts.where(f"marks = {BOTH}", rows=core_size).select("id")
    if 2 * core_size <= marked_accounts.rows:
        return ContractedGraph(graph, core)
    directions_expr = explode_rows_sql(
        "forward, id, mark",
        f"true, id, marks & {AHEAD}",
        f"false, id, marks & {BEHIND}",
    )
    remaining_accounts = marked_accounts.where(
        f"marks <> {BOTH} OR id = {representative_id}L",
        rows=marked_accounts.rows - core_size + 2,
    )
    return ContractedGraph(
        graph,
        core,
        remaining_accounts.select(directions_expr)
        .where("mark > 0")
        .select("forward", "id"),
    )


def _build_adjacency_lists(
    edges: DataFrame, partitioner: SkewPartitioner
) -> MaterializedTable:
    """Pack each partition's sorted ids, neighbour counts, neighbour ids and edge directions into arrays.

    The `first` metric is the pivot: the account with the most two-hop paths within a single partition.
    """

    def route_edges(src, dst):
        directions = np.repeat(np.array([AHEAD, BEHIND], np.int8), len(src))
        return partitioner.deal(
            HELD,
            *reduce_by_pair(
                np.concatenate([src, dst]),
                np.concatenate([dst, src]),
                directions,
                merge=np.bitwise_or,
            ),
        )

    def build_partition(partition_id, inbox):
        nodes, neighbours, directions = reduce_by_pair(
            *inbox.whole(HELD, 3), merge=np.bitwise_or
        )
        starts = find_run_starts(nodes)
        out_degrees, in_degrees = (
            np.add.reduceat(directions & direction > 0, starts, dtype=float)
            for direction in (AHEAD, BEHIND)
        )
        ids = nodes[starts]
        path_counts = out_degrees * in_degrees
        payload = seal(
            [ids, np.diff(starts, append=len(nodes)), neighbours, directions]
        )
        yield [partition_id], [payload], [len(ids)], [ids[path_counts.argmax()]], [
            path_counts.max()
        ]

    with freeing_shuffles(edges.sparkSession):
        adjacency = meet(
            partitioner,
            build_partition,
            pack_by_partition(edges, route_edges),
            schema=_ADJACENCY_SCHEMA,
        )
        return materialize(
            adjacency, ids="sum(accounts)", first="max_by(busiest, paths)"
        )


def _search_forward_backward(
    adjacency: CachedPartitions,
    partitioner: SkewPartitioner,
    pivot: DataFrame,
    num_accounts: int,
) -> MaterializedTable:
    """Search forward and backward from `pivot`. The result's HELD rows contain each partition's reachability marks."""

    def expand_frontier(partition_id, inbox, ids, lengths, neighbours, directions):
        (previous_marks,) = next(inbox.chunks(HELD), [np.zeros(len(ids), np.int8)])
        marks = previous_marks.copy()
        for reached_ids, received_marks in inbox.chunks(PASSING):
            positions, found = search_sorted_ids(ids, reached_ids)
            for direction in (AHEAD, BEHIND):
                marks[positions[found & (received_marks & direction > 0)]] |= direction
        frontier = np.flatnonzero(marks != previous_marks)
        edge_indices = concat_ranges(
            (np.cumsum(lengths) - lengths)[frontier], lengths[frontier]
        )
        outgoing_marks = (
            np.repeat((marks ^ previous_marks)[frontier], lengths[frontier])
            & directions[edge_indices]
        )
        target_ids = neighbours[edge_indices[outgoing_marks > 0]]
        outgoing_marks = outgoing_marks[outgoing_marks > 0]
        order = np.argsort(target_ids)
        messages = partitioner.deal(
            PASSING,
            *reduce_sorted_by_key(
                target_ids[order], outgoing_marks[order], np.bitwise_or
            ),
        )
        partition_ids, sides, columns = zip((partition_id, HELD, [marks]), *messages)
        yield partition_ids, sides, list(map(seal, columns)), [
            float(len(frontier)) if side == HELD else 0.0 for side in sides
        ]

    initial_messages = pack_by_partition(
        pivot,
        lambda ids: partitioner.deal(PASSING, ids, np.full(len(ids), BOTH, np.int8)),
    )
    state = keep(adjacency.meet(expand_frontier, initial_messages, _MESSAGE_SCHEMA))
    for _ in range(MAX_CORE_SEARCH_STEPS):
        min_frontier_size = min(
            state.metrics["figure"], MIN_FRONTIER_FRACTION * num_accounts
        )
        state = keep(
            adjacency.meet(expand_frontier, state.frame, _MESSAGE_SCHEMA), state
        )
        if state.metrics["figure"] < min_frontier_size:
            break
    return state


def _collect_marked_accounts(
    adjacency: CachedPartitions, partitioner: SkewPartitioner, marks: DataFrame
) -> MaterializedTable:
    """Return each `id` with its `marks`. The `inside` metric is the core's size and `stand_in` is its representative."""

    def emit_marks(partition_id, inbox, ids, *adjacency_arrays):
        yield ids, *inbox.whole(HELD, 1), partitioner.is_hot(ids)

    account_marks = adjacency.meet(
        emit_marks, marks, "id BIGINT, marks TINYINT, split BOOLEAN"
    )
    count_exprs = {
        "inside": f"count_if(marks = {BOTH} AND NOT split)",
        "lanes": "count_if(split)",
    }
    table = materialize(
        account_marks, stand_in=f"min(IF(marks = {BOTH}, id, NULL))", **count_exprs
    )
    if not table.metrics["lanes"]:
        return table
    # Deduplicate hot accounts, which are emitted once per salt bucket.
    hot_accounts = materialize(
        table.frame.where("split").distinct(), inside=f"count_if(marks = {BOTH})"
    )
    metrics = {
        **table.metrics,
        "inside": table.metrics["inside"] + hot_accounts.metrics["inside"],
    }
    num_rows = table.rows - table.metrics["lanes"] + hot_accounts.rows
    return MaterializedTable(
        table.frame.where("NOT split").union(hot_accounts.frame),
        num_rows,
        metrics=metrics,
    )


def _contract_edges(
    adjacency: CachedPartitions,
    partitioner: SkewPartitioner,
    marks: DataFrame,
    representative_id: int,
) -> DataFrame:
    """Return the distinct edges with an endpoint outside the core, replacing core endpoints with `representative_id`."""

    def send_non_core_ids(partition_id, inbox, ids, lengths, neighbours, directions):
        is_non_core = np.repeat(inbox.whole(HELD, 1)[0] != BOTH, lengths)
        messages = partitioner.pinpoint(
            neighbours[is_non_core],
            directions[is_non_core],
            np.repeat(ids, lengths)[is_non_core],
        )
        if rows := [
            (target_partition, side, seal(columns), 0.0)
            for target_partition, side, columns in messages
        ]:
            yield zip(*rows)

    def relabel_edges(partition_id, inbox, ids, *adjacency_arrays):
        (local_marks,) = inbox.whole(HELD, 1)
        for receiver_ids, directions, non_core_ids in inbox.chunks(PINPOINTED):
            is_core = local_marks[np.searchsorted(ids, receiver_ids)] == BOTH
            mapped_ids = np.where(is_core, representative_id, receiver_ids)
            is_outgoing = directions & AHEAD > 0
            is_incoming_from_core = (directions & BEHIND > 0) & is_core
            yield non_core_ids[is_outgoing], mapped_ids[is_outgoing]
            yield mapped_ids[is_incoming_from_core], non_core_ids[is_incoming_from_core]

    non_core_messages = adjacency.meet(send_non_core_ids, marks, _MESSAGE_SCHEMA)
    return adjacency.meet(
        relabel_edges, marks.union(non_core_messages), "src BIGINT, dst BIGINT"
    ).distinct()
