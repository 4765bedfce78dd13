"""Find the 3-cycles through given probe edges without enumerating all cycles in the graph."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame

from edgeflow.functions.routing import (
    HELD,
    PASSING,
    PINPOINTED,
    isin_pairs,
    expand,
    search_sorted_ids,
    reduce_by_pair,
    find_row_ranges,
)
from edgeflow.operators.triangles import canonicalize_cycles
from edgeflow.plans.parcels import build_partition_grid, meet, pack_by_partition
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Prefilter the graph when it has at least this many edges per probe.
FEW_PROBES_RATIO = 20
# Requesting the adjacency list of a probe's other endpoint costs about as much as sending this many ids.
REQUEST_COST = 2


class CycleSearch:
    """Finds the 3-cycles that probe edges would close in a graph of distinct follows (src, dst).

    If the probes' `incoming_edges` are passed separately, `graph` only needs to hold their outgoing edges.
    """

    def __init__(
        self, graph: MaterializedTable, incoming_edges: MaterializedTable | None = None
    ):
        self._followees = graph.select("src", "dst")
        self._followers = (incoming_edges or graph).select("dst", "src")

    @classmethod
    def around(cls, graph: MaterializedTable, probes: MaterializedTable) -> CycleSearch:
        """Create a search for one probe set. With few probes, a large graph is only scanned, not shuffled."""
        if probes.rows * FEW_PROBES_RATIO > graph.rows:
            return cls(graph)
        flagged_edges = attach(
            graph,
            probes.view(
                probes.frame.selectExpr("dst AS src", "true AS leaves_probe").distinct()
            ),
            probes.view(
                probes.frame.selectExpr("src AS dst", "true AS enters_probe").distinct()
            ),
            how="left",
        )
        return cls(
            materialize(
                flagged_edges.where("leaves_probe OR enters_probe").select("src", "dst")
            )
        )

    def closing_accounts(self, probes: MaterializedTable) -> DataFrame:
        """Return one row (src, dst, via) per distinct probe and account with edges dst -> via -> src.

        Each probe starts from the shorter of two adjacency lists, the followees of dst or the followers
        of src, so its cost is bounded by the lower-degree endpoint even for a hub. That list is shuffled
        in packed form to the other list's partition, and only the intersection is expanded into rows.
        """
        dst_grid = build_partition_grid(self._followees, probes.select("dst"))
        src_grid = build_partition_grid(self._followers, probes.select("src"))

        def count_out_degrees(accounts):
            accounts, out_degrees = np.unique(accounts, return_counts=True)
            return dst_grid.deal(HELD, accounts, np.zeros_like(accounts), out_degrees)

        def attach_out_degrees(partition_id, inbox):
            accounts, _, out_degrees = reduce_by_pair(
                *inbox.whole(HELD, 3), merge=np.add
            )
            for dst, src in inbox.chunks(PASSING):
                indices, found = search_sorted_ids(accounts, dst)
                yield from src_grid.deal(
                    PASSING, src[found], dst[found], out_degrees[indices[found]]
                )

        def send_or_request_lists(partition_id, inbox):
            accounts, followers = reduce_by_pair(*inbox.whole(HELD, 2))
            for src, dst, out_degrees in inbox.chunks(PASSING):
                starts, lengths = find_row_ranges(accounts, src)
                is_longer = (
                    src_grid.held_rows(src, lengths) > out_degrees + REQUEST_COST
                )
                # If a list is split across partitions, only the first split sends the request.
                should_request = is_longer & (
                    src_grid.cells(src, np.zeros_like(src), dst) == partition_id
                )
                yield from dst_grid.deal(
                    PASSING, dst[should_request], src[should_request]
                )
                for rows, entries in expand(starts, lengths * ~is_longer):
                    yield from dst_grid.pinpoint(
                        dst[rows], src[rows], followers[entries]
                    )

        def respond_and_intersect(partition_id, inbox):
            accounts, followees = adjacency = reduce_by_pair(*inbox.whole(HELD, 2))
            for dst, src in inbox.chunks(PASSING):
                for rows, entries in expand(*find_row_ranges(accounts, dst)):
                    yield from src_grid.pinpoint(
                        src[rows], dst[rows], followees[entries]
                    )
            for dst, src, via in inbox.chunks(PINPOINTED):
                is_closed = isin_pairs(adjacency, dst, via)
                yield from src_grid.pinpoint(
                    src[is_closed], dst[is_closed], via[is_closed]
                )

        def emit_cycles(partition_id, inbox):
            adjacency = inbox.whole(HELD, 2)
            for src, dst, via in inbox.chunks(PINPOINTED):
                is_closed = isin_pairs(adjacency, src, via)
                yield src[is_closed], dst[is_closed], via[is_closed]

        followees = pack_by_partition(
            self._followees.frame, functools.partial(dst_grid.deal, HELD)
        )
        followers = pack_by_partition(
            self._followers.frame, functools.partial(src_grid.deal, HELD)
        )
        packed_probes = pack_by_partition(
            probes.frame.select("dst", "src"), functools.partial(dst_grid.deal, PASSING)
        )
        probes_with_degrees = meet(
            dst_grid,
            attach_out_degrees,
            pack_by_partition(self._followees.frame.select("src"), count_out_degrees),
            packed_probes,
        )
        responses = meet(
            dst_grid,
            respond_and_intersect,
            followees,
            meet(src_grid, send_or_request_lists, followers, probes_with_degrees),
        )
        return meet(
            src_grid,
            emit_cycles,
            followers,
            responses,
            schema="src BIGINT, dst BIGINT, via BIGINT",
        )

    def cycles_through(self, edges: MaterializedTable) -> DataFrame:
        """Return each cycle (a, b, c), smallest id first, that uses at least one of the given graph `edges`."""
        return canonicalize_cycles(
            self.closing_accounts(edges).toDF("a", "b", "c")
        ).distinct()
