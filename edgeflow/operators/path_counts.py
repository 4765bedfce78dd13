"""Count two-hop paths for every pair of accounts without shuffling a row per path or per pair.

Both hops are co-partitioned once by their middle node. Each middle node's end nodes are then sent as a
single adjacency list to every task that holds one of its start nodes, and expanded into pairs there in chunks.
A skewed start node with very many paths is salted across tasks by end node.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.packed import concat_ranges, find_run_starts
from edgeflow.functions.routing import (
    CHUNK_ROWS,
    HELD,
    PASSING,
    SkewPartitioner,
    PartitionReader,
    group_by_partition,
    encode_ids,
    expand,
    search_sorted_ids,
    reduce_by_pair,
    override_values,
    chunk_slices,
    seal,
    find_row_ranges,
)
from edgeflow.plans import sizing
from edgeflow.plans.blocks import keep
from edgeflow.plans.parcels import (
    build_partition_grid,
    meet,
    pack_by_partition,
    map_packed_partitions,
    count_hot_key_rows,
)
from edgeflow.plans.scratch import MaterializedTable

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of paths counted by one task.
PATHS_PER_TASK = 8_000_000
# Bit flag for a pair that is also directly connected by a first-hop edge.
DIRECT = 1


class EndpointPairs(NamedTuple):
    """Sorted path endpoint pairs (a, c) for a batch of `accounts`. A salted start node has only some of its pairs here."""

    accounts: np.ndarray
    # Number of each account's first-hop edges assigned to this task.
    steps: np.ndarray
    # Index into `accounts` of each pair's start node.
    owner: np.ndarray
    # First-hop columns from a onward, and second-hop columns from c onward.
    starts: list[np.ndarray]
    ends: list[np.ndarray]
    paths: np.ndarray
    # Sum of 1 / out-degree over each pair's middle nodes.
    chance: np.ndarray
    marks: np.ndarray


class PathCounts:
    """Counts the `paths` formed by joining `first` (a, b) to `second` (b, c). Duplicate rows count once.

    Extra columns must be integers that depend only on a in `first`, and only on c in `second`.
    """

    def __init__(self, first: MaterializedTable, second: MaterializedTable):
        first = first.select("b", "a", *first.frame.drop("a", "b").columns)
        second = second.select("b", "c", *second.frame.drop("b", "c").columns)
        self._second = second
        self._widths = widths = len(first.frame.columns), len(second.frame.columns)
        self._middles = partitioner = build_partition_grid(first, second)

        def build_partition(partition_id, reader):
            first_hops = reduce_by_pair(*reader.whole(HELD, widths[0]))
            second_hops = reduce_by_pair(*reader.whole(PASSING, widths[1]))
            yield [seal(first_hops + second_hops)], [
                float(find_row_ranges(second_hops[0], first_hops[0])[1].sum())
            ]

        first_messages = pack_by_partition(
            first.frame,
            lambda *columns: partitioner.deal(HELD, *reduce_by_pair(*columns)),
        )
        second_messages = pack_by_partition(
            second.frame,
            lambda *columns: partitioner.deal(PASSING, *reduce_by_pair(*columns)),
        )
        self._table = keep(
            meet(
                partitioner,
                build_partition,
                first_messages,
                second_messages,
                schema="arrays BINARY, figure DOUBLE",
            )
        )
        self.paths = int(self._table.metrics["figure"])

    @property
    def split_starts(self) -> np.ndarray:
        """Sorted ids of the few hot start nodes whose pairs are salted across multiple tasks."""
        return self._starts.hot

    def discard(self) -> None:
        self._table.discard()

    def reduce(
        self,
        reducer: Callable[[EndpointPairs], Iterator],
        schema: str,
        flags_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `reducer`, which yields column arrays, to all pairs. `flags_df` (a, c, bits) sets flags besides DIRECT."""
        partitioner, (first_width, second_width), hot_middles = (
            self._starts,
            self._widths,
            self._middles.hot,
        )
        hot_out_degrees = count_hot_key_rows(
            self._second.frame.select("b", "c").distinct(), "b", hot_middles
        )

        def route_by_start(*columns):
            (middles, *starts), (second_middles, *ends) = (
                columns[:first_width],
                columns[first_width:],
            )
            yield from partitioner.deal(
                HELD, starts[0], middles, np.full_like(middles, DIRECT)
            )
            (offsets, lengths), is_hot = find_row_ranges(
                second_middles, middles
            ), partitioner.is_hot(starts[0])
            first_hops = [
                override_values(lengths, middles, hot_middles, hot_out_degrees),
                *starts,
            ]
            rows = np.flatnonzero((lengths > 0) & ~is_hot)
            partition_ids = partitioner.cells(starts[0][rows], rows, rows)
            yield from _lists(
                partition_ids,
                offsets[rows],
                lengths[rows],
                [column[rows] for column in first_hops],
                ends,
            )
            for rows, entries in expand(offsets, lengths * is_hot):
                partition_ids = partitioner.cells(
                    starts[0][rows], ends[0][entries], rows
                )
                yield from _lists(
                    partition_ids,
                    entries,
                    np.ones_like(rows),
                    [column[rows] for column in first_hops],
                    ends,
                )

        def reduce_partition(partition_id, reader):
            for pairs in _pairs(reader, first_width - 1, second_width - 1):
                yield from reducer(pairs)

        def route_flags(*columns):
            return partitioner.deal(
                HELD, *reduce_by_pair(*columns, merge=np.bitwise_or)
            )

        flag_messages = (
            [] if flags_df is None else [pack_by_partition(flags_df, route_flags)]
        )
        return meet(
            partitioner,
            reduce_partition,
            map_packed_partitions(self._table, route_by_start),
            *flag_messages,
            schema=schema,
        )

    @cached_property
    def _starts(self) -> SkewPartitioner:
        """Partitioner for start nodes. Skew detection omits partial sums too small to total over half a salt bucket."""
        first_width = self._widths[0]
        base_partitions = self._middles.count
        total_partitions = self._middles.parts
        avg_partition_rows = (self.paths + self._second.rows) // base_partitions
        capacity = max(
            sizing.get_min_salt_bucket_rows(self._table.spark),
            min(CHUNK_ROWS, avg_partition_rows),
        )

        def find_hot_candidates(*columns):
            starts = columns[1]
            work = 1 + find_row_ranges(columns[first_width], columns[0])[1]
            starts, _, work = reduce_by_pair(
                starts, np.zeros_like(starts), work, merge=np.add
            )
            is_candidate = work > capacity / (2 * total_partitions)
            yield starts[is_candidate], work[is_candidate]

        partial_sums = map_packed_partitions(
            self._table, find_hot_candidates, "a BIGINT, work BIGINT"
        ).groupBy("a")
        upper_bounds = partial_sums.agg(
            F.expr(f"sum(work) + {capacity // 2} AS work"), F.lit(0)
        )
        hot_keys = upper_bounds.where(f"work > {3 * capacity // 2}").collect()
        return SkewPartitioner(
            max(base_partitions, math.ceil(self.paths / PATHS_PER_TASK)),
            capacity,
            map(tuple, hot_keys),
        )


def _lists(
    partition_ids: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    first_hops: list,
    ends: list,
) -> Iterator[tuple]:
    """Yield one message per partition with its `first_hops` (out-degree, a, ...) and the deduplicated ranges of `ends`."""
    for partition_id, rows in group_by_partition(partition_ids):
        run_starts = find_run_starts(offsets[rows])
        list_rows = rows[run_starts]
        entries = concat_ranges(offsets[list_rows], lengths[list_rows])
        list_metadata = (
            np.diff(run_starts, append=len(rows)),
            lengths[list_rows],
            first_hops[0][list_rows] - lengths[list_rows],
        )
        yield partition_id, PASSING, [
            *list_metadata,
            *(column[rows] for column in first_hops[1:]),
            *(column[entries] for column in ends),
        ]


def _pairs(
    reader: PartitionReader, start_width: int, end_width: int
) -> Iterator[EndpointPairs]:
    flag_starts, flag_ends, flag_bits = reduce_by_pair(
        *reader.whole(HELD, 3), merge=np.bitwise_or
    )
    starts_per_list, lengths, remote_lengths, *columns = reader.whole(
        PASSING, 3 + start_width + end_width
    )
    order, ends = np.argsort(columns[0]), columns[start_width:]
    starts = [column[order] for column in columns[:start_width]]
    list_idx = np.arange(len(starts_per_list)).repeat(starts_per_list)[order]
    offsets = np.cumsum(lengths) - lengths
    inverse_degrees = 1 / (lengths + remote_lengths)

    accounts = np.union1d(
        flag_starts[find_run_starts(flag_starts)], starts[0][find_run_starts(starts[0])]
    )
    account_idx = np.searchsorted(accounts, starts[0])
    flag_account_idx = np.searchsorted(accounts, flag_starts)
    end_codes, code_bound = encode_ids(
        np.concatenate([ends[0], flag_ends]), len(accounts)
    )
    flag_keys = flag_account_idx * code_bound + end_codes[len(ends[0]) :]
    first_hop_counts = np.bincount(
        flag_account_idx[flag_bits & DIRECT > 0], minlength=len(accounts)
    )

    # Each path occupies several arrays, so count it as four rows when sizing chunks.
    for chunk in chunk_slices(
        4 * np.bincount(account_idx, lengths[list_idx], len(accounts))
    ):
        rows = np.arange(*np.searchsorted(account_idx, [chunk.start, chunk.stop]))
        entries = concat_ranges(offsets[list_idx[rows]], lengths[list_idx[rows]])
        rows = np.repeat(rows, lengths[list_idx[rows]])
        keys = account_idx[rows] * code_bound + end_codes[entries]
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        inverse_degree_sums = np.add.reduceat(
            inverse_degrees[list_idx[rows[order]]], run_starts
        )
        unique_idx = order[run_starts]

        flag_slice = slice(
            *np.searchsorted(flag_account_idx, [chunk.start, chunk.stop])
        )
        flags, (positions, found) = np.zeros_like(unique_idx), search_sorted_ids(
            keys[unique_idx], flag_keys[flag_slice]
        )
        flags[positions[found]] = flag_bits[flag_slice][found]
        rows, entries, path_counts = (
            rows[unique_idx],
            entries[unique_idx],
            np.diff(run_starts, append=len(keys)),
        )
        endpoint_columns = [column[rows] for column in starts], [
            column[entries] for column in ends
        ]
        yield EndpointPairs(
            accounts[chunk],
            first_hop_counts[chunk],
            account_idx[rows] - chunk.start,
            *endpoint_columns,
            path_counts,
            inverse_degree_sums,
            flags,
        )
