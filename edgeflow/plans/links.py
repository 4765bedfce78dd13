"""Iterative message passing over the edges of a graph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.plans import sizing
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import SaltPlan

# Losing an executor can force this many iterations to be recomputed. Planning time also grows quadratically with it.
CHECKPOINT_INTERVAL = 5
# Salting any source node adds a second shuffle per iteration, which does not pay off below this many minimum-size salt buckets.
SALT_BUCKET_THRESHOLD = 8


class PartitionedEdges:
    """Edges (src, dst, ...) partitioned by source once and cached across iterations.

    Each iteration then shuffles only the source nodes' values, never the edges. A source with very many
    edges is salted across several partitions. The cache is backed by the materialized edges, so losing an
    executor loses no data. Use as a context manager to release the cache.

    `extra_keys` are additional join keys between the edges and the source nodes.
    """

    def __init__(self, edges: MaterializedTable, *extra_keys: str):
        self._lanes = SaltPlan.measure(
            edges,
            [*extra_keys, "src"],
            SALT_BUCKET_THRESHOLD * sizing.get_min_salt_bucket_rows(edges.spark),
        )
        # With the session's shuffle partition count, one iteration's aggregates are already partitioned for the next.
        parallelism = min(
            sizing.get_shuffle_partitions(edges.spark),
            edges.spark.sparkContext.defaultParallelism,
        )
        self._partitions = max(
            parallelism, sizing.choose_num_partitions(edges.spark, edges.rows)
        )
        join_keys = self._lanes.join_keys
        self._edges = (
            self._lanes.spread(edges.frame)
            .repartition(self._partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        )
        # Spark only uses a cache's partitioning once the cache has been populated.
        self._edges.persist().isEmpty()

    def __enter__(self) -> PartitionedEdges:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._edges.unpersist()

    def send(self, source_nodes: MaterializedTable) -> DataFrame:
        """Return the outgoing edges of each source node (column `id`), joined with that node's other columns."""
        join_keys = self._lanes.join_keys
        values_df = self._lanes.replicate(
            source_nodes.frame.withColumnRenamed("id", "src")
        )
        strategy = sizing.choose_shuffle_join_strategy(
            source_nodes.size, self._partitions
        )
        # Without an explicit repartition, Spark may shuffle the edges instead of the values.
        return self._edges.join(
            values_df.repartition(self._partitions, *join_keys).hint(strategy),
            join_keys,
        )


def symmetrize_edges(
    undirected_edges: MaterializedTable, *columns: str
) -> MaterializedTable:
    """Return a view of undirected edges (lo, hi) as directed edges (src, dst) in both directions."""
    return undirected_edges.select(
        explode_rows_sql("src, dst", "lo, hi", "hi, lo"),
        *columns,
        rows=2 * undirected_edges.rows,
    )


def advance(
    state: MaterializedTable, frame: DataFrame, **metrics: str
) -> MaterializedTable:
    """Materialize `frame` as the next iteration's state and discard the previous `state`."""
    next_state = materialize(frame, **metrics)
    state.discard()
    return next_state


def repeat(
    step_fn: Callable[[MaterializedTable], DataFrame],
    state: MaterializedTable,
    num_iterations: int,
) -> MaterializedTable:
    """Apply `step_fn` repeatedly, materializing the state every `CHECKPOINT_INTERVAL` iterations and at the end.

    `step_fn` must read its input state only once and preserve its size.
    """
    for completed in range(0, num_iterations, CHECKPOINT_INTERVAL):
        pending_state = state
        for _ in range(min(CHECKPOINT_INTERVAL, num_iterations - completed)):
            pending_state = state.view(step_fn(pending_state))
        state = advance(state, pending_state.frame)
    return state
