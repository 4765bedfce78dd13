"""Two-hop paths a -> b -> c over raw edge rows, where duplicate edges multiply the number of paths."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.routing import (
    HELD,
    PINPOINTED,
    SkewPartitioner,
    build_messages,
    reduce_by_pair,
    lookup_pair_values,
)
from edgeflow.operators.edges import (
    drop_null_endpoints,
    compute_degrees,
    count_edge_copies,
)
from edgeflow.plans import sizing
from edgeflow.plans.parcels import ROWS_PER_PARTITION, meet, pack_by_partition
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import (
    SAMPLED_ROWS_PER_SALT_BUCKET,
    JOIN_STRATEGIES,
    attach,
    many_to_many_join,
)

# A closing edge with more copies than this causes too much join fan-out for a single task.
MAX_INLINE_COPIES = 16


def count_paths_per_account(edges: DataFrame) -> DataFrame:
    """Return each account's degrees and the number of two-hop paths through it."""
    return compute_degrees(edges).selectExpr(
        "id AS user_id",
        "in_degree",
        "out_degree",
        "in_degree * out_degree AS paths_through",
    )


def list_paths(
    edges: DataFrame, distinct_ends: bool = False, strategy: str = "auto"
) -> DataFrame:
    """Return one row (a, b, c) per ordered pair of edges a -> b, b -> c; `distinct_ends` requires a <> c.

    `strategy` is passed to `many_to_many_join`. Paths through a hot key are spread across tasks with any strategy.
    """
    # A materialized row id lets even duplicates of a single edge go to different tasks.
    indexed_edges = materialize(
        drop_null_endpoints(edges).selectExpr(
            "*", "monotonically_increasing_id() AS row"
        )
    )
    first_hops = indexed_edges.select("src AS a", "dst AS b", "row AS first_row")
    second_hops = indexed_edges.select("src AS b", "dst AS c", "row AS second_row")
    paths = many_to_many_join(first_hops, second_hops, strategy).select("a", "b", "c")
    return paths.where("a <> c") if distinct_ends else paths


def join_closing_edges(
    paths: DataFrame, edges: MaterializedTable, strategy: str = "auto"
) -> DataFrame:
    """Return each path (a, b, c) once per matching row c -> a in `edges`.

    Edges are broadcast when small enough, to avoid shuffling the much larger set of paths. Otherwise the
    composite join key (c, a) spreads a high-degree node's paths, and Spark's adaptive skew join splits any
    remaining skewed partitions. AQE only considers input size, so heavily duplicated edges are joined
    separately and balanced by output size.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    closing_edges = _count_closing_edges(edges)
    inline_edges = closing_edges.where(f"copies <= {MAX_INLINE_COPIES}")
    hinted_edges = (
        inline_edges.build_side()
        if strategy in ("auto", "broadcast")
        else inline_edges.frame.hint(strategy)
    )
    closed_paths = (
        paths.join(hinted_edges, ["c", "a"])
        .selectExpr("*", "explode(sequence(1, copies))")
        .select("a", "b", "c")
    )
    if not closing_edges.metrics["repeated"]:
        return closed_paths

    hot_keys = closing_edges.where(
        f"copies > {MAX_INLINE_COPIES}", rows=closing_edges.metrics["repeated"]
    ).select("c", "a")
    row_id_expr = "monotonically_increasing_id()"
    hot_paths = materialize(
        paths.join(hot_keys.build_side(), ["c", "a"], "semi").selectExpr(
            "*", f"{row_id_expr} AS path"
        )
    )
    hot_edges = materialize(
        attach(edges.select("src AS c", "dst AS a"), hot_keys).selectExpr(
            "*", f"{row_id_expr} AS copy"
        )
    )
    return closed_paths.union(
        many_to_many_join(hot_paths, hot_edges, strategy).select("a", "b", "c")
    )


def with_closing_edge_counts(paths: DataFrame, edges: MaterializedTable) -> DataFrame:
    """Return each path (a, b, c) once, with the number of rows c -> a in `edges` as `closing_lines`.

    Edges are broadcast when small enough. Otherwise paths are co-partitioned with their start node's incoming
    edges and shuffled as packed messages, in which paths sharing a first hop cost little more than their end ids.
    """
    if edges.select("src", "dst", "1L AS copies").fits_broadcast:
        joined = paths.join(
            _count_closing_edges(edges).build_side(), ["c", "a"], "left"
        )
        return joined.selectExpr("a", "b", "c", "coalesce(copies, 0) AS closing_lines")
    partitioner = _build_start_node_grid(edges.view(drop_null_endpoints(edges.frame)))

    def route_edges(starts, ends):
        return partitioner.deal(
            HELD, *reduce_by_pair(starts, ends, np.ones_like(starts), merge=np.add)
        )

    def route_paths(a, b, c):
        # A start node's paths may all share the same middle or end node, so salt on both.
        return build_messages(partitioner.cells(a, c, b + 31 * c), PINPOINTED, a, b, c)

    def lookup_closing_counts(partition_id, reader):
        *pairs, edge_counts = reduce_by_pair(*reader.whole(HELD, 3), merge=np.add)
        for a, b, c in reader.chunks(PINPOINTED):
            yield a, b, c, lookup_pair_values(pairs, edge_counts, a, c)

    messages = pack_by_partition(
        drop_null_endpoints(edges.frame).select("dst", "src"), route_edges
    ), pack_by_partition(paths.select("a", "b", "c"), route_paths)
    return meet(
        partitioner,
        lookup_closing_counts,
        *messages,
        schema="a BIGINT, b BIGINT, c BIGINT, closing_lines BIGINT",
    )


def _build_start_node_grid(edges: MaterializedTable) -> SkewPartitioner:
    """Build a partitioner for path start nodes, salting those with very many followers or paths.

    Both counts are estimated from a sample of second-hop edges, which affects only partitioning, not results.
    """
    spark = edges.spark
    min_partitions = math.ceil(edges.rows / sizing.MAX_IN_MEMORY_ROWS)
    sample_size = (
        SAMPLED_ROWS_PER_SALT_BUCKET
        * 2
        * max(min_partitions, sizing.get_shuffle_partitions(spark))
    )
    fraction = min(1.0, sample_size / max(edges.rows, 1))
    sampled_edges = materialize(edges.frame.sample(fraction, seed=0)).frame
    out_degrees = F.broadcast(sampled_edges.groupBy(F.expr("src AS dst")).count())
    path_counts = edges.frame.join(out_degrees, "dst").selectExpr(
        "src AS a", "0L AS held", "count AS passing"
    )
    estimate_exprs = (
        F.expr(f"bigint(sum({side}) / {fraction}D) AS {side}")
        for side in ("held", "passing")
    )
    estimated_sizes = (
        path_counts.union(sampled_edges.selectExpr("dst", "1L", "0L"))
        .groupBy("a")
        .agg(*estimate_exprs)
    )
    start_stats = materialize(estimated_sizes, work="coalesce(sum(held + passing), 0)")
    total_rows = start_stats.metrics["work"]
    num_partitions = max(
        min_partitions, sizing.choose_num_partitions(spark, total_rows)
    )
    salt_bucket_rows = max(
        sizing.get_min_salt_bucket_rows(spark), total_rows // (2 * num_partitions)
    )
    capacity = min(salt_bucket_rows, ROWS_PER_PARTITION)
    hot_keys = start_stats.frame.where(
        f"held > {capacity} OR passing > {salt_bucket_rows}"
    )
    return SkewPartitioner(num_partitions, capacity, map(tuple, hot_keys.collect()))


def _count_closing_edges(edges: MaterializedTable) -> MaterializedTable:
    return materialize(
        count_edge_copies(edges.frame).toDF("c", "a", "copies"),
        repeated=f"count_if(copies > {MAX_INLINE_COPIES})",
    )
