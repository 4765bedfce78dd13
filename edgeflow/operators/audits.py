"""Audit reports for edge data: data quality, snapshot diffs and the effect of max-id cutoffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.edges import (
    drop_null_endpoints,
    repartition_by_pair,
    select_account_ids,
)


def quality_report(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count null, duplicate and self-follow rows, rows with unknown ids, and accounts without edges.

    No join is needed: edges are aggregated by pair, unioned with `accounts` and
    aggregated by account, then summed into a single report row.
    """
    is_complete = "src IS NOT NULL AND dst IS NOT NULL"
    normalized_edges = repartition_by_pair(
        edges.selectExpr(
            f"IF({is_complete}, src, NULL) AS src",
            f"IF({is_complete}, dst, NULL) AS dst",
        )
    )
    pair_counts = normalized_edges.groupBy("src", "dst").count()
    endpoints = pair_counts.selectExpr(
        "posexplode(array(src, dst)) AS (side, id)", "count", "src = dst AS is_self"
    )
    per_account = (
        endpoints.unionByName(select_account_ids(accounts), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("sum(IF(side = 0, count, 0)) AS as_src"),
            F.expr("sum(IF(side = 1, count, 0)) AS as_dst"),
            F.expr("sum(IF(side = 0 AND is_self, count, 0)) AS as_both"),
            F.expr("count_if(side = 0) AS pairs"),
            F.expr("bool_or(side IS NULL) AS listed"),
        )
    )
    metric_exprs = {
        "total_rows": "as_src",
        "null_rows": "IF(id IS NULL, as_src, 0)",
        "self_follow_rows": "as_both",
        "repeated_rows": "IF(id IS NULL, 0, as_src - pairs)",
        "unknown_src_rows": "IF(id IS NULL OR listed, 0, as_src)",
        "unknown_dst_rows": "IF(id IS NULL OR listed, 0, as_dst)",
        "idle_accounts": "IF(as_src + as_dst = 0, 1, 0)",
    }
    return per_account.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def follower_diff(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Count the followers gained and lost by each account whose follower set differs between two snapshots."""
    return (
        drop_null_endpoints(old_edges)
        .selectExpr("*", "true AS old")
        .union(drop_null_endpoints(new_edges).selectExpr("*", "false"))
        .groupBy("src", "dst")
        .agg(F.expr("bool_or(old) AS in_old"), F.expr("bool_or(NOT old) AS in_new"))
        .groupBy(F.expr("dst AS user_id"))
        .agg(
            F.expr("count_if(in_old) AS old_followers"),
            F.expr("count_if(in_new) AS new_followers"),
            F.expr("count_if(NOT in_old) AS gained"),
            F.expr("count_if(NOT in_new) AS lost"),
        )
        .where("gained + lost > 0")
    )


def profile_max_id_cutoffs(edges: DataFrame, max_ids: Sequence[int]) -> DataFrame:
    """Count the edges, accounts and two-hop paths retained by each max-id cutoff, both inclusive and exclusive.

    All cutoffs are evaluated in one pass. Because they are nested, each edge is tagged with the
    tightest cutoff that retains it and counts toward that cutoff and all looser ones.
    """
    cutoffs = [
        (max_id, inclusive)
        for max_id in sorted(set(max_ids))
        for inclusive in (False, True)
    ]
    when_clauses = " ".join(
        f"WHEN greatest(src, dst) {'<=' if inclusive else '<'} {max_id:d} THEN {index}"
        for index, (max_id, inclusive) in enumerate(cutoffs)
    )
    endpoints = drop_null_endpoints(edges).selectExpr(
        f"CASE {when_clauses} END AS bound", "posexplode(array(src, dst)) AS (side, id)"
    )
    per_account = endpoints.groupBy("id").agg(
        *(
            F.expr(
                f"count_if(side = {side} AND bound <= {index}) AS {direction}_{index}"
            )
            for index in range(len(cutoffs))
            for side, direction in enumerate(("out", "in"))
        )
    )
    row_exprs = (
        f"""{max_id}L, {inclusive}, coalesce(sum(out_{index}), 0), count_if(out_{index} + in_{index} > 0),
            coalesce(sum(out_{index} * in_{index}), 0)"""
        for index, (max_id, inclusive) in enumerate(cutoffs)
    )
    return per_account.selectExpr(
        explode_rows_sql("max_id, inclusive, edges, accounts, paths", *row_exprs)
    )
