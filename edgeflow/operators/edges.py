"""Clean, filter and reshape an edge list (src, dst), where src follows dst."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.plans import sizing
from edgeflow.plans.scratch import MaterializedTable
from edgeflow.plans.skew import SaltPlan


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint, keeping duplicates and self-loops."""
    return edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").where(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def follows(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges, excluding self-loops and null endpoints."""
    return drop_null_endpoints(edges).where("src <> dst").distinct()


def repartition_by_pair(edges: DataFrame) -> DataFrame:
    """Repartition by (src, dst) so that each deduplication task holds a bounded number of pairs.

    Skipped for small inputs, and when a pair is so skewed that it is better aggregated before the shuffle.
    """
    table = MaterializedTable(
        edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst"), edges.count()
    )
    if table.rows <= sizing.MAX_IN_MEMORY_ROWS or SaltPlan.measure(
        table, ["src", "dst"]
    ):
        return table.frame
    return table.frame.repartition(
        sizing.choose_in_memory_partitions(table.spark, table.rows), "src", "dst"
    )


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return one row per distinct (src, dst) pair, with its row count as `copies`."""
    return (
        drop_null_endpoints(edges)
        .groupBy("src", "dst")
        .agg(F.expr("count(1) AS copies"))
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def select_account_ids(accounts: DataFrame) -> DataFrame:
    """Select the non-null `user_id` values as `id`, keeping duplicates."""
    return accounts.selectExpr("bigint(user_id) AS id").where("id IS NOT NULL")


def within_max_id(max_id: int, inclusive: bool) -> Column:
    """Return a predicate for edges with both endpoints below `max_id`, or at most `max_id` if `inclusive`."""
    comparison = "<=" if inclusive else "<"
    return F.expr(f"src {comparison} {max_id:d} AND dst {comparison} {max_id:d}")


def incident_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, with side 'A' for the source and 'B' for the destination."""
    return drop_null_endpoints(edges).selectExpr(
        explode_rows_sql("user_id, side, other_id", "src, 'A', dst", "dst, 'B', src")
    )


def compute_degrees(edges: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Compute the `in_degree` and `out_degree` of every `id` in `edges` or `accounts`."""
    endpoints = drop_null_endpoints(edges).selectExpr(
        "posexplode(array(src, dst)) AS (side, id)"
    )
    if accounts is not None:
        endpoints = endpoints.unionByName(
            select_account_ids(accounts), allowMissingColumns=True
        )
    return endpoints.groupBy("id").agg(
        F.expr("count_if(side = 1) AS in_degree"),
        F.expr("count_if(side = 0) AS out_degree"),
    )


def aggregate_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row per unordered pair lo <= hi, with edge counts `up` (lo to hi) and `down` (hi to lo).

    A self-loop has lo = hi and counts towards `up`.
    """
    return (
        drop_null_endpoints(edges)
        .groupBy(F.expr("least(src, dst) AS lo"), F.expr("greatest(src, dst) AS hi"))
        .agg(
            F.expr("count_if(src <= dst) AS up"), F.expr("count_if(src > dst) AS down")
        )
    )


def ties(edges: DataFrame) -> DataFrame:
    """Return the undirected edges: each pair lo < hi connected by a follow in either direction."""
    return aggregate_undirected_edges(edges).where("lo < hi").select("lo", "hi")


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return each pair lo < hi of accounts that follow each other."""
    return (
        aggregate_undirected_edges(edges)
        .where("up > 0 AND down > 0")
        .select("lo", "hi")
    )
