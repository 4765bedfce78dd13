"""Per-account closure and clustering coefficients, and the directed triad census."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.triangles import UndirectedGraph, count_triples_per_node

# Open triad types, counted at the center account from its one-way followers (i), one-way
# followees (o) and mutual edges (m).
OPEN_TRIADS = {
    "021D": "o * (o - 1) DIV 2",
    "021U": "i * (i - 1) DIV 2",
    "021C": "i * o",
    "111D": "m * i",
    "111U": "m * o",
    "201": "m * (m - 1) DIV 2",
}

# Closed triad types, mapped to the open type that each of their three corners is counted as.
CLOSED_TRIADS = {
    "030T": ("021D", "021U", "021C"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("111D", "111U", "201"),
    "300": ("201", "201", "201"),
}


def cycle_closure(graph: UndirectedGraph) -> DataFrame:
    """Return the two-hop `paths` through each account, the `cycles` they close and their ratio, `closure`."""
    return (
        graph.accounts.frame.join(
            count_triples_per_node(graph.cycles(), "closed"), "id", "left"
        )
        .selectExpr(
            "id AS user_id",
            "followers * followees - mutuals AS paths",
            "coalesce(closed, 0) AS cycles",
        )
        .selectExpr("*", "try_divide(cycles, paths) AS closure")
    )


def clustering_coefficients(graph: UndirectedGraph) -> DataFrame:
    """Return each account's local clustering coefficient: the fraction of its neighbour pairs that are adjacent."""
    return (
        graph.accounts.frame.join(
            count_triples_per_node(graph.triangles(), "closed"), "id", "left"
        )
        .selectExpr("id AS user_id", "neighbours", "coalesce(closed, 0) AS triangles")
        .selectExpr(
            "*",
            "IF(neighbours = 1, 0D, 2D * triangles / neighbours / (neighbours - 1)) AS coefficient",
        )
    )


def triad_census(graph: UndirectedGraph) -> DataFrame:
    """Count connected triples of accounts by triad type.

    Only triangles are enumerated. A hub can have billions of open triads, so those are counted from
    degrees, and the triangle corners included in that count are then subtracted.
    """
    degrees = graph.accounts.frame.selectExpr(
        "followers - mutuals AS i", "followees - mutuals AS o", "mutuals AS m"
    )
    open_counts = degrees.selectExpr(
        *(f"{count_sql} AS `{name}`" for name, count_sql in OPEN_TRIADS.items())
    )

    # Encode each edge's direction around the triangle: 1 for forward, -1 for backward, 0 for mutual.
    directions = graph.triangles().selectExpr(
        "int(ab > 0) - int(ba > 0) AS x",
        "int(bc > 0) - int(cb > 0) AS y",
        "int(ca > 0) - int(ac > 0) AS z",
    )
    patterns = directions.selectExpr("""CASE abs(x) + abs(y) + abs(z)
               WHEN 0 THEN '300'
               WHEN 1 THEN '210'
               WHEN 3 THEN IF(abs(x + y + z) = 3, '030C', '030T')
               ELSE CASE WHEN x + y + z <> 0 THEN '120C'
                         WHEN greatest(x - z, y - x, z - y) = 2 THEN '120D'
                         ELSE '120U' END
           END AS pattern""")
    closed_counts = patterns.selectExpr(
        *(f"bigint(pattern = '{name}') AS `{name}`" for name in CLOSED_TRIADS)
    )

    def build_total_sql(name: str) -> str:
        overcounted = [
            closed_type
            for closed_type, corner_types in CLOSED_TRIADS.items()
            for corner in corner_types
            if corner == name
        ]
        return " - ".join(
            f"coalesce(sum(`{pattern}`), 0)" for pattern in [name, *overcounted]
        )

    row_exprs = (
        f"'{name}', {build_total_sql(name)}" for name in OPEN_TRIADS | CLOSED_TRIADS
    )
    counts = open_counts.unionByName(closed_counts, allowMissingColumns=True)
    return counts.selectExpr(explode_rows_sql("triad_type, triads", *row_exprs))
