"""Find the triangles and directed cycles of a graph without enumerating its two-hop paths.

Each undirected edge is stored under its lower-degree endpoint, so with m edges no adjacency list
exceeds about sqrt(2m) entries, whatever the node's degree. Each triangle is then found exactly once
by intersecting the adjacency lists of its two lowest-degree nodes (Chiba and Nishizeki, 1985).
Duplicate rows are first aggregated into edge counts, and every counting mode is a sum over those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.edges import aggregate_undirected_edges
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import attach

# Nodes up to this degree are ordered by id alone. This keeps them out of the degree lookup
# table, so it can be broadcast for far larger graphs.
LOW_DEGREE_THRESHOLD = 24

# Weight of a closed walk a -> b -> c -> a, given the counts ab, bc and ca of its edges.
DUPLICATE_WEIGHT_EXPRS = {
    "every_step": "ab * bc * ca",
    "first_step": "ab",
    "none": "1L",
}

_CYCLE_COLUMNS = "a, b, c, ab, bc, ca"


class UndirectedGraph:
    """An edge list aggregated into undirected edges, shared by the triangle-based metrics."""

    def __init__(self, edges: DataFrame):
        self._folded = materialize(
            aggregate_undirected_edges(edges),
            loops="count_if(lo = hi)",
            mutual="count_if(up > 0 AND down > 0)",
        )
        self.ties = self._folded.where("lo < hi")

    @cached_property
    def accounts(self) -> MaterializedTable:
        """Distinct `neighbours`, `followers`, `followees` and `mutuals` counts per `id` with a non-loop edge."""
        degrees_df = (
            self._ends(self.ties.frame)
            .groupBy("id")
            .agg(
                F.expr("count(1) AS neighbours"),
                F.expr("count_if(incoming > 0) AS followers"),
                F.expr("count_if(outgoing > 0) AS followees"),
            )
        )
        degrees = materialize(
            degrees_df, busy=f"count_if(neighbours > {LOW_DEGREE_THRESHOLD})"
        )
        return degrees.select("*", "followers + followees - neighbours AS mutuals")

    def triangles(self) -> DataFrame:
        """Return each undirected triangle (a, b, c) once, with its edge counts ab, ba, bc, cb, ac and ca."""
        # Adjacency lists are in degree order and c ranks above b, so c comes after b in a's list.
        suffix_exprs = (
            f"slice({name}, at + 2, size(ids)) AS a_{name}"
            for name in ("ids", "sent", "received")
        )
        a_adjacency = (
            self._lists.select("*", "posexplode(ids) AS (at, b)", rows=self.ties.rows)
            .where("at + 1 < size(ids)")
            .select("a", "b", "sent[at] AS ab", "received[at] AS ba", *suffix_exprs)
        )
        b_adjacency = self._lists.select(
            "a AS b", "ids AS b_ids", "sent AS b_sent", "received AS b_received"
        )
        return (
            attach(a_adjacency, b_adjacency)
            .selectExpr("*", "explode(array_intersect(b_ids, a_ids)) AS c")
            .selectExpr(
                "*",
                "int(array_position(a_ids, c)) - 1 AS at_a",
                "int(array_position(b_ids, c)) - 1 AS at_b",
            )
            .selectExpr("*", "a_sent[at_a] AS ac", "a_received[at_a] AS ca")
            .selectExpr(
                "a",
                "b",
                "c",
                "ab",
                "ba",
                "b_sent[at_b] AS bc",
                "b_received[at_b] AS cb",
                "ac",
                "ca",
            )
        )

    def cycles(self) -> DataFrame:
        """Return each directed three-node cycle a -> b -> c -> a once, with its edge counts ab, bc and ca."""
        both_directions_expr = explode_rows_sql(
            _CYCLE_COLUMNS, "a, b, c, ab, bc, ca", "a, c, b, ac, cb, ba"
        )
        return (
            self.triangles()
            .selectExpr(both_directions_expr)
            .where("least(ab, bc, ca) > 0")
        )

    def closed_walks(self) -> DataFrame:
        """Return each ordered triple with edges a -> b -> c -> a. The nodes need not be distinct."""
        self_loops = self._folded.where(
            "lo = hi", rows=self._folded.metrics["loops"]
        ).select("lo AS id", "up AS loop")
        walks = self.cycles()
        if self_loops.rows:
            mutual_edges = self._folded.where("up > 0 AND down > 0")
            endpoints = mutual_edges.view(
                self._ends(mutual_edges.frame), rows=2 * self._folded.metrics["mutual"]
            )
            walks = walks.union(
                attach(endpoints, self_loops).select(
                    "id", "id", "other", "loop", "outgoing", "incoming"
                )
            )
        rotations = walks.selectExpr(
            explode_rows_sql(
                _CYCLE_COLUMNS,
                _CYCLE_COLUMNS,
                "b, c, a, bc, ca, ab",
                "c, a, b, ca, ab, bc",
            )
        )
        return rotations.union(
            self_loops.frame.select("id", "id", "id", "loop", "loop", "loop")
        )

    def count_closed_walks(
        self, repeats: str = "every_step", distinct_ends: bool = False
    ) -> DataFrame:
        """Count closed walks as `triangles`. A three-node cycle counts three times, once per rotation.

        `repeats` selects where duplicate edges are counted: at "every_step", at the "first_step" only,
        or at "none". `distinct_ends` excludes walks with a = c.
        """
        if repeats not in DUPLICATE_WEIGHT_EXPRS:
            raise ValueError(
                f"repeats must be one of {tuple(DUPLICATE_WEIGHT_EXPRS)}, not {repeats!r}"
            )
        walks = self.closed_walks().where("a <> c" if distinct_ends else "true")
        return walks.selectExpr(
            f"coalesce(sum({DUPLICATE_WEIGHT_EXPRS[repeats]}), 0) AS triangles"
        )

    def count_every_way(self) -> DataFrame:
        """Count `triangles` for every combination of `repeats` and `distinct_ends` in one pass."""
        row_exprs = (
            f"'{repeats}', {distinct_ends}, coalesce(sum(IF({distinct_ends} AND a = c, 0, {weight})), 0)"
            for repeats, weight in DUPLICATE_WEIGHT_EXPRS.items()
            for distinct_ends in (False, True)
        )
        return self.closed_walks().selectExpr(
            explode_rows_sql("repeats, distinct_ends, triangles", *row_exprs)
        )

    def count_through_sets(self) -> DataFrame:
        """Count two-hop `paths` and `triangles`, counting duplicate edges at the first step only."""
        path_counts = (
            self._ends(self._folded.frame)
            .groupBy("id")
            .agg(F.expr("sum(incoming) * count_if(outgoing > 0) AS paths"))
            .selectExpr("paths", "0L AS triangles")
        )
        return path_counts.union(
            self.closed_walks().selectExpr("0L", DUPLICATE_WEIGHT_EXPRS["first_step"])
        ).selectExpr(
            "coalesce(sum(paths), 0) AS paths",
            "coalesce(sum(triangles), 0) AS triangles",
        )

    def count_rotations_and_cycles(self) -> DataFrame:
        """Count closed walks over raw rows (`rotations`) and distinct three-node `cycles` in one pass."""
        return self.closed_walks().selectExpr(
            f"coalesce(sum({DUPLICATE_WEIGHT_EXPRS['every_step']}), 0) AS rotations",
            "count_if(a < b AND a < c AND b <> c) AS cycles",
        )

    @cached_property
    def _lists(self) -> MaterializedTable:
        """Adjacency list per node `a`: neighbour `ids` later in degree order, with `sent` and `received` edge counts."""
        high_degree_nodes = self.accounts.where(
            f"neighbours > {LOW_DEGREE_THRESHOLD}", rows=self.accounts.metrics["busy"]
        )
        edges_with_degrees = attach(
            self.ties,
            high_degree_nodes.select("id AS lo", "neighbours AS lo_load"),
            high_degree_nodes.select("id AS hi", "neighbours AS hi_load"),
            how="left",
        )
        oriented_edges = edges_with_degrees.fillna(0).selectExpr(
            "IF(lo_load <= hi_load, lo, hi) AS a",
            """IF(lo_load <= hi_load, struct(hi_load AS load, hi AS id, up AS sent, down AS received),
                                      struct(lo_load AS load, lo AS id, down AS sent, up AS received)) AS tie""",
        )
        # Lists are short and spread across partitions, so map-side aggregation would save nothing.
        adjacency_df = (
            oriented_edges.repartition("a")
            .groupBy("a")
            .agg(F.expr("sort_array(collect_list(tie)) AS ties"))
        )
        return materialize(
            adjacency_df.selectExpr(
                "a", "ties.id AS ids", "ties.sent AS sent", "ties.received AS received"
            )
        )

    @staticmethod
    def _ends(undirected_edges: DataFrame) -> DataFrame:
        return undirected_edges.selectExpr(
            explode_rows_sql(
                "id, other, outgoing, incoming", "lo, hi, up, down", "hi, lo, down, up"
            )
        )


def canonicalize_cycles(cycles: DataFrame) -> DataFrame:
    """Rotate each cycle (a, b, c) so that it starts at its smallest id."""
    return cycles.selectExpr(
        "least(a, b, c) AS a",
        "CASE least(a, b, c) WHEN a THEN b WHEN b THEN c ELSE a END AS b",
        "CASE least(a, b, c) WHEN a THEN c WHEN b THEN a ELSE b END AS c",
    )


def count_triples_per_node(triples: DataFrame, count_col: str) -> DataFrame:
    """Count the triples (a, b, c) that contain each `id`, in a column named by `count_col`."""
    return (
        triples.selectExpr("explode(array(a, b, c)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias(count_col))
    )
