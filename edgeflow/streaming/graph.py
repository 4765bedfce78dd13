"""Streaming path and cycle counts over incoming edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.operators.edges import drop_null_endpoints, compute_degrees
from edgeflow.operators.triangles import count_triples_per_node
from edgeflow.plans.blocks import keep
from edgeflow.plans.scratch import materialize
from edgeflow.sources import folders
from edgeflow.sources.follow_index import FollowIndex
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import EDGE_SCHEMA
from edgeflow.streaming.runner import StreamJob


class PathCountStream(StreamJob):
    """Maintain counts of edges, accounts and two-hop paths from a stream of edges.

    The number of paths through an account is its in-degree times its out-degree, so only the
    accounts in a batch affect the total.
    """

    def updates(self) -> DataFrame:
        return drop_null_endpoints(self.rows(EDGE_SCHEMA))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_degrees = self.hold(compute_degrees(batch_df))
        old_degrees = self._degrees.read(
            before=batch_id, touching=batch_degrees.select("id")
        ).toDF("id", "old_in", "old_out")
        new_degrees = materialize(
            batch_degrees.frame.join(old_degrees, "id", "left").selectExpr(
                "id",
                "in_degree + coalesce(old_in, 0) AS in_degree",
                "out_degree + coalesce(old_out, 0) AS out_degree",
                "old_in",
                "old_out",
            )
        )
        deltas = new_degrees.frame.selectExpr(
            "out_degree - coalesce(old_out, 0)",
            "bigint(old_out IS NULL)",
            "in_degree * out_degree - coalesce(old_in * old_out, 0)",
        )
        self._degrees.upsert(new_degrees.frame, batch_id)
        self._totals.replace(
            self._summed(self._totals.read(before=batch_id).union(deltas)), batch_id
        )

    def result(self) -> DataFrame:
        return self._summed(self._totals.read())

    @staticmethod
    def _summed(totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in totals.columns)
        )

    @property
    def _degrees(self) -> KeyedTable:
        return self.table(
            "degrees",
            "id BIGINT, in_degree BIGINT, out_degree BIGINT",
            "id",
            bucket_by=["id"],
        )

    @property
    def _totals(self) -> KeyedTable:
        return self.table("totals", "edges BIGINT, accounts BIGINT, paths BIGINT")


class CycleCountStream(StreamJob):
    """Maintain each account's count of directed 3-cycles from a stream of edges.

    Each cycle is counted in the batch that adds its last edge, so only new edges are searched.
    """

    def updates(self) -> DataFrame:
        return drop_null_endpoints(self.rows(EDGE_SCHEMA))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_edges = self._edges.missing(
            self.hold(batch_df.where("src <> dst")), before=batch_id
        )
        if not new_edges.rows:
            return
        join_sides = self._edges.sides(new_edges, before=batch_id)
        search = CycleSearch(
            *(
                side.view(side.frame.union(new_edges.frame), side.rows + new_edges.rows)
                for side in join_sides
            )
        )
        deltas = keep(
            count_triples_per_node(search.cycles_through(new_edges), "cycles").toDF(
                "user_id", "cycles"
            )
        )
        counts = self._counts.read(
            before=batch_id, touching=deltas.select("user_id")
        ).union(deltas.frame)
        self._counts.upsert(
            counts.groupBy("user_id").agg(F.expr("sum(cycles) AS cycles")), batch_id
        )
        self._edges.add(new_edges.frame, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _edges(self) -> FollowIndex:
        return FollowIndex(self.spark, folders.join_path(self.output, "edges"))

    @property
    def _counts(self) -> KeyedTable:
        return self.table(
            "counts", "user_id BIGINT, cycles BIGINT", "user_id", bucket_by=["user_id"]
        )
