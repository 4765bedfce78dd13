"""A bucketed adjacency index for looking up follow edges by account without a full table scan."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from edgeflow.functions.routing import build_messages, reduce_by_pair
from edgeflow.functions.rows import explode_rows_sql
from edgeflow.plans import sizing
from edgeflow.plans.parcels import (
    find_new_pairs,
    build_partition_grid,
    meet,
    pack_by_partition,
)
from edgeflow.plans.scratch import MaterializedTable
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import EDGE_SCHEMA


class FollowIndex:
    """Distinct follow edges (src, dst), indexed by both endpoints and versioned by `KeyedTable`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"account BIGINT, outgoing BOOLEAN, {EDGE_SCHEMA}"
        self._table = KeyedTable(spark, path, schema, bucket_by=["account", "outgoing"])

    def exists(self) -> bool:
        return self._table.exists()

    def add(self, follows_df: DataFrame, version: int | None = None) -> None:
        """Deduplicate and append edges, which must not be in the index yet. The input is evaluated several times."""
        endpoints_sql = explode_rows_sql(
            "account, outgoing, other", "src, true, dst", "dst, false, src"
        )
        num_entries = 2 * follows_df.count()
        entries_df = follows_df.selectExpr(endpoints_sql).select(
            self._table.bucket_among(num_entries).alias("bucket"), "*"
        )
        grid = build_partition_grid(
            MaterializedTable(entries_df, num_entries),
            part_rows=sizing.MAX_IN_MEMORY_ROWS,
        )

        def route_entries(buckets, accounts, outgoing, neighbours):
            for direction in (0, 1):
                _, neighbour, bucket = deduplicated = reduce_by_pair(
                    *(
                        column[outgoing == direction]
                        for column in (accounts, neighbours, buckets)
                    )
                )
                yield from build_messages(
                    grid.cells(bucket, neighbour, neighbour), direction, *deduplicated
                )

        def build_index_rows(partition_id, messages):
            for direction in (0, 1):
                account, neighbour = reduce_by_pair(*messages.whole(direction, 3)[:2])
                yield account, np.full(len(account), bool(direction)), *(
                    (account, neighbour) if direction else (neighbour, account)
                )

        self._table.upsert(
            meet(
                grid,
                build_index_rows,
                pack_by_partition(entries_df, route_entries),
                schema=self._table.schema,
            ),
            version,
            gathered=num_entries,
        )

    def missing(
        self, pairs: MaterializedTable, before: int | None = None
    ) -> MaterializedTable:
        """Return the distinct `pairs` (src, dst) that are not in the index."""
        existing_entries = self._table.near(
            pairs.select("src AS account", "true AS outgoing", "dst"), before
        )
        return find_new_pairs(pairs, existing_entries.where("outgoing"))

    def around(self, pairs: MaterializedTable, before: int | None = None) -> DataFrame:
        """Return the edges that could close a cycle with a pair: out-edges of its dst and in-edges of its src."""
        lookup_keys = self._ends(pairs)
        return (
            self._table.read(
                before, touching=lookup_keys.view(lookup_keys.frame.distinct())
            )
            .select("src", "dst")
            .distinct()
        )

    def sides(
        self, pairs: MaterializedTable, before: int | None = None
    ) -> tuple[MaterializedTable, MaterializedTable]:
        """Return the out-edges and in-edges of `around` without a shuffle. Both may include unrelated edges."""
        entries = self._table.near(self._ends(pairs), before)
        return entries.where("outgoing").select("src", "dst"), entries.where(
            "NOT outgoing"
        ).select("src", "dst")

    @staticmethod
    def _ends(pairs: MaterializedTable) -> MaterializedTable:
        return pairs.select(
            explode_rows_sql("account, outgoing", "dst, true", "src, false"),
            rows=2 * pairs.rows,
        )
