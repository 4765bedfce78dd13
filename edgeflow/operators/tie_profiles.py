"""Per-account neighbourhood features: degrees, neighbour popularity and triangle counts.

Every account sends its follower count and load (a degree bucket) to its neighbours. The load orients each
edge, so every triangle is found exactly once, from its lowest-load vertex (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.packed import find_run_starts
from edgeflow.functions.routing import (
    HELD,
    PASSING,
    PINPOINTED,
    build_messages,
    isin_pairs,
    expand,
    reduce_by_pair,
    override_values,
    find_row_ranges,
)
from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.plans.parcels import (
    build_partition_grid,
    meet,
    pack_by_partition,
    count_hot_key_rows,
)
from edgeflow.plans.scratch import MaterializedTable

_FOLLOWS, _FOLLOWED = 1, 2
# An account's load is the bit length of its neighbour count, or this value for hot keys salted across tasks.
_MAX_LOAD = 64
_SUM_COLUMN_TYPES = {
    "neighbours": "BIGINT",
    "followers": "BIGINT",
    "followees": "BIGINT",
    "fame": "DOUBLE",
    "triangles": "BIGINT",
}


def compute_neighbourhood_features(edges: DataFrame) -> DataFrame:
    """Count the distinct `neighbours`, `followers`, `followees`, `mutuals` and `triangles` of each non-isolated `id`.

    `fame` is the mean of log(1 + followers) over the account's neighbours.
    """
    valid_edges = drop_null_endpoints(edges).where("src <> dst")
    symmetric_edges = valid_edges.selectExpr(
        explode_rows_sql(
            "id, other, ways", f"src, dst, {_FOLLOWS}", f"dst, src, {_FOLLOWED}"
        )
    )
    adjacency = MaterializedTable(symmetric_edges, 2 * valid_edges.count())
    partitioner = build_partition_grid(adjacency.where("false", rows=0), adjacency)
    hot_follower_counts = count_hot_key_rows(
        valid_edges.distinct(), "dst", partitioner.hot
    )

    def compute_run_stats(ids):
        offsets = find_run_starts(ids)
        degrees = np.diff(offsets, append=len(ids))
        return (
            offsets,
            degrees,
            np.repeat(
                np.where(
                    partitioner.is_hot(ids[offsets]), _MAX_LOAD, np.frexp(degrees)[1]
                ),
                degrees,
            ),
        )

    def send_node_stats(partition_id, reader):
        ids, neighbour_ids, directions = reduce_by_pair(
            *reader.whole(PASSING, 3), merge=np.bitwise_or
        )
        offsets, degrees, loads = compute_run_stats(ids)
        follower_counts = override_values(
            np.add.reduceat(directions // _FOLLOWED, offsets),
            ids[offsets],
            partitioner.hot,
            hot_follower_counts,
        )
        # Only hot keys can outrank a hot key, so they all use salt 0 to keep its oriented adjacency list in one bucket.
        salts = np.where(loads == _MAX_LOAD, 0, ids)
        payload = 4 * loads + directions, np.repeat(follower_counts, degrees)
        return build_messages(
            partitioner.cells(neighbour_ids, salts, salts),
            PASSING,
            neighbour_ids,
            ids,
            *payload,
        )

    def generate_wedges(partition_id, reader):
        ids, neighbour_ids, packed_stats, follower_counts = reduce_by_pair(
            *reader.whole(PASSING, 4)
        )
        (offsets, degrees, loads), (neighbour_loads, neighbour_directions) = (
            compute_run_stats(ids),
            np.divmod(packed_stats, 4),
        )
        contributions = (
            neighbour_directions & _FOLLOWS,
            neighbour_directions // _FOLLOWED,
            np.log1p(follower_counts),
        )
        yield partition_id, PINPOINTED, [
            ids[offsets],
            degrees,
            *(np.add.reduceat(values, offsets) for values in contributions),
        ]

        oriented_idx = np.flatnonzero(
            (neighbour_loads > loads)
            | (neighbour_loads == loads) & (neighbour_ids > ids)
        )
        sort_keys = np.repeat(offsets, degrees) * (_MAX_LOAD + 1) + neighbour_loads
        oriented_idx = oriented_idx[np.argsort(sort_keys[oriented_idx], kind="stable")]
        ids = ids[oriented_idx]
        neighbour_ids = neighbour_ids[oriented_idx]
        yield from partitioner.deal(HELD, ids, neighbour_ids)
        next_idx = np.arange(1, len(ids) + 1)
        for rows, entries in expand(
            next_idx, np.add(*find_row_ranges(ids, ids)) - next_idx
        ):
            yield from partitioner.deal(
                PASSING, neighbour_ids[rows], ids[rows], neighbour_ids[entries]
            )

    def count_triangles(partition_id, reader):
        oriented_edges = reader.whole(HELD, 2)
        for b, a, c in reader.chunks(PASSING):
            is_closed = isin_pairs(oriented_edges, b, c)
            vertices, triangle_counts = np.unique(
                np.concatenate([a[is_closed], b[is_closed], c[is_closed]]),
                return_counts=True,
            )
            yield vertices, *[np.zeros_like(vertices)] * 4, triangle_counts
        for partial_sums in reader.chunks(PINPOINTED):
            yield *partial_sums, np.zeros_like(partial_sums[0])

    messages = pack_by_partition(
        symmetric_edges,
        lambda *columns: partitioner.deal(
            PASSING, *reduce_by_pair(*columns, merge=np.bitwise_or)
        ),
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"id": "BIGINT", **_SUM_COLUMN_TYPES}.items()
    )
    return (
        meet(
            partitioner,
            count_triangles,
            meet(
                partitioner,
                generate_wedges,
                meet(partitioner, send_node_stats, messages),
            ),
            schema=schema,
        )
        .groupBy("id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
        .withColumns(
            {
                "fame": F.expr("fame / neighbours"),
                "mutuals": F.expr("followers + followees - neighbours"),
            }
        )
    )
