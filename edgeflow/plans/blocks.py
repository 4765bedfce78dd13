"""Block-partitioned message passing over the edges of a graph, using arrays.

Nodes are hashed into blocks of bounded size, and a node's local index is its position among its
block's sorted ids. Each iteration joins a block's values to its cached edges and shuffles one message
of arrays to each destination block. This is a sparse block matrix product, and needs no row per edge.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeflow.functions.packed import (
    serialize_arrays,
    rebatch_columns,
    load,
    downcast_counts,
    pack_partitions,
    find_run_starts,
    concat_payloads,
)
from edgeflow.plans import sizing
from edgeflow.plans.scratch import MaterializedTable, freeing_shuffles, materialize

# Approximate maximum number of edges and nodes per block.
BLOCK_ROWS = 1_000_000
# The larger limit that fits in a task when each node sends a single scalar.
SCALAR_BLOCK_ROWS = 3_000_000
# Number of edges a task processes at a time when sending messages.
CHUNK_EDGES = 2**16
# Wide values are sent in column slices, so that a block receives about this many bytes per pass.
MESSAGE_BUFFER_BYTES = 48 * 1024**2

_BLOCK_SCHEMA = "block INT, arrays BINARY"
_MESSAGE_SCHEMA = "part INT, arrays BINARY"
_STATE_SCHEMA = f"{_BLOCK_SCHEMA}, offers BINARY, figure DOUBLE"


class BlockPartitionedGraph:
    """A graph of `edges` (src, dst, ...) and `nodes` (id, ...), cached by source block for iterative use.

    A block with very many edges, such as one containing a hub, is split into several partitions. The `nodes`
    attribute holds the packed node columns. Set `single_number` if each node sends only a scalar, to get
    fewer, larger blocks divided evenly among the cores. Use as a context manager to release the cache.
    """

    def __init__(
        self,
        edges: MaterializedTable,
        nodes: MaterializedTable,
        single_number: bool = False,
    ):
        total_rows = edges.rows + nodes.rows
        parallelism = min(
            sizing.choose_num_partitions(edges.spark, total_rows),
            edges.spark.sparkContext.defaultParallelism,
        )
        if single_number:
            self._count = parallelism * max(
                1, math.ceil(total_rows / (parallelism * SCALAR_BLOCK_ROWS))
            )
        else:
            self._count = max(parallelism, math.ceil(total_rows / BLOCK_ROWS))
        self._block_rows = max(total_rows / self._count, 1)
        self.nodes = keep(self.pack(nodes.frame)).frame
        self._stride, self._firsts, dst_offsets = self._measure(edges, nodes)
        self._stored = keep(self._by_sender(self._addressed(edges.frame, dst_offsets)))
        self._edges = self._stored.frame.repartitionById(self._firsts[-1], "part")
        # Spark only uses a cache's partitioning once the cache has been populated.
        self._edges.persist().count()

    def __enter__(self) -> BlockPartitionedGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist and delete the stored edges. All methods except `send` remain usable."""
        self._edges.unpersist()
        self._stored.discard()

    def slices(self, columns: int, bytes_per_value: float) -> list[slice]:
        """Split `columns` value columns into slices small enough to send along all edges in one pass."""
        num_passes = math.ceil(
            columns
            / max(MESSAGE_BUFFER_BYTES // (self._block_rows * bytes_per_value), 1)
        )
        return [
            slice(columns * i // num_passes, columns * (i + 1) // num_passes)
            for i in range(num_passes)
        ]

    def pack(self, nodes: DataFrame) -> DataFrame:
        """Pack node rows (id, ...) into each block's `arrays`: one array per column, ordered by local index."""

        def pack_block(key, rows):
            rows = rows.drop_columns("block").sort_by("id")
            payload = serialize_arrays(
                column.to_numpy().copy() for column in rows.columns
            )
            return pa.table(
                {"block": pa.array([key[0].as_py()], pa.int32()), "arrays": [payload]}
            )

        partitioned_df = nodes.withColumn(
            "block", F.expr(self._block("id"))
        ).repartitionById(self._count, "block")
        return partitioned_df.groupBy("block").applyInArrow(pack_block, _BLOCK_SCHEMA)

    def send(
        self, state: DataFrame, message_fn: Callable[..., Iterator[tuple]]
    ) -> DataFrame:
        """Return the messages sent by the blocks with non-null `offers` (outgoing values).

        `message_fn(edges, offers)` receives a chunk of edges as arrays (source local index, destination, extra
        columns), sorted by destination. It yields arrays (destination, values...), also sorted by destination.
        """
        stride, chunk_size = self._stride, CHUNK_EDGES

        def encode_messages(dst, *values):
            blocks, local_indices = np.divmod(dst, stride)
            starts = find_run_starts(blocks)
            deltas = np.diff(local_indices, prepend=0)
            deltas[starts] = local_indices[starts]
            spans = itertools.starmap(slice, itertools.pairwise([*starts, len(blocks)]))
            payloads = [
                serialize_arrays(
                    (downcast_counts(deltas[span]), *(value[span] for value in values))
                )
                for span in spans
            ]
            return pa.record_batch(
                {"block": blocks[starts].astype(np.int32), "arrays": payloads}
            )

        def generate_messages(batches):
            for batch in batches:
                for edges, outgoing in zip(
                    map(load, batch["edges"]), map(load, batch["offers"])
                ):
                    for start in range(0, len(edges[0]), chunk_size):
                        src, dst, *edge_attrs = (
                            column[start : start + chunk_size] for column in edges
                        )
                        edge_chunk = (
                            src.astype(np.int64),
                            dst.astype(np.int64),
                            *edge_attrs,
                        )
                        yield from (
                            encode_messages(*message)
                            for message in message_fn(edge_chunk, outgoing)
                            if len(message[0])
                        )

        outgoing_df = self._to_parts(
            state.where("offers IS NOT NULL"), "offers", self._firsts
        )
        joined_df = self._edges.join(outgoing_df.hint("shuffle_hash"), "part")
        return joined_df.select("edges", "offers").mapInArrow(
            generate_messages, _BLOCK_SCHEMA
        )

    def combine(
        self,
        update_fn: Callable[..., tuple],
        *tables: DataFrame,
        letters: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each block's state (arrays, offers, figure) by applying `update_fn` to its `arrays` from each table.

        If messages are passed as `letters`, `update_fn` also receives, as its last argument, an iterator
        over the arrays (local indices, values...) sent to the block.
        """
        num_tables = len(tables)
        has_messages = letters is not None
        schema = _ddl_to_arrow_schema(_STATE_SCHEMA)

        def decode_payload(payload):
            deltas, *values = load(payload)
            return np.cumsum(deltas, dtype=np.int64), *values

        def update_block(key, rows):
            payloads = [
                rows["arrays"][int(i)]
                for i in np.argsort(rows["side"].to_numpy(), kind="stable")
            ]
            message_args = (
                [map(decode_payload, payloads[num_tables:])] if has_messages else []
            )
            arrays, outgoing, metric = update_fn(
                *map(load, payloads[:num_tables]), *message_args
            )
            return pa.table(
                [
                    [key[0].as_py()],
                    [serialize_arrays(arrays)],
                    [serialize_arrays(outgoing)],
                    [float(metric)],
                ],
                schema=schema,
            )

        union_df = tables[0].selectExpr("block", "arrays", "0 AS side")
        for side, table in enumerate(
            [*tables[1:], *([letters] if has_messages else [])], start=1
        ):
            union_df = union_df.union(table.selectExpr("block", "arrays", str(side)))
        return (
            union_df.repartitionById(self._count, "block")
            .groupBy("block")
            .applyInArrow(update_block, _STATE_SCHEMA)
        )

    def _block(self, column: str) -> str:
        return f"int(pmod(xxhash64({column}), {self._count}))"

    def _measure(
        self, edges: MaterializedTable, nodes: MaterializedTable
    ) -> tuple[int, list[int], list[int]]:
        """Return the maximum node count per block, and the blocks' partition offsets for outgoing and incoming edges."""
        endpoints = edges.frame.selectExpr("posexplode(array(src, dst)) AS (side, id)")
        counts = (
            endpoints.union(nodes.frame.selectExpr("2", "id"))
            .groupBy("side", F.expr(self._block("id")))
            .count()
        )
        sizes = np.ones((3, self._count), np.int64)
        for side, block, size in counts.collect():
            sizes[side, block] = size
        partitions_per_block = np.maximum(
            np.rint(sizes[:2] / self._block_rows), 1
        ).astype(int)
        src_offsets, dst_offsets = (
            [0, *end_offsets]
            for end_offsets in partitions_per_block.cumsum(axis=1).tolist()
        )
        return int(sizes[2].max()), src_offsets, dst_offsets

    def _to_parts(
        self, table: DataFrame, column: str, offsets: Sequence[int]
    ) -> DataFrame:
        """Replicate a column of each block to all of that block's partitions."""
        offsets_sql = f"array({', '.join(map(str, offsets))})"
        replicated_df = table.selectExpr(
            f"explode(sequence({offsets_sql}[block], {offsets_sql}[block + 1] - 1)) AS part",
            column,
        )
        return replicated_df.repartitionById(offsets[-1], "part")

    def _part(self, endpoint_col: str, offsets: Sequence[int]) -> str:
        """Return a SQL expression that assigns an edge to one of the partitions of its endpoint's block."""
        offsets_sql = f"array({', '.join(map(str, offsets))})"
        block_sql = self._block(endpoint_col)
        return f"int({offsets_sql}[{block_sql}] + pmod(xxhash64(src, dst), {offsets_sql}[{block_sql} + 1] - {offsets_sql}[{block_sql}]))"

    def _beside_ids(
        self,
        edges: DataFrame,
        offsets: Sequence[int],
        partition_fn: Callable,
        columns: str,
    ) -> DataFrame:
        """Call `partition_fn` with each partition's id, its block's node ids, and the arrays of its packed `edges`."""
        schema = _ddl_to_arrow_schema(columns)

        def process_partition(key, packed_edges, packed_nodes):
            if not len(packed_edges):
                return schema.empty_table()
            return partition_fn(
                key[0].as_py(),
                load(packed_nodes["arrays"][0])[0],
                *concat_payloads(packed_edges["arrays"]),
            )

        grouped_edges = edges.repartitionById(offsets[-1], "part").groupBy("part")
        return grouped_edges.cogroup(
            self._to_parts(self.nodes, "arrays", offsets).groupBy("part")
        ).applyInArrow(process_partition, columns)

    def _addressed(self, edges: DataFrame, dst_offsets: Sequence[int]) -> DataFrame:
        """Pack edges by source partition, replacing each dst with an address that encodes its block and local index."""
        stride = self._stride
        partition_to_block = np.repeat(np.arange(self._count), np.diff(dst_offsets))
        batch_rows = BLOCK_ROWS

        def pack_edges(batches):
            for columns in rebatch_columns(batches, batch_rows):
                yield from pack_partitions(*columns).to_batches()

        def encode_destinations(
            partition_id, node_ids, src_partitions, src, dst, *edge_attrs
        ):
            order = np.argsort(dst)
            addresses = partition_to_block[partition_id] * stride + np.searchsorted(
                node_ids, dst[order]
            )
            return pack_partitions(
                src_partitions[order],
                src[order],
                addresses,
                *(column[order] for column in edge_attrs),
            )

        partition_exprs = (
            f"{self._part('dst', dst_offsets)} AS entering",
            f"{self._part('src', self._firsts)} AS leaving",
        )
        return self._beside_ids(
            edges.selectExpr(*partition_exprs, "*").mapInArrow(
                pack_edges, _MESSAGE_SCHEMA
            ),
            dst_offsets,
            encode_destinations,
            _MESSAGE_SCHEMA,
        )

    def _by_sender(self, edges: DataFrame) -> DataFrame:
        def compress_edges(partition_id, node_ids, src, dst, *edge_attrs):
            local_indices = np.searchsorted(node_ids, src)
            order = np.argsort(dst, kind="stable")
            payload = serialize_arrays(
                column[order]
                for column in (
                    downcast_counts(local_indices),
                    downcast_counts(dst),
                    *edge_attrs,
                )
            )
            return pa.table(
                {"part": pa.array([partition_id], pa.int32()), "edges": [payload]}
            )

        return self._beside_ids(
            edges, self._firsts, compress_edges, "part INT, edges BINARY"
        )


def keep(
    df: DataFrame, *stale_tables: MaterializedTable, dense: bool = False
) -> MaterializedTable:
    """Materialize `df`, then delete its shuffle files and the `stale_tables`.

    If `df` has a `figure` column, its sum is recorded as a metric.
    """
    metrics = {"figure": "coalesce(sum(figure), 0D)"} if "figure" in df.columns else {}
    with freeing_shuffles(df.sparkSession):
        table = materialize(df, dense=dense, **metrics)
    for stale_table in stale_tables:
        stale_table.discard()
    return table


def select_messages(state: DataFrame) -> DataFrame:
    """Select each block's outgoing values (`offers`) as its `arrays` column."""
    return state.selectExpr("block", "offers AS arrays")


def transform(table: DataFrame, update_fn: Callable[[tuple], tuple]) -> DataFrame:
    """Like `BlockPartitionedGraph.combine`, but for a single table, which needs no shuffle."""
    schema = _ddl_to_arrow_schema(_STATE_SCHEMA)

    def update_blocks(batches):
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["arrays"]):
                arrays, outgoing, metric = update_fn(load(payload))
                yield pa.record_batch(
                    [
                        [block],
                        [serialize_arrays(arrays)],
                        [serialize_arrays(outgoing)],
                        [float(metric)],
                    ],
                    schema=schema,
                )

    return table.select("block", "arrays").mapInArrow(update_blocks, _STATE_SCHEMA)


def unpack_blocks(table: DataFrame, columns: str) -> DataFrame:
    """Unpack each block's leading `arrays` into rows with the DDL schema `columns`. A matrix becomes an array column."""
    schema = _ddl_to_arrow_schema(columns)

    def to_arrow_array(values):
        if values.ndim == 1:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values.shape[1], values.ravel()
        )

    def unpack_batches(batches):
        for batch in batches:
            for arrays in map(load, batch["arrays"]):
                arrow_columns = [
                    to_arrow_array(values).cast(field.type)
                    for values, field in zip(arrays, schema)
                ]
                yield pa.record_batch(arrow_columns, schema=schema)

    return table.select("arrays").mapInArrow(unpack_batches, columns)


@functools.cache
def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))
