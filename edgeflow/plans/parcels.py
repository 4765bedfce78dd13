"""Joins on an id that shuffle rows as packed batches of compressed columns.

Shuffling two ids as a plain row costs about twice as much as in a sorted packed batch, and adjacency
lists pack even smaller. Every partition holds a bounded number of rows, so tasks do not spill.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeflow.functions.packed import rebatch_columns, find_run_starts
from edgeflow.functions.routing import (
    CHUNK_ROWS,
    HELD,
    PASSING,
    SkewPartitioner,
    PartitionReader,
    isin_pairs,
    reduce_by_pair,
    seal,
    decode_message,
)
from edgeflow.plans import sizing
from edgeflow.plans.blocks import keep
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import SAMPLED_ROWS_PER_SALT_BUCKET

# Approximate maximum number of rows per partition, counting both join sides.
ROWS_PER_PARTITION = 2_000_000
# Tasks emit packed output in Arrow record batches of about this size.
BATCH_BYTES = 2 * 1024**2

_PACKED_BATCH_SCHEMA = "part INT, side INT, arrays BINARY"

# A task yields result columns if run with an output schema, and otherwise batches (part, side, columns) to pack.
PartitionTask = Callable[..., Iterator[tuple]]


def build_partition_grid(
    *sides: MaterializedTable, part_rows: int = ROWS_PER_PARTITION
) -> SkewPartitioner:
    """Build a partitioner for a build side and an optional probe side. The first column of each is the join key.

    Hot keys are detected by sampling, which only affects row placement. There are at most about two per partition.
    """
    spark = sides[0].spark
    total_rows = sum(side.rows for side in sides)
    parallelism = min(
        sizing.choose_num_partitions(spark, total_rows),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(parallelism, math.ceil(total_rows / part_rows))
    capacity = max(
        sizing.get_min_salt_bucket_rows(spark), total_rows // (2 * num_partitions)
    )
    if total_rows <= 2 * capacity:
        return SkewPartitioner(num_partitions, capacity)
    key_dfs = (
        side.frame.selectExpr(f"{side.frame.columns[0]} AS id", f"{side_index} AS side")
        for side_index, side in enumerate(sides)
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / capacity)
    size_exprs = (
        F.expr(
            f"bigint(count_if(side = {side_index}) / {fraction}D) AS size{side_index}"
        )
        for side_index in (HELD, PASSING)
    )
    estimated_sizes = (
        functools.reduce(DataFrame.union, key_dfs)
        .sample(fraction, seed=0)
        .groupBy("id")
        .agg(*size_exprs)
    )
    return SkewPartitioner(
        num_partitions,
        capacity,
        map(tuple, estimated_sizes.where(f"size0 + size1 > {capacity}").collect()),
    )


def pack_by_partition(df: DataFrame, route_fn: PartitionTask) -> DataFrame:
    """Apply `route_fn` to each chunk of `df` and return the packed batches. All columns are read as non-null longs."""

    def route_batches(batches):
        for columns in rebatch_columns(batches, CHUNK_ROWS):
            yield from route_fn(*columns)

    return _map_in_arrow(
        df.select(*(F.col(name).cast("long") for name in df.columns)),
        route_batches,
        None,
    )


def meet(
    partitioner: SkewPartitioner,
    task: PartitionTask,
    *packed_dfs: DataFrame,
    schema: str | None = None,
) -> DataFrame:
    """Shuffle packed batches to their partitions and run `task(partition_id, reader)` on each non-empty partition."""

    def process_partitions(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
        )
        for partition_id, partition_rows in itertools.groupby(rows, lambda row: row[0]):
            yield from task(partition_id, PartitionReader(partition_rows))

    shuffled_df = functools.reduce(DataFrame.union, packed_dfs).repartitionById(
        partitioner.parts, "part"
    )
    return _map_in_arrow(
        shuffled_df.sortWithinPartitions("part", "side"), process_partitions, schema
    )


def map_packed_partitions(
    table: MaterializedTable, task: PartitionTask, schema: str | None = None
) -> DataFrame:
    """Decode the serialized `arrays` of each row of a table and run `task` on them, without a shuffle."""

    def process_payloads(batches):
        for batch in batches:
            for payload in batch["arrays"]:
                yield from task(*decode_message(payload))

    return _map_in_arrow(table.frame.select("arrays"), process_payloads, schema)


class CachedPartitions:
    """A table of serialized `arrays`, one row per partition (`part`), partitioned once and cached across iterations.

    Each iteration then shuffles only its own packed batches. Use as a context manager to release the cache and the table.
    """

    def __init__(self, partitioner: SkewPartitioner, table: MaterializedTable):
        self._parts = partitioner.parts
        self._table = table
        self._cached = table.frame.selectExpr(
            "part AS home", "arrays AS held"
        ).repartitionById(partitioner.parts, "home")
        # Spark only uses a cache's partitioning once the cache has been populated.
        self._cached.persist().count()

    def __enter__(self) -> CachedPartitions:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()
        self._table.discard()

    def meet(self, task: PartitionTask, packed_df: DataFrame, schema: str) -> DataFrame:
        """Cogroup the cached partitions with `packed_df` and run `task(partition_id, reader, *columns)` on each."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(key, cached, incoming):
            partition_id = key[0].as_py()
            sides = incoming["side"].to_pylist()
            results = [arrow_schema.empty_table()]
            rows = sorted(
                zip(itertools.repeat(partition_id), sides, incoming["arrays"]),
                key=lambda row: row[1],
            )
            for payload in cached["held"]:
                results += (
                    pa.table(list(columns), schema=arrow_schema)
                    for columns in task(
                        partition_id,
                        PartitionReader(iter(rows)),
                        *decode_message(payload),
                    )
                )
            return pa.concat_tables(results)

        shuffled_df = packed_df.select("part", "side", "arrays").repartitionById(
            self._parts, "part"
        )
        return (
            self._cached.groupBy("home")
            .cogroup(shuffled_df.groupBy("part"))
            .applyInArrow(process_partition, schema)
        )


def count_pairs(pairs: DataFrame, count_duplicates: bool = False) -> MaterializedTable:
    """Return each distinct pair of ids with its count (`copies`) and the sum of counts for its first id (`total`).

    Unless `count_duplicates` is set, every pair has a count of one.
    """
    (key_col, value_col), merge_fn = pairs.columns, (
        np.add if count_duplicates else np.maximum
    )
    partitioner = build_partition_grid(MaterializedTable(pairs, pairs.count()))

    def route_pairs(keys, values):
        return partitioner.deal(
            HELD, *reduce_by_pair(keys, values, np.ones_like(keys), merge=merge_fn)
        )

    def count_partition(partition_id, reader):
        keys, values, counts = reduce_by_pair(*reader.whole(HELD, 3), merge=merge_fn)
        starts = find_run_starts(keys)
        yield keys, values, counts, np.repeat(
            np.add.reduceat(counts, starts), np.diff(starts, append=len(keys))
        )

    schema = f"{key_col} BIGINT, {value_col} BIGINT, copies BIGINT, total BIGINT"
    pair_counts = keep(
        meet(
            partitioner,
            count_partition,
            pack_by_partition(pairs, route_pairs),
            schema=schema,
        ),
        dense=True,
    )
    if not len(partitioner.hot):
        return pair_counts
    hot_key_df = pair_counts.frame.where(F.col(key_col).isin(partitioner.hot.tolist()))
    hot_key_totals = materialize(
        hot_key_df.groupBy(key_col).agg(F.expr("sum(copies) AS all_lanes"))
    )
    joined_df = pair_counts.frame.join(
        F.broadcast(hot_key_totals.frame), key_col, "left"
    )
    return replace(
        pair_counts,
        frame=joined_df.selectExpr(
            key_col, value_col, "copies", "coalesce(all_lanes, total) AS total"
        ),
    )


def find_new_pairs(
    pairs: MaterializedTable, existing: MaterializedTable
) -> MaterializedTable:
    """Deduplicate `pairs` (src, dst) and anti-join them against `existing`, which must already be distinct."""
    pairs = pairs.select("src", "dst")
    existing = existing.select("src", "dst")
    partitioner = build_partition_grid(
        MaterializedTable(pairs.frame.union(existing.frame), pairs.rows + existing.rows)
    )

    def route_candidates(src, dst):
        return (
            (partition_id, PASSING, columns)
            for partition_id, _, columns in partitioner.deal(
                HELD, *reduce_by_pair(src, dst)
            )
        )

    def anti_join_partition(partition_id, reader):
        existing_pairs = reader.whole(HELD, 2)
        src, dst = reduce_by_pair(*reader.whole(PASSING, 2))
        is_new = ~isin_pairs(existing_pairs, src, dst)
        yield src[is_new], dst[is_new]

    packed_dfs = pack_by_partition(
        existing.frame, functools.partial(partitioner.deal, HELD)
    ), pack_by_partition(pairs.frame, route_candidates)
    return keep(
        meet(
            partitioner,
            anti_join_partition,
            *packed_dfs,
            schema="src BIGINT, dst BIGINT",
        ),
        dense=True,
    )


def count_hot_key_rows(df: DataFrame, column: str, hot_keys: np.ndarray) -> np.ndarray:
    """Return the exact row count in `column` for each of a partitioner's few `hot_keys`."""
    if not len(hot_keys):
        return np.zeros(0, np.int64)
    counts = dict(
        df.where(F.col(column).isin(hot_keys.tolist()))
        .groupBy(column)
        .count()
        .collect()
    )
    return np.array([counts.get(key, 0) for key in hot_keys.tolist()], np.int64)


def _map_in_arrow(df: DataFrame, task: PartitionTask, schema: str | None) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema or _PACKED_BATCH_SCHEMA))
    flush_bytes = BATCH_BYTES

    def emit_rows(batches):
        for columns in task(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches(2**16)

    def emit_packed_batches(batches):
        buffer, buffered_bytes = [], 0
        for partition_id, side, columns in task(batches):
            buffer.append((partition_id, side, seal(columns)))
            buffered_bytes += len(buffer[-1][2])
            if buffered_bytes >= flush_bytes:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(
        emit_rows if schema else emit_packed_batches, schema or _PACKED_BATCH_SCHEMA
    )
