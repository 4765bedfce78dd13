"""Stable sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each shard is scored with a hash of the record key and the shard id, scaled by the shard's weight, and
the record goes to the highest-scoring shard. Scores do not depend on which other shards exist, so
adding a shard only moves records into it, and retiring a shard only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.draws import uniform
from edgeflow.plans import sizing
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, materialize

ShardSpec = int | Sequence[float]

# Using several buckets per task reduces skew from hash partitioning.
PARTS_PER_TASK = 8
_PARTITION_KEY = ["shard", "part"]


def shard_for_key(key: Column | str, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard id for each key.

    `shards` is either a shard count or one weight per shard, where 0 retires that shard. Keys are
    hashed as strings, so assignments survive a change of column type. Null is a valid key.
    """
    weights = _resolve_shard_weights(shards)
    active_shard_ids = F.lit(
        [shard_id for shard_id, weight in enumerate(weights) if weight]
    )
    key_hash = _hash_key(key, seed)

    def score_shard(shard_id: Column) -> Column:
        score = F.ln(uniform(key_hash, shard_id)) / F.get(F.lit(weights), shard_id)
        return F.struct(score.alias("amount"), shard_id.alias("shard"))

    return F.array_max(F.transform(active_shard_ids, score_shard))["shard"]


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a zero-based contiguous index within that shard.

    Slots are ordered by key hash, which randomizes the row order within each shard. The leading bits
    of the hash split a shard into buckets (`part`), which are counted from the keys alone and numbered
    in parallel, so the full rows are shuffled only once.

    Rows with equal keys, including null, share a shard and get consecutive slots in an order determined
    by their content. Duplicate rows each get their own slot. Null, empty and long texts pass through
    unchanged. Empty input produces empty output, and existing `shard` or `slot` columns are
    replaced.
    """
    shard = shard_for_key(key, shards, seed)
    key_hash = _hash_key(key, seed)
    buckets_per_shard = (
        PARTS_PER_TASK
        * sizing.get_shuffle_partitions(records.sparkSession)
        // len(_resolve_shard_weights(shards))
    )
    bucket = F.shiftright(key_hash, 64 - max(1, buckets_per_shard.bit_length()))
    bucketed_df = records.drop("shard", "slot").select(
        shard.alias("shard"),
        bucket.alias("part"),
        key_hash.alias("draw"),
        F.struct("*").alias("row"),
    )
    first_slot_expr = (
        "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS first_slot"
    )
    bucket_sizes = materialize(
        bucketed_df.groupBy(*_PARTITION_KEY).count().selectExpr("*", first_slot_expr),
        records="coalesce(sum(count), 0)",
    )

    # `origin` lets large groups of duplicate rows be numbered in ranges. Their relative order cannot affect the output.
    tie_breakers = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "origin": F.spark_partition_id(),
    }
    sortable_table = MaterializedTable(
        bucketed_df.withColumns(tie_breakers), bucket_sizes.metrics["records"]
    )
    numbered_df = add_row_numbers(
        sortable_table, _PARTITION_KEY, ["draw", *tie_breakers]
    ).join(bucket_sizes.build_side(), _PARTITION_KEY)
    return numbered_df.select(
        "row.*", "shard", F.expr("first_slot + position - 1 AS slot")
    )


def write_shards(
    records: DataFrame,
    output_path: str,
    shards: ShardSpec,
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Reading a shard's files by name gives `slot` order."""
    sharded_df = assign_shards(records, shards, key, seed)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _resolve_shard_weights(shards: ShardSpec) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    return weights


def _hash_key(key: Column | str, seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), (F.col(key) if isinstance(key, str) else key).cast("string")
    )
