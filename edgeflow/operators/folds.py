"""Custom aggregations by key, for folds that have no built-in Spark aggregate.

The caller's functions operate on Columns, so they run in the JVM. Prefer a built-in aggregate
where one exists: it needs one shuffle, whereas these need several.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeflow.plans.scratch import materialize

CombineFn = Callable[[Column, Column], Column]

FAN_IN = 16_384


def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    zero: Column,
    merge: CombineFn,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Fold each key's values into a `state` column.

    `zero` must be an identity element of the values' type; `merge` must be associative and commutative.
    """
    return aggregate_by_key(df, key, value, zero, merge, merge, fan_in)


def aggregate_by_key(
    df: DataFrame,
    key: str,
    value: str,
    zero: Column,
    add: CombineFn,
    combine: CombineFn,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Aggregate each non-null key's values into a `state` column.

    `add(state, value)` accumulates one value and `combine(state, state)` merges two partial states. The
    result must not depend on the order or grouping of the values, and `zero` must be an identity element.

    Collected lists are limited to roughly `fan_in` items. For a hot key with more rows than that, duplicate
    values are counted before the shuffle and the distinct values are reduced by tree aggregation.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    pairs = df.select(F.col(key).alias("key"), F.col(value).alias("value")).where(
        "key IS NOT NULL"
    )
    hot_keys = materialize(
        pairs.groupBy("key").count().where(f"count > {fan_in}"), most="max(count)"
    )
    if not hot_keys.fits_broadcast:
        return _tree_aggregate(
            pairs, hot_keys.metrics["most"] or 1, zero, add, combine, fan_in
        ).toDF(key, "state")

    # Wrap values in a struct because collect_list drops nulls.
    folded = F.aggregate(
        F.collect_list(F.struct("value")),
        zero,
        lambda state, item: add(state, item["value"]),
    )
    states = (
        pairs.join(hot_keys.build_side(), "key", "anti")
        .repartition("key")
        .groupBy("key")
        .agg(folded)
    )
    if hot_keys.rows:
        hot_pairs = pairs.join(hot_keys.build_side(), "key", "semi")
        states = states.union(
            _tree_aggregate(
                hot_pairs, hot_keys.metrics["most"], zero, add, combine, fan_in
            )
        )
    return states.toDF(key, "state")


def _tree_aggregate(
    pairs: DataFrame,
    max_rows_per_key: int,
    zero: Column,
    add: CombineFn,
    combine: CombineFn,
    fan_in: int,
) -> DataFrame:
    """Aggregate each key in a tree, dividing the number of branches by `fan_in` at each level."""
    combined = F.aggregate(F.collect_list("state"), zero, combine).alias("state")
    leaf_state = _combine_copies(
        add(zero, F.col("value")), F.col("count"), zero, combine
    ).alias("state")
    states = (
        pairs.groupBy("key", "value")
        .count()
        .select("key", F.xxhash64("value").alias("branch"), leaf_state)
    )
    num_branches = math.ceil(max_rows_per_key / fan_in)
    while num_branches > 1:
        states = states.groupBy(
            "key", F.expr(f"pmod(branch, {num_branches}) AS branch")
        ).agg(combined)
        num_branches = math.ceil(num_branches / fan_in)
    return states.groupBy("key").agg(combined)


def _combine_copies(
    state: Column, num_copies: Column, zero: Column, combine: CombineFn
) -> Column:
    """Combine `num_copies` copies of `state` using double-and-add over the bits of `num_copies`."""

    def double_and_add(acc: Column, bit: Column) -> Column:
        doubled = combine(acc, acc)
        return F.when(bit == "1", combine(doubled, state)).otherwise(doubled)

    return F.when(num_copies == 1, state).otherwise(
        F.aggregate(F.split(F.bin(num_copies), ""), zero, double_and_add)
    )
