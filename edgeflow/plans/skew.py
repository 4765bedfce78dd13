"""Skew-aware joins that use salting to balance hot keys across tasks.

A hot key is split into salt buckets. Each row on the skewed side is assigned to one bucket, and
rows on the other side are replicated to all of them. Other keys have a single bucket, so they are
not replicated. The salt is a hash of the row rather than a random value, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from edgeflow.plans import sizing
from edgeflow.plans.metrics import observe_metrics
from edgeflow.plans.scratch import MaterializedTable, materialize

LANE, LANES = "_lane", "_lanes"
JOIN_STRATEGIES = ("auto", "broadcast", "shuffle_hash", "merge")

SAMPLED_ROWS_PER_SALT_BUCKET = 200


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each hot key of a join.

    `counts` maps the hash of each hot key's columns to its bucket count, or is None if no key is
    hot. A hot key accounts for over half of a partition's work, so there are at most twice as many
    hot keys as partitions, and `counts` can always be broadcast.
    """

    keys: Sequence[str]
    counts: DataFrame | None = None

    @classmethod
    def of(cls, keys: Sequence[str], key_sizes: DataFrame, capacity: int) -> SaltPlan:
        """Build a plan that salts the keys whose `work` exceeds `capacity`.

        Buckets are overprovisioned because several may hash to the same partition.
        """
        hot_keys = key_sizes.where(f"work > {capacity}").groupBy(
            F.xxhash64(*keys).alias("_hot_key")
        )
        return cls(
            keys,
            hot_keys.agg(F.expr(f"int(6 * ceil(max(work) / {capacity})) AS {LANES}")),
        )

    @classmethod
    def measure(
        cls, table: MaterializedTable, keys: Sequence[str], min_skew_rows: int = 0
    ) -> SaltPlan:
        """Build a plan for the keys of `table` that would overload a task and have more than `min_skew_rows` rows.

        Key sizes are estimated from a sample, which affects only partitioning, not the join result.
        """
        capacity = max(
            sizing.get_max_salt_bucket_rows(table.spark, table.rows), min_skew_rows
        )
        if table.rows <= 2 * capacity:
            return cls(keys)
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / capacity)
        sample_by_key = (
            table.frame.select(*keys).sample(fraction, seed=0).groupBy(*keys)
        )
        hot_keys = materialize(
            cls.of(
                keys,
                sample_by_key.agg(F.expr(f"count(1) / {fraction}D AS work")),
                capacity,
            ).counts
        )
        return cls(keys, hot_keys.frame if hot_keys.rows else None)

    def __bool__(self) -> bool:
        return self.counts is not None

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, LANE] if self else list(self.keys)

    def counted(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count for each row's key as the LANES column."""
        joined_df = df.join(
            F.broadcast(self.counts),
            F.xxhash64(*self.keys) == F.col("_hot_key"),
            "left",
        )
        return joined_df.drop("_hot_key").fillna(1, LANES)

    def spread(self, df: DataFrame, salt_column: str = LANE) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if not self:
            return df
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return (
            self.counted(df)
            .withColumn(
                salt_column, F.pmod(F.xxhash64(*atomic_columns), LANES).cast("int")
            )
            .drop(LANES)
        )

    def replicate(self, df: DataFrame, salt_column: str = LANE) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self:
            return df
        return (
            self.counted(df)
            .withColumn(salt_column, F.expr(f"explode(sequence(0, {LANES} - 1))"))
            .drop(LANES)
        )


def attach(
    fact: MaterializedTable, *lookups: MaterializedTable, how: str = "inner"
) -> DataFrame:
    """Join lookup tables with one row per key to a fact table of distinct rows whose keys may be skewed.

    Each lookup is joined on the columns it shares with `fact`. A side that is small enough is
    broadcast; otherwise the hot keys of `fact` are detected and salted. `how` is "inner", "left",
    "semi" or "anti".
    """
    joined_df = fact.frame
    # Joining in variable-length columns (strings or arrays) makes the fact side's size unknown.
    can_broadcast_fact = how == "inner" and not any(
        lookup.variable_bytes for lookup in lookups
    )
    for lookup in lookups:
        keys = _shared_columns(fact, lookup)
        joined_table = fact.view(joined_df)
        if lookup.fits_broadcast:
            joined_df = joined_df.join(lookup.build_side(), keys, how)
        elif can_broadcast_fact and joined_table.fits_broadcast:
            joined_df = joined_table.build_side().join(lookup.frame, keys)
        else:
            salt_plan = SaltPlan.measure(fact, keys)
            replicated_df = lookup.view(salt_plan.replicate(lookup.frame)).build_side()
            joined_df = (
                salt_plan.spread(joined_df)
                .join(replicated_df, salt_plan.join_keys, how)
                .drop(LANE)
            )
    return joined_df


def anti_join(table: MaterializedTable, existing_df: DataFrame) -> DataFrame:
    """Return the rows of `table` with no match in `existing_df`.

    Both inputs must be unique on the columns of `existing_df`. A plain anti join would shuffle all
    of `existing_df` however small `table` is. If `table` can be broadcast, this only scans it.
    """
    if not table.fits_broadcast:
        return table.frame.join(existing_df, existing_df.columns, "anti")
    matched = table.view(
        existing_df.join(table.build_side(), existing_df.columns, "semi")
    )
    return table.frame.join(matched.build_side(), existing_df.columns, "anti")


def find_skewed_keys(
    left: MaterializedTable, right: MaterializedTable
) -> MaterializedTable:
    """Find the skewed keys and output size of a many-to-many join without running it.

    Returns the keys large enough to consider salting, with `left_rows`, `right_rows` and `work`
    (their product, or the row count of a key found on only one side). The `pairs` metric is the
    join's total output row count. `most_work` holds the maximum `work` among keys with at least as
    many rows on the left as on the right, followed by the maximum among the remaining keys.
    """
    keys = _shared_columns(left, right)
    key_sizes = (
        left.frame.selectExpr(*keys, "true AS on_left")
        .union(right.frame.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(on_left) AS left_rows"),
            F.expr("count_if(NOT on_left) AS right_rows"),
        )
        .selectExpr(
            "*",
            "greatest(double(left_rows) * right_rows, left_rows, right_rows) AS work",
        )
    )
    observed_df, observation = observe_metrics(
        key_sizes, pairs="sum(double(left_rows) * right_rows)"
    )
    skewed_keys = materialize(
        observed_df.where(f"work > {sizing.get_min_salt_bucket_rows(left.spark)}"),
        left="coalesce(max(IF(left_rows >= right_rows, work, 0)), 0)",
        right="coalesce(max(IF(left_rows < right_rows, work, 0)), 0)",
    )
    max_work_by_side = (skewed_keys.metrics["left"], skewed_keys.metrics["right"])
    return replace(
        skewed_keys,
        metrics={
            "pairs": int(observation.get["pairs"] or 0),
            "most_work": max_work_by_side,
        },
    )


def many_to_many_join(
    left: MaterializedTable,
    right: MaterializedTable,
    strategy: str = "auto",
    pairs: int | None = None,
    skewed_keys: MaterializedTable | None = None,
) -> DataFrame:
    """Inner-join two tables of distinct rows on their shared columns, with many rows per key on both sides.

    Partitions are balanced by output rows rather than input rows. "auto" and "broadcast" broadcast
    the smaller side if it fits and otherwise shuffle; "shuffle_hash" and "merge" always shuffle.
    If already known, pass the output row count as `pairs`, or the result of `find_skewed_keys` as
    `skewed_keys`, to save a pass over the data.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    spark = left.spark
    keys = _shared_columns(left, right)
    small, large = (left, right) if left.size < right.size else (right, left)
    use_broadcast = strategy in ("auto", "broadcast") and small.fits_broadcast
    if pairs is None or not use_broadcast:
        skewed_keys = skewed_keys or find_skewed_keys(left, right)
        pairs = skewed_keys.metrics["pairs"] if pairs is None else pairs

    if use_broadcast:
        probe_df = large.frame
        if pairs > large.rows:
            # Repartition because rows with high fan-out tend to cluster, such as the low ids of a sorted export.
            probe_df = probe_df.repartition(
                sizing.choose_num_partitions(spark, pairs), *probe_df.columns
            )
        return probe_df.join(small.build_side(), keys)

    total_rows = pairs + left.rows + right.rows
    capacity = sizing.get_max_salt_bucket_rows(spark, total_rows)
    partitions = sizing.choose_num_partitions(spark, total_rows)
    sides, salt_columns = [left.frame, right.frame], []
    # Salt each hot key on the side where it has more rows, and replicate the other side.
    for side_idx in (0, 1):
        if skewed_keys.metrics["most_work"][side_idx] > capacity:
            key_sizes = skewed_keys.frame.where(
                f"int(left_rows < right_rows) = {side_idx}"
            )
            salt_plan = SaltPlan.of(keys, key_sizes, capacity)
            salt_column = f"{LANE}_{side_idx}"
            sides[side_idx], sides[1 - side_idx] = salt_plan.spread(
                sides[side_idx], salt_column
            ), salt_plan.replicate(sides[1 - side_idx], salt_column)
            salt_columns.append(salt_column)

    # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
    sides = [side.repartition(partitions, *keys, *salt_columns) for side in sides]
    build_df, probe_df = sides if small is left else reversed(sides)
    hint = (
        strategy
        if strategy in ("shuffle_hash", "merge")
        else sizing.choose_shuffle_join_strategy(small.size, partitions)
    )
    return probe_df.join(build_df.hint(hint), keys + salt_columns).drop(*salt_columns)


def _shared_columns(left: MaterializedTable, right: MaterializedTable) -> list[str]:
    keys = [name for name in right.frame.columns if name in left.frame.columns]
    if not keys:
        raise ValueError(
            f"no column to join on between {left.frame.columns} and {right.frame.columns}"
        )
    return keys
