"""Skew-aware ranking within groups, without sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.plans import sizing
from edgeflow.plans.scratch import MaterializedTable, materialize
from edgeflow.plans.skew import LANES, SaltPlan

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Keep each group's first `limit` rows and number them from 1 in the column `name`.

    Spark applies the limit within every input partition before the shuffle, so a hot key
    contributes at most `limit` rows per partition. It only does so for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`; use `add_row_numbers` for larger limits.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(f"{name} <= {limit:d}")


def add_row_numbers(
    table: MaterializedTable, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Number all rows of each group from 1, in the column `position`.

    Rows of a hot key are range-partitioned by `order`. Each range is numbered independently and
    offset by the row count of the preceding ranges.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    )
    salt_plan = SaltPlan.measure(table, keys)
    if not salt_plan:
        return table.frame.withColumn("position", row_number)

    num_partitions = sizing.choose_num_partitions(table.spark, table.rows)
    skewed_df, unskewed_df = (
        salt_plan.counted(table.frame).where(f"{LANES} {op} 1").drop(LANES)
        for op in (">", "=")
    )
    range_partitioned = materialize(
        skewed_df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_partitioned.view(
        range_partitioned.frame.groupBy(*keys, "_range")
        .count()
        .withColumn("_shift", running_count - F.col("count"))
        .drop("count"),
        rows=3 * num_partitions,
    )
    row_number_in_range = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order)
    )
    numbered_skewed_df = (
        range_partitioned.frame.join(offsets.build_side(), [*keys, "_range"])
        .withColumn("position", F.col("_shift") + row_number_in_range)
        .drop("_range", "_shift")
    )
    return unskewed_df.withColumn("position", row_number).unionByName(
        numbered_skewed_df
    )
