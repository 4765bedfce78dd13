"""Choose partition counts and join strategies from measured row and byte counts."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_TASK_ROWS = 16_000_000
MAX_IN_MEMORY_ROWS = 1_000_000
MAX_HASH_TABLE_BYTES = 64 * 1024**2

MIN_SALT_BUCKET_ROWS_SETTING = "spark.edgeflow.minLaneRows"
DEFAULT_MIN_SALT_BUCKET_ROWS = 50_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.RLock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    with _shuffle_partitions_lock:
        return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def shuffle_width(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily override the shuffle partition count, if one is given. Holds a lock, so keep the block short."""
    with _shuffle_partitions_lock:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the shuffle partition count, reduced for small inputs and increased for very large ones."""
    capped_partitions = min(
        get_shuffle_partitions(spark),
        math.ceil(num_rows / get_min_salt_bucket_rows(spark)),
    )
    return max(1, capped_partitions, math.ceil(num_rows / MAX_TASK_ROWS))


def choose_in_memory_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that lets each task group or sort its rows without spilling."""
    return max(
        choose_num_partitions(spark, num_rows), math.ceil(num_rows / MAX_IN_MEMORY_ROWS)
    )


def get_min_salt_bucket_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth salting, nor a table worth splitting."""
    return int(
        spark.conf.get(MIN_SALT_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_SALT_BUCKET_ROWS))
    )


def get_max_salt_bucket_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a task's row limit for one key: half an average partition, but at least the minimum bucket size."""
    return max(
        get_min_salt_bucket_rows(spark),
        num_rows // (2 * choose_num_partitions(spark, num_rows)),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def choose_shuffle_join_strategy(size_bytes: int, partitions: int) -> str:
    """Choose a shuffle hash join if the build side's partitions fit in memory, else sort-merge, which can spill."""
    return (
        "shuffle_hash" if size_bytes <= partitions * MAX_HASH_TABLE_BYTES else "merge"
    )
