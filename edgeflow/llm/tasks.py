"""Helpers for running vectorized NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import edgeflow
from edgeflow.llm import arrays
from edgeflow.plans import sizing
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.sources import folders

# Vectorized code needs tens of bytes per byte of text. This chunk size keeps the working set in CPU cache.
CHUNK_BYTES = 256 * 1024
GROUPS_PER_TASK = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def text_column(name: str = "text") -> Column:
    """Normalize a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        "text"
    )


def id_column(name: str = "doc_id") -> Column:
    return F.col(name).cast("long").alias(name)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already distributed as an archive."""
    package_dir = Path(edgeflow.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        fs, hadoop_path = folders.resolve_hadoop_path(spark, zip_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toString())
        _shipped_contexts.add(spark.sparkContext)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given `schema` from NumPy arrays, lists or Arrow arrays."""
    typed_columns = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], capacity: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `capacity` bytes in the `text` column."""
    for batch in batches:
        for row_slice in arrays.chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), capacity
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table whenever they reach `min_rows` rows. The last table may be smaller."""
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the batches of each partition. It must yield lists of columns in `schema` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    capacity: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole rows that have a `text_column`. It must return the columns of `schema`."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches, capacity)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Group by `key` and apply `func` to each of the `num_groups` groups. The caller must bound the group size."""
    spark = df.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(table):
        return pa.Table.from_batches([to_record_batch(func(table), arrow_schema)])

    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = max(
        min(num_groups, sizing.get_shuffle_partitions(spark)),
        num_groups // GROUPS_PER_TASK,
        1,
    )
    return (
        df.repartition(num_partitions, key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` to each pair of groups. The caller must bound the group size."""
    ship_package(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_rows, right_rows):
        batches = [
            to_record_batch(columns, arrow_schema)
            for columns in func(left_rows, right_rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    num_partitions = sizing.get_shuffle_partitions(left.sparkSession)
    left_groups, right_groups = (
        df.repartition(num_partitions, key).groupBy(key) for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(process_cogroup, schema)
