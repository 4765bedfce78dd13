"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Storing a table cuts its lineage, so a lost executor costs one stage rather than a whole loop. The
same pass measures the table, so later joins are chosen from its true size and loops get their
scalars (dangling rank, rows changed) without a job of their own.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from edgeflow.plans import sizing
from edgeflow.plans.metrics import observe_metrics
from edgeflow.sources import folders

PARQUET_OPTIONS = {
    # Ids and ranks rarely repeat within a page, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
    # Small row groups let many tasks read one task's output in parallel, e.g. after a selective filter.
    "parquet.block.size": str(8 * 1024**2),
}
# Most bytes of an id are zero, which the default codec compresses poorly.
DENSE_OPTIONS = PARQUET_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_RUN_FOLDER = folders.make_unique_name("edgeflow")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="edgeflow-")
    sc.setCheckpointDir(temp_dir)
    fs, hadoop_path = folders.resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on exit."""
    run_dir = folders.join_path(get_shared_dir(spark), _RUN_FOLDER)
    fs, hadoop_path = folders.resolve_hadoop_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folders.join_path(run_dir, folders.make_unique_name(label))


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame that is cheap to re-read and has a measured upper bound on its size."""

    frame: DataFrame
    rows: int
    variable_bytes: int = 0
    metrics: Mapping[str, Any] = field(default_factory=dict)
    _scratch_folder: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @property
    def size(self) -> int:
        """Uncompressed size in bytes: one 8-byte word per field and row header, plus variable-length data."""
        return (
            8 * self.rows * _count_extra_words(self.frame.schema) + self.variable_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= sizing.get_broadcast_threshold(self.spark)

    def view(self, frame: DataFrame, rows: int | None = None) -> MaterializedTable:
        """Wrap a DataFrame derived from this table that has at most `rows` rows (default: this table's row count)."""
        return MaterializedTable(
            frame,
            self.rows if rows is None else rows,
            self.variable_bytes,
            self.metrics,
        )

    def select(self, *expressions: str, rows: int | None = None) -> MaterializedTable:
        return self.view(self.frame.selectExpr(*expressions), rows)

    def where(
        self, condition: str | Column, rows: int | None = None
    ) -> MaterializedTable:
        return self.view(self.frame.where(condition), rows)

    def build_side(self) -> DataFrame:
        """Return the DataFrame hinted as a join's build side: broadcast if it fits, otherwise shuffled."""
        if self.fits_broadcast:
            return self.frame.hint("broadcast")
        return self.frame.hint(
            sizing.choose_shuffle_join_strategy(
                self.size, sizing.get_shuffle_partitions(self.spark)
            )
        )

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read a result of `materialize` using another Spark session."""
        return spark.read.schema(self.frame.schema).parquet(self._scratch_folder)

    def discard(self) -> None:
        """Delete the scratch directory that `materialize` created for this table. No-op for views and outputs."""
        if self._scratch_folder:
            fs, hadoop_path = folders.resolve_hadoop_path(
                self.spark, self._scratch_folder
            )
            fs.delete(hadoop_path, True)


def materialize(
    frame: DataFrame, *, dense: bool = False, **metrics: str
) -> MaterializedTable:
    """Write `frame` to scratch storage and read it back, evaluating the SQL aggregates `metrics` during the write.

    `dense` enables zstd compression, which is slightly slower to write but smaller, and suits large tables of ids.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    table = replace(store_at(frame, path, dense=dense, **metrics), _scratch_folder=path)
    if (scope := _current_scope.get()) is not None:
        scope.tables.append(table)
    return table


def store_at(
    frame: DataFrame, path: str, *, dense: bool = False, **metrics: str
) -> MaterializedTable:
    """Like `materialize`, but write to a new directory at `path`, which the caller owns."""
    schema = frame.schema
    observed_df, observation = observe_metrics(
        frame, _rows="count(1)", _bytes=_variable_bytes_expr(schema), **metrics
    )
    observed_df.write.options(**(DENSE_OPTIONS if dense else PARQUET_OPTIONS)).parquet(
        path
    )
    metric_values = observation.get
    materialized_df = frame.sparkSession.read.schema(schema).parquet(path)
    return MaterializedTable(
        materialized_df,
        metric_values.pop("_rows"),
        metric_values.pop("_bytes") or 0,
        metric_values,
    )


def union_materialized(tables: Sequence[MaterializedTable]) -> MaterializedTable:
    """Union several results of `materialize` that share a schema, using a single scan."""
    reader = tables[0].spark.read.schema(tables[0].frame.schema)
    return MaterializedTable(
        reader.parquet(*(table._scratch_folder for table in tables)),
        sum(table.rows for table in tables),
        sum(table.variable_bytes for table in tables),
    )


@dataclass
class ScratchScope:
    """The scratch tables owned by one `temporary_tables` context."""

    outer: ScratchScope | None
    tables: list[MaterializedTable] = field(default_factory=list)

    def keep(self, table: MaterializedTable) -> MaterializedTable:
        """Exclude a table from this scope's cleanup. Ownership passes to the enclosing scope, if any."""
        self.tables = [other for other in self.tables if other is not table]
        if self.outer:
            self.outer.tables.append(table)
        return table


@contextmanager
def temporary_tables() -> Iterator[ScratchScope]:
    """On exit, discard every table materialized in this context, except those passed to `ScratchScope.keep`."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables:
            table.discard()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files once its result is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _count_extra_words(kind: DataType) -> int:
    """Count the 8-byte words a value needs beyond its fixed-width slot: for a struct, its header and fields."""
    return (
        1 + sum(1 + _count_extra_words(struct_field.dataType) for struct_field in kind)
        if isinstance(kind, StructType)
        else 0
    )


def _variable_bytes_expr(schema: StructType) -> str:
    """Return a SQL aggregate for the total bytes in a table's string, binary (e.g. sketch) and flat array columns."""
    terms = ["0L"]
    for column in schema:
        data_type = column.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(data_type, ArrayType):
            terms.append(
                f"coalesce(16 + {8 + 8 * _count_extra_words(data_type.elementType)}L * array_size(`{column.name}`), 0)"
            )
    return f"sum({' + '.join(terms)})"
