"""Schemas and readers for a data directory's Parquet tables, and writers that export them for file-based jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.plans.scratch import new_scratch_path
from edgeflow.sources import folders

EDGE_SCHEMA = "src BIGINT, dst BIGINT"
LINE_SCHEMA = "line_id BIGINT, line STRING"
EVENT_SCHEMA = "event_id BIGINT, src BIGINT, dst BIGINT, kind STRING, event_time TIMESTAMP_NTZ, logged_time TIMESTAMP_NTZ"

SCHEMAS = {
    "follow_edges": EDGE_SCHEMA,
    "page_links": EDGE_SCHEMA,
    "follow_events": EVENT_SCHEMA,
    "user_nodes": "user_id BIGINT",
    "account_labels": "user_id BIGINT, is_spam INT",
    "topic_accounts": "user_id BIGINT, topic STRING",
    "edge_lines": LINE_SCHEMA,
    "node_lines": LINE_SCHEMA,
    "page_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
}

_BYTE_ORDER_MARK = "\ufeff"
# `monotonically_increasing_id` starts at a multiple of this value in each partition.
_ROWS_PER_PARTITION = 2**33


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return folders.join_path(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of follows or page links."""
    return spark.read.schema(EDGE_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of follow and unfollow events."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of accounts."""
    return spark.read.schema(SCHEMAS["user_nodes"]).parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of spam labels."""
    return spark.read.schema(SCHEMAS["account_labels"]).parquet(path)


def write_text_folder(lines_df: DataFrame) -> str:
    """Write the `line` column as text files in a scratch directory and return its path. Nulls become empty lines."""
    path = new_scratch_path(lines_df.sparkSession, "lines")
    # Readers strip a byte order mark (BOM) at the start of a file, so add another if the first line starts with one.
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(F.concat(bom_prefix, "line")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    return path


def write_in_batches(
    df: DataFrame, landing_dir: str, file_format: str, num_batches: int
) -> Iterator[str]:
    """Write `df` to `landing_dir` in batches, yielding each batch's path once it is in place.

    Rows are assigned to batches by a hash of their position, so they are not ordered by time or ID,
    and duplicates can land in different batches. The "text" format writes only the `line` column;
    "parquet" writes all columns.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    batch_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_batches))
    df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    for name in folders.list_dir(spark, staging_dir):
        if name.startswith("delivery="):
            source_path = folders.join_path(staging_dir, name)
            target_path = folders.join_path(landing_dir, name.replace("=", "-"))
            if file_format == "text":
                source_path = write_text_folder(
                    spark.read.schema(df.schema).parquet(source_path)
                )
            folders.rename_path(spark, source_path, target_path)
            yield target_path
