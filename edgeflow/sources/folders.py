"""Directory utilities for any Hadoop-compatible file system: HDFS, an object store or local disk.

This module never deletes data. A directory that is replaced, or left incomplete by an interrupted
run, is kept next to its replacement under a new name. Cleanup is left to the owner's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


def join_path(path: str, *parts: object) -> str:
    """Join path parts with slashes, leaving a scheme such as s3a:// intact."""
    return "/".join([path.rstrip("/"), *map(str, parts)])


def sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path `<path>.<suffix>`."""
    return f"{path.rstrip('/')}.{suffix}"


def make_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` exists, so a job can fail before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` exists."""
    require_path_absent(spark, target)
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def archive_path(spark: SparkSession, path: str, reason: str) -> None:
    """Rename `path` to `<path>.<reason>-<id>` if it exists."""
    if exists(spark, path):
        rename_path(spark, path, sibling_path(path, make_unique_name(reason)))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces `path` once the block succeeds.

    Readers never see partial output. The previous output stays readable while the block runs and is
    left unchanged if it fails.
    """
    staging_path = sibling_path(path, make_unique_name("staging"))
    yield staging_path
    archive_path(spark, path, "replaced")
    rename_path(spark, staging_path, path)


def mark_finished(spark: SparkSession, path: str, figures: Mapping[str, Any]) -> None:
    """Add a completion marker to a fully written directory, recording the metrics a restart needs."""
    temp_path = join_path(path, make_unique_name("_draft"))
    create_file(spark, temp_path, json.dumps(figures))
    rename_path(spark, temp_path, join_path(path, FINISHED_MARKER))


def read_completed_metrics(
    spark: SparkSession, path: str, **expected: Any
) -> dict[str, Any] | None:
    """Return the metrics of a completed directory, or None if it is missing or incomplete.

    Raise FileExistsError if the recorded settings differ from `expected`: the directory belongs to
    another run, and reusing it would give incorrect results.
    """
    fs, marker_path = resolve_hadoop_path(spark, join_path(path, FINISHED_MARKER))
    if not fs.exists(marker_path):
        return None
    with closing(fs.open(marker_path)) as stream:
        metrics = json.loads(bytes(stream.readAllBytes()))
    for name, value in expected.items():
        if metrics.get(name) != value:
            raise FileExistsError(
                f"{path} was written with {name}={metrics.get(name)!r}, not {value!r}"
            )
    return metrics
