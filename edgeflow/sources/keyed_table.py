"""A merge-on-read Parquet table that supports upserts and deletes without rewriting unchanged rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeflow.plans import sizing
from edgeflow.plans.ordering import top_n_per_group
from edgeflow.plans.scratch import (
    DENSE_OPTIONS,
    MaterializedTable,
    materialize,
    store_at,
    temporary_tables,
)
from edgeflow.plans.skew import attach
from edgeflow.sources import folders

SNAPSHOT_LEVEL = 99
# Target bucket size as a multiple of the minimum salt bucket size, until MAX_BUCKETS is reached.
SALTS_PER_BUCKET = 4
MAX_BUCKETS = 2**16


class Commit(NamedTuple):
    """A committed directory. Level 0 holds one version's delta; a higher level supersedes earlier, lower levels."""

    version: int
    level: int
    rows: int
    buckets: int
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table stored as a snapshot followed by versioned deltas.

    Each write goes to a new directory and becomes visible only once its marker exists in `_commits`.
    An interrupted write therefore leaves the last committed version readable, writes are idempotent
    per version, and a replayed micro-batch can read the table as it was before that batch.

    Rows are deduplicated on `keys`, keeping the row with the greatest `newest` columns and breaking
    ties by latest version. A table without keys is append-only. Every `compact_after` commits at one
    level are compacted into one at the next level, and deltas that outgrow the snapshot are merged into it.

    Large commits are hash-partitioned into bucket directories by the `bucket_by` columns. A lookup on
    these columns scans only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    newest: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    compact_after: int = 32

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits())

    def read(
        self, before: int | None = None, touching: MaterializedTable | None = None
    ) -> DataFrame:
        """Read the current rows, or the state before version `before`, optionally semi-joined with `touching`."""
        return (
            self._winners(self._before(before), touching)
            .where("NOT _deleted")
            .drop("_version", "_deleted")
        )

    def near(
        self, touching: MaterializedTable, before: int | None = None
    ) -> MaterializedTable:
        """Read an append-only table like `read`, but return whole matching buckets if the join would need a shuffle."""
        if self.keys:
            raise ValueError("only a table without keys can be read by whole buckets")
        if touching.fits_broadcast:
            return materialize(self.read(before, touching))
        active_commits = self._before(before)
        df = (
            self._scan(active_commits, touching)
            .where("NOT _deleted")
            .drop("_version", "_deleted")
        )
        total_rows = sum(commit.rows for commit in active_commits)
        # Coalesce because buckets are small files, each of which would take up much of a task.
        return MaterializedTable(
            df.coalesce(sizing.choose_in_memory_partitions(self.spark, total_rows)),
            total_rows,
        )

    def bucket_among(self, num_rows: int) -> Column:
        """Return the bucket ID expression for a commit of `num_rows` rows."""
        return self._bucket(self._buckets(num_rows))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by committing `df` as a new snapshot."""
        self._add(df.withColumn("_deleted", F.lit(False)), version, SNAPSHOT_LEVEL)

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        deleted: str = "false",
        gathered: int | None = None,
    ) -> None:
        """Commit one row per changed key. Rows matching the SQL predicate `deleted` delete their key.

        If the changes are already partitioned by `bucket_among(gathered)`, pass `gathered`, an upper
        bound on their row count, to write them without a shuffle.
        """
        active_commits = _get_active_commits(
            self._add(
                changes_df.selectExpr("*", f"{deleted} AS _deleted"),
                version,
                0,
                gathered,
            )
        )
        while len(
            same_level := [
                commit
                for commit in active_commits
                if commit.level == active_commits[-1].level
            ]
        ) >= max(self.compact_after, 2):
            active_commits = _get_active_commits(
                [
                    *active_commits,
                    self._write(
                        self._winners(same_level),
                        same_level[-1].version,
                        same_level[-1].level + 1,
                    ),
                ]
            )
        delta_rows = sum(commit.rows for commit in active_commits[1:])
        if active_commits[0].level == SNAPSHOT_LEVEL and delta_rows > max(
            active_commits[0].rows, sizing.get_min_salt_bucket_rows(self.spark)
        ):
            self._write(
                self._winners(active_commits),
                active_commits[-1].version,
                SNAPSHOT_LEVEL,
            )

    def superseded(self) -> list[str]:
        """List the directories and markers that a retention job can delete without affecting reads or replays."""
        commits = self._commits()
        retained_commits = _get_active_commits(commits) + _get_active_commits(
            [commit for commit in commits if commit.version < commits[-1].version]
        )
        obsolete_names = [
            commit.name for commit in commits if commit not in retained_commits
        ]
        return [
            folders.join_path(self.path, *subdir, name)
            for name in obsolete_names
            for subdir in (["_commits"], [])
        ]

    @property
    def _layout(self) -> str:
        return f"{self.schema}, _version BIGINT, _deleted BOOLEAN"

    def _commits(self) -> list[Commit]:
        names = folders.list_dir(self.spark, folders.join_path(self.path, "_commits"))
        return sorted(Commit(*map(int, name.split("-")[:4]), name) for name in names)

    def _before(self, version: int | None) -> list[Commit]:
        return _get_active_commits(
            [
                commit
                for commit in self._commits()
                if version is None or commit.version < version
            ]
        )

    def _add(
        self,
        df: DataFrame,
        version: int | None,
        level: int,
        gathered: int | None = None,
    ) -> list[Commit]:
        commits = self._commits()
        next_version = commits[-1].version + 1 if commits else 0
        version = next_version if version is None else version
        if version < next_version:
            # A replayed micro-batch must still be evaluated for Spark to advance its own state.
            df.write.format("noop").mode("append").save()
            return commits
        return [
            *commits,
            self._write(
                df.withColumn("_version", F.lit(version)), version, level, gathered
            ),
        ]

    @temporary_tables()
    def _write(
        self, df: DataFrame, version: int, level: int, gathered: int | None = None
    ) -> Commit:
        storage_schema = StructType.fromDDL(self._layout)
        staging_path = folders.join_path(self.path, folders.make_unique_name("draft"))
        df = df.select(storage_schema.names).to(storage_schema)
        num_buckets = 1
        if self.bucket_by and gathered is not None:
            table = MaterializedTable(df, gathered)
            num_buckets = self._buckets(gathered)
            bucketed_df = df.withColumn("bucket", self._bucket(num_buckets))
            bucketed_df.write.options(**DENSE_OPTIONS).partitionBy("bucket").parquet(
                staging_path
            )
        elif self.bucket_by:
            table = materialize(df)
            num_buckets = self._buckets(table.rows)
            bucketed_df = table.read_with(self.spark).withColumn(
                "bucket", self._bucket(num_buckets)
            )
            bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                staging_path
            )
        else:
            table = store_at(df, staging_path)
        commit_name = folders.make_unique_name(
            f"{version:012d}-{level:02d}-{table.rows}-{num_buckets}"
        )
        folders.rename_path(
            self.spark, staging_path, folders.join_path(self.path, commit_name)
        )
        folders.create_file(
            self.spark, folders.join_path(self.path, "_commits", commit_name)
        )
        return Commit(version, level, table.rows, num_buckets, commit_name)

    def _buckets(self, num_rows: int) -> int:
        target_buckets = math.ceil(
            num_rows / (SALTS_PER_BUCKET * sizing.get_min_salt_bucket_rows(self.spark))
        )
        # Round up to a power of two so that each bucket of a small commit is a union of buckets of a large one.
        return min(MAX_BUCKETS, 2 ** max(target_buckets - 1, 0).bit_length())

    def _bucket(self, num_buckets: int) -> Column:
        schema = StructType.fromDDL(self.schema)
        return F.pmod(
            F.xxhash64(
                *(F.col(name).cast(schema[name].dataType) for name in self.bucket_by)
            ),
            F.lit(num_buckets),
        )

    def _scan(
        self, commits: Sequence[Commit], touching: MaterializedTable | None = None
    ) -> DataFrame:
        """Read the given commits, pruning buckets that cannot match `touching`."""
        max_buckets, bucket_ids = (
            max((commit.buckets for commit in commits), default=1),
            None,
        )
        if (
            max_buckets > 1
            and touching is not None
            and set(self.bucket_by) <= set(touching.frame.columns)
        ):
            bucket_ids = [
                row[0]
                for row in touching.frame.select(self._bucket(max_buckets))
                .distinct()
                .take(max_buckets)
            ]
        paths = []
        for commit in commits:
            commit_path = folders.join_path(self.path, commit.name)
            if bucket_ids is None:
                paths.append(commit_path)
            else:
                bucket_dirs = {
                    f"bucket={bucket % commit.buckets}" for bucket in bucket_ids
                }
                paths += [
                    folders.join_path(commit_path, name)
                    for name in bucket_dirs
                    & set(folders.list_dir(self.spark, commit_path))
                ]
        return self.spark.read.schema(self._layout).parquet(
            *paths, recursiveFileLookup=True
        )

    def _winners(
        self, commits: Sequence[Commit], touching: MaterializedTable | None = None
    ) -> DataFrame:
        df = self._scan(commits, touching)
        if touching is not None:
            df = attach(
                MaterializedTable(df, sum(commit.rows for commit in commits)),
                touching,
                how="semi",
            ).select(df.columns)
        if len(commits) < 2 or not self.keys:
            return df
        if touching is not None or self.newest or commits[0].level != SNAPSHOT_LEVEL:
            return self._latest(df)
        # Deltas always override the snapshot, so unchanged snapshot rows do not need to be ranked.
        snapshot_df = self._scan(commits[:1])
        changes_df = self._scan(commits[1:])
        return (
            snapshot_df.join(changes_df, list(self.keys), "anti")
            .unionByName(self._latest(changes_df))
            .select(df.columns)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        order_by = [F.desc_nulls_last(name) for name in (*self.newest, "_version")]
        return top_n_per_group(df, self.keys, order_by, 1, "_place").drop("_place")


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a later one."""
    active_commits: list[Commit] = []
    for commit in commits:
        retained_commits = (
            []
            if commit.level == SNAPSHOT_LEVEL
            else [
                earlier for earlier in active_commits if earlier.level >= commit.level
            ]
        )
        active_commits = [*retained_commits, commit]
    return active_commits
