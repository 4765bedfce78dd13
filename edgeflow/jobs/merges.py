"""Incremental table updates from batches of the follow log.

Updates are idempotent and order-independent: replayed or out-of-order batches produce the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators import events as follow_log
from edgeflow.operators import sketches
from edgeflow.operators.counts import follower_counts
from edgeflow.operators.edges import drop_null_endpoints, repartition_by_pair
from edgeflow.plans.scratch import (
    new_scratch_path,
    materialize,
    store_at,
    temporary_tables,
)
from edgeflow.sources import folders
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import EDGE_SCHEMA, read_edges, read_events
from edgeflow.sources.text import default_quarantine_path

_LATEST_EVENT_SCHEMA = f"{EDGE_SCHEMA}, event_time TIMESTAMP_NTZ, event_id BIGINT"


class EdgeTable:
    """Current follow edges. A merge writes only the edges in its batch and reads no existing rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            _LATEST_EVENT_SCHEMA,
            keys=["src", "dst"],
            newest=["event_time", "event_id"],
        )

    def start(self, edges: DataFrame) -> None:
        """Initialize the table with the deduplicated `edges`, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                drop_null_endpoints(edges)
                .distinct()
                .selectExpr("*", "NULL AS event_time", "NULL AS event_id")
            )

    def merge(self, events: DataFrame) -> None:
        """Upsert or delete each edge according to its latest event. Older events never overwrite newer ones."""
        self._table.upsert(
            follow_log.get_latest_changes(events), deleted="NOT following"
        )

    def read(self) -> DataFrame:
        """Return the current edges, each with the id of its latest event as `last_event_id`."""
        return self._table.read().selectExpr("src", "dst", "event_id AS last_event_id")


class DailyFollowerTable:
    """End-of-day follower counts per account, for each day on which it gained or lost a follower."""

    def __init__(self, spark: SparkSession, path: str):
        self._start_edges = KeyedTable(
            spark,
            folders.join_path(path, "start_edges"),
            EDGE_SCHEMA,
            bucket_by=["src", "dst"],
        )
        self._start_counts = KeyedTable(
            spark,
            folders.join_path(path, "start_counts"),
            "user_id BIGINT, followers BIGINT",
            bucket_by=["user_id"],
        )
        self._pair_days = KeyedTable(
            spark,
            folders.join_path(path, "pair_days"),
            f"{_LATEST_EVENT_SCHEMA}, event_date DATE, following BOOLEAN, at_start BOOLEAN",
            keys=["src", "dst", "event_date"],
            newest=["event_time", "event_id"],
            bucket_by=["dst"],
        )
        self._counts = KeyedTable(
            spark,
            folders.join_path(path, "counts"),
            "user_id BIGINT, event_date DATE, followers BIGINT, net_change BIGINT",
            keys=["user_id", "event_date"],
        )

    def start(self, edges: DataFrame) -> None:
        """Store the initial snapshot of the graph from before the log, unless it already exists."""
        if not self._start_counts.exists():
            self._start_edges.replace(drop_null_endpoints(edges).distinct())
            self._start_counts.replace(follower_counts(self._start_edges.read()))

    @temporary_tables()
    def apply(self, events: DataFrame) -> None:
        """Apply a batch and recompute each affected account's rows from its earliest affected date onward.

        Counts are recomputed from the stored edge history rather than incremented, so reapplying a batch
        is idempotent and completes an interrupted run.
        """
        dated_events = events.selectExpr("*", "date(event_time) AS event_date")
        batch = materialize(follow_log.get_latest_changes(dated_events, "event_date"))
        if not batch.rows:
            return
        initial_edges = self._start_edges.read(touching=batch.select("src", "dst"))
        at_start_flags = batch.view(
            initial_edges.selectExpr("*", "true AS at_start")
        ).build_side()
        self._pair_days.upsert(
            batch.frame.join(at_start_flags, ["src", "dst"], "left").fillna(
                False, "at_start"
            )
        )

        affected_accounts = materialize(
            batch.frame.groupBy(F.expr("dst AS user_id")).agg(
                F.expr("min(event_date) AS since")
            )
        )
        initial_counts = self._start_counts.read(
            touching=affected_accounts.select("user_id")
        )
        was_following = "coalesce(lag(following) OVER (PARTITION BY src, dst ORDER BY event_date), at_start)"
        self._counts.upsert(
            self._pair_days.read(touching=affected_accounts.select("user_id AS dst"))
            .selectExpr(
                "dst AS user_id",
                "event_date",
                f"int(following) - int({was_following}) AS change",
            )
            .groupBy("user_id", "event_date")
            .agg(F.expr("sum(change) AS net_change"))
            .unionByName(
                initial_counts.selectExpr("user_id", "followers AS net_change"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "*",
                "sum(net_change) OVER (PARTITION BY user_id ORDER BY event_date NULLS FIRST) AS followers",
            )
            .join(affected_accounts.build_side(), "user_id")
            .where("event_date >= since")
        )

    def read(self) -> DataFrame:
        """Return the daily counts as (user_id, event_date, followers, net_change)."""
        return self._counts.read()


class FollowHistory:
    """Validity periods of each follow edge (SCD Type 2), for point-in-time queries of the graph."""

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, schema: str, *extra_keys: str) -> KeyedTable:
            return KeyedTable(
                spark,
                folders.join_path(path, name),
                schema,
                ["src", "dst", *extra_keys],
                bucket_by=["src", "dst"],
            )

        self._log = make_table(
            "log", f"{_LATEST_EVENT_SCHEMA}, following BOOLEAN", "event_id"
        )
        period_schema = (
            "period_no BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
        )
        self._periods = make_table(
            "periods", f"{EDGE_SCHEMA}, {period_schema}", "period_no"
        )

    @temporary_tables()
    def start(self, edges: DataFrame) -> None:
        """Initialize the table with one unbounded period per distinct edge, unless it already exists."""
        if not self._periods.exists():
            distinct_edges = drop_null_endpoints(repartition_by_pair(edges)).distinct()
            self._periods.replace(
                distinct_edges.selectExpr(
                    "*", "1L AS period_no", "NULL AS valid_from", "NULL AS valid_to"
                )
            )

    @temporary_tables()
    def apply(self, events: DataFrame) -> None:
        """Apply a batch and rebuild the periods of its edges, so late and duplicate events are handled correctly."""
        columns = (
            "src",
            "dst",
            "event_time",
            "event_id",
            "kind = 'follow' AS following",
        )
        batch = materialize(
            follow_log.filter_change_events(events).selectExpr(*columns).distinct()
        )
        affected_edges = materialize(batch.frame.select("src", "dst").distinct())
        existing_keys = materialize(
            self._periods.read(touching=affected_edges).select(*self._periods.keys)
        ).frame
        # An edge with a period but no log entry is from the initial snapshot; log that state with its first event.
        initial_edges = existing_keys.join(
            self._log.read(touching=affected_edges).select("src", "dst").distinct(),
            ["src", "dst"],
            "anti",
        )
        self._log.upsert(
            batch.frame.union(
                initial_edges.selectExpr("src", "dst", "NULL", "NULL", "true")
            )
        )
        rebuilt_periods = follow_log.build_follow_periods(
            materialize(self._log.read(touching=affected_edges))
        ).selectExpr("*", "true AS holds")
        self._periods.upsert(
            rebuilt_periods.join(existing_keys, existing_keys.columns, "full"),
            deleted="holds IS NULL",
        )

    def read(self) -> DataFrame:
        """Return the periods as (src, dst, period_no, valid_from, valid_to). A null timestamp means unbounded."""
        return self._periods.read()

    def edges_at(self, as_of: datetime) -> DataFrame:
        """Return the edges that were active at `as_of`, a timezone-naive UTC datetime."""
        as_of_sql = f"TIMESTAMP_NTZ'{as_of.isoformat()}'"
        is_active = f"coalesce(valid_from <= {as_of_sql}, true) AND coalesce({as_of_sql} < valid_to, true)"
        return self.read().where(is_active).select("src", "dst")


class FollowerSketchTable:
    """Bounded-size cardinality sketches of each account's all-time followers."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "user_id BIGINT, sketch BINARY",
            keys=["user_id"],
            bucket_by=["user_id"],
        )

    @temporary_tables()
    def add(self, edges: DataFrame) -> None:
        """Merge `edges` into the sketches. Adding the same edge again has no effect."""
        if not self._table.exists():
            self._table.replace(sketches.follower_sketches(edges))
            return
        new_sketches = materialize(sketches.follower_sketches(edges))
        existing_sketches = self._table.read(touching=new_sketches.select("user_id"))
        self._table.upsert(
            sketches.merge_follower_sketches(
                existing_sketches.union(new_sketches.frame)
            )
        )

    def read(self) -> DataFrame:
        """Return each account's approximate follower count as `followers_estimate`."""
        return sketches.follower_estimates(self._table.read())


def merge_edge_table(
    spark: SparkSession,
    edges: str,
    events: str,
    table: str,
    days_per_batch: int = 1,
    quarantine: str | None = None,
) -> dict:
    """Initialize the edge table if needed and merge the follow log into it, batched by log date."""
    edge_table = EdgeTable(spark, table)
    edge_table.start(read_edges(spark, edges))
    return _ingest_events(
        edge_table.merge,
        read_events(spark, events),
        days_per_batch,
        quarantine or default_quarantine_path(table),
    )


def update_daily_followers(
    spark: SparkSession,
    edges: str,
    events: str,
    table: str,
    days_per_batch: int = 7,
    quarantine: str | None = None,
) -> dict:
    """Upsert end-of-day follower counts from the follow log, correcting past days for late events."""
    daily_table = DailyFollowerTable(spark, table)
    daily_table.start(read_edges(spark, edges))
    return _ingest_events(
        daily_table.apply,
        read_events(spark, events),
        days_per_batch,
        quarantine or default_quarantine_path(table),
    )


def update_follow_history(
    spark: SparkSession,
    edges: str,
    events: str,
    table: str,
    days_per_batch: int = 7,
    quarantine: str | None = None,
) -> dict:
    """Update each edge's validity periods from the follow log, correcting existing periods for late events."""
    history = FollowHistory(spark, table)
    history.start(read_edges(spark, edges))
    return _ingest_events(
        history.apply,
        read_events(spark, events),
        days_per_batch,
        quarantine or default_quarantine_path(table),
    )


def iter_log_batches(events: DataFrame, days_per_batch: int) -> Iterator[DataFrame]:
    """Yield change events in `logged_time` windows of `days_per_batch` days, oldest first, scanning the log once."""
    spark = events.sparkSession
    path = new_scratch_path(spark, "batches")
    batch_start_sql = f"date_from_unix_date(int(floor(unix_date(date(logged_time)) / {days_per_batch:d}) * {days_per_batch:d})) AS batch"
    follow_log.filter_change_events(events).selectExpr(
        "*", batch_start_sql
    ).write.partitionBy("batch").parquet(path)
    for name in folders.list_dir(spark, path):
        if name.startswith("batch="):
            yield read_events(spark, folders.join_path(path, name))


def _ingest_events(
    apply_batch: Callable[[DataFrame], None],
    events: DataFrame,
    days_per_batch: int,
    quarantine: str,
) -> dict:
    """Quarantine ignored events and pass the change events to `apply_batch`, one batch at a time."""
    with folders.replacing(events.sparkSession, quarantine) as target:
        report = {
            "ignored_events": store_at(
                follow_log.filter_ignored_events(events), target
            ).rows,
            "batches": 0,
        }
    for batch in iter_log_batches(events, days_per_batch):
        apply_batch(batch)
        report["batches"] += 1
    return report
