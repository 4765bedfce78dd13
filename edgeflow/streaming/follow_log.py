"""Streaming jobs over the follow/unfollow log, which contains late, duplicate and out-of-order events.

Lateness is determined from an event's own two timestamps instead of a watermark, so results do not
depend on file arrival order. For the same reason, deduplication state retains every event id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators import events
from edgeflow.operators.cycle_search import CycleSearch
from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.plans.ordering import top_n_per_group
from edgeflow.plans.scratch import materialize
from edgeflow.plans.skew import attach, many_to_many_join
from edgeflow.sources import folders
from edgeflow.sources.follow_index import FollowIndex
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import EDGE_SCHEMA, EVENT_SCHEMA, read_edges
from edgeflow.streaming.runner import StreamJob


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id`, regardless of how late a duplicate arrives."""
    return events_df.dropDuplicates(["event_id"])


@dataclass
class OnTimeFollowJob(StreamJob):
    """Base class for jobs over follows logged within `max_delay`. Late follows go to `output`/late."""

    max_delay: str = "1 hour"

    def timely_follows(self) -> DataFrame:
        """Return deduplicated on-time follow events, excluding self-follows."""
        return deduplicate_events(
            self.rows(EVENT_SCHEMA).where(f"{events.IS_FOLLOW} AND NOT {self._is_late}")
        )

    def side_outputs(self) -> dict[str, DataFrame]:
        return {
            "late": self.rows(EVENT_SCHEMA).where(
                f"{events.IS_FOLLOW} AND {self._is_late}"
            )
        }

    @property
    def _is_late(self) -> str:
        return f"logged_time > event_time + INTERVAL '{self.max_delay}'"


class EdgeStateStream(StreamJob):
    """Track whether the latest event for each (src, dst) pair is a follow."""

    def updates(self) -> DataFrame:
        return (
            deduplicate_events(events.filter_change_events(self.rows(EVENT_SCHEMA)))
            .groupBy("src", "dst")
            .agg(
                F.expr("max(struct(event_time, event_id, kind)) AS latest"),
                F.expr("count(1) AS event_count"),
            )
            .selectExpr(
                "src",
                "dst",
                "latest.kind = 'follow' AS is_following",
                "latest.event_time AS last_event_time",
                "event_count",
            )
        )

    def side_outputs(self) -> dict[str, DataFrame]:
        return {"rejected": events.filter_ignored_events(self.rows(EVENT_SCHEMA))}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pairs.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()

    @property
    def _pairs(self) -> KeyedTable:
        schema = f"{EDGE_SCHEMA}, is_following BOOLEAN, last_event_time TIMESTAMP_NTZ, event_count BIGINT"
        return self.table("pairs", schema, "src", "dst")


@dataclass
class TrendingStream(OnTimeFollowJob):
    """Maintain the top `limit` accounts by new follows in each sliding window.

    Counts never decrease, so a window's top N can be recomputed from its previous top N and the updated counts.
    """

    window: str = "24 hours"
    slide: str = "6 hours"
    limit: int = 10

    def updates(self) -> DataFrame:
        return (
            self.timely_follows()
            .groupBy(F.window("event_time", self.window, self.slide), "dst")
            .count()
            .selectExpr(
                "window.start AS window_start", "dst AS user_id", "count AS new_follows"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_top_n = self.hold(self._leaders(batch_df))
        stored_top_n = self._lists.read(
            before=batch_id, touching=batch_top_n.select("window_start")
        )
        candidates = batch_top_n.frame.union(stored_top_n).groupBy(
            "window_start", "user_id"
        )
        self._lists.upsert(
            self._leaders(candidates.agg(F.expr("max(new_follows) AS new_follows"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._lists.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["window_start"], [F.desc("new_follows"), "user_id"], self.limit
        )

    @property
    def _lists(self) -> KeyedTable:
        schema = (
            "window_start TIMESTAMP_NTZ, user_id BIGINT, new_follows BIGINT, place INT"
        )
        return self.table(
            "lists", schema, "window_start", "place", bucket_by=["window_start"]
        )


@dataclass
class FollowBurstStream(OnTimeFollowJob):
    """Sessionize each account's follows with timeout `gap` and report sessions of at least `min_follows`.

    Smaller sessions are also stored, since a later batch may extend or merge them. Follows are
    pre-aggregated into tumbling windows of length `gap`, so even a very active account sends at
    most one row per window to the task that merges its sessions.
    """

    gap: str = "5 minutes"
    min_follows: int = 10

    def updates(self) -> DataFrame:
        return self.timely_follows()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_counts = self.hold(
            batch_df.groupBy(F.expr("src AS user_id"), F.window("event_time", self.gap))
            .agg(
                F.expr("min(event_time) AS first_time"),
                F.expr("max(event_time) AS last_time"),
                F.expr("count(1) AS follow_count"),
            )
            .drop("window")
        )
        stored_sessions = self._runs.read(
            before=batch_id, touching=window_counts.select("user_id")
        )
        window_prefix = "PARTITION BY user_id ORDER BY first_time, stored ROWS BETWEEN UNBOUNDED PRECEDING AND"
        session_updates = (
            window_counts.frame.selectExpr("*", "false AS stored")
            .union(stored_sessions.selectExpr("*", "true"))
            .selectExpr(
                "*",
                f"max(last_time) OVER ({window_prefix} 1 PRECEDING) + INTERVAL '{self.gap}' AS open_until",
            )
            .selectExpr(
                "*",
                f"count_if(first_time > open_until) OVER ({window_prefix} CURRENT ROW) AS run",
            )
            .groupBy("user_id", "run")
            .agg(
                F.expr("min(first_time) AS start"),
                F.expr("max(last_time) AS last_time"),
                F.expr("sum(follow_count) AS follow_count"),
                F.expr("collect_list(IF(stored, first_time, NULL)) AS absorbed"),
                F.expr("bool_and(stored) AS unchanged"),
            )
            .where("NOT unchanged")
            .selectExpr(
                "*", "explode(array_union(array(start), absorbed)) AS first_time"
            )
        )
        self._runs.upsert(session_updates, batch_id, deleted="first_time <> start")

    def result(self) -> DataFrame:
        return self._runs.read().where(f"follow_count >= {self.min_follows:d}")

    @property
    def _runs(self) -> KeyedTable:
        schema = "user_id BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, follow_count BIGINT"
        return self.table(
            "runs", schema, "user_id", "first_time", bucket_by=["user_id"]
        )


@dataclass
class FollowBackStream(OnTimeFollowJob):
    """Match each follow with the reciprocal follows that occur within `within_hours` after it.

    A match is written by the first batch in which both events have arrived. The join is limited to the
    same and adjacent time buckets, which avoids a cross product for account pairs with a long history.
    """

    within_hours: int = 24

    def updates(self) -> DataFrame:
        time_us_expr = "bigint(CAST(event_time - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS DECIMAL(20, 6)) * 1000000) AS time_us"
        return self.timely_follows().selectExpr("src", "dst", "event_id", time_us_expr)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_us = self.within_hours * 3_600_000_000
        new_follows = self.hold(
            batch_df.selectExpr("*", f"time_us DIV {window_us} AS slot")
        )
        adjacent_slots = "explode(sequence(slot - 1, slot + 1)) AS slot"
        probes = new_follows.select(
            "src",
            "dst",
            "event_id",
            "time_us",
            adjacent_slots,
            rows=3 * new_follows.rows,
        )
        reverse_keys = materialize(
            probes.frame.selectExpr("dst AS src", "src AS dst", "slot").distinct()
        )
        candidates = materialize(
            self._follows.read(before=batch_id, touching=reverse_keys)
            .selectExpr("*", "false AS other_new")
            .union(new_follows.frame.selectExpr("*", "true"))
            .toDF("dst", "src", "other_id", "other_us", "slot", "other_new")
        )
        matches = (
            many_to_many_join(probes, candidates)
            .selectExpr(
                "*",
                "time_us < other_us OR (time_us = other_us AND event_id < other_id) AS is_first",
            )
            .where(
                f"abs(time_us - other_us) <= {window_us} AND (is_first OR NOT other_new)"
            )
            .selectExpr(
                "IF(is_first, event_id, other_id) AS event_id",
                "IF(is_first, other_id, event_id) AS answer_event_id",
                "IF(is_first, src, dst) AS src",
                "IF(is_first, dst, src) AS dst",
                "abs(time_us - other_us) AS delay_us",
            )
        )
        self._matches.upsert(matches, batch_id)
        self._follows.upsert(new_follows.frame, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()

    @property
    def _follows(self) -> KeyedTable:
        schema = f"{EDGE_SCHEMA}, event_id BIGINT, time_us BIGINT, slot BIGINT"
        return self.table("follows", schema, bucket_by=["src", "dst", "slot"])

    @property
    def _matches(self) -> KeyedTable:
        return self.table(
            "matches",
            f"event_id BIGINT, answer_event_id BIGINT, {EDGE_SCHEMA}, delay_us BIGINT",
        )


@dataclass
class CycleAlertStream(StreamJob):
    """Flag each new follow that closes a cycle with a two-hop path in the static edge table `edges`.

    The table is indexed into `output`/graph on the first run, and restarts reuse that index.
    """

    edges: str = field(kw_only=True)

    def __post_init__(self) -> None:
        self._graph = FollowIndex(self.spark, folders.join_path(self.output, "graph"))
        if not self._graph.exists():
            self._graph.add(
                drop_null_endpoints(read_edges(self.spark, self.edges)).where(
                    "src <> dst"
                )
            )

    def updates(self) -> DataFrame:
        return deduplicate_events(
            self.rows(EVENT_SCHEMA).where(events.IS_FOLLOW)
        ).select("event_id", "src", "dst")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        follows = self.hold(batch_df)
        new_edges = self._graph.missing(follows)
        closing_accounts = CycleSearch(*self._graph.sides(new_edges)).closing_accounts(
            new_edges
        )
        cycle_counts = closing_accounts.groupBy("src", "dst").agg(
            F.expr("count(1) AS cycles_closed")
        )
        self._alerts.upsert(attach(follows, follows.view(cycle_counts)), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @property
    def _alerts(self) -> KeyedTable:
        return self.table(
            "alerts", f"event_id BIGINT, {EDGE_SCHEMA}, cycles_closed BIGINT"
        )
