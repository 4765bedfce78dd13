"""Queries that replay a full table through a streaming job and return the final result.

The table arrives out of order in several batches. The job stops after each batch and resumes from
its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.plans.scratch import new_scratch_path
from edgeflow.plans.sizing import choose_num_partitions
from edgeflow.queries.counts import WORD_COUNT_SQL
from edgeflow.queries.shared_sql import (
    CHANGES_CTE,
    NON_NULL_EDGES_CTE,
    EXPORTED_CTE,
    FOLLOWS_CTE,
    ON_TIME_FOLLOWS_CTE,
    closed_walks,
)
from edgeflow.sources.tables import write_in_batches, read_table, table_path
from edgeflow.streaming.counts import FollowerCountStream, WordCountStream
from edgeflow.streaming.follow_log import (
    CycleAlertStream,
    EdgeStateStream,
    FollowBackStream,
    FollowBurstStream,
    TrendingStream,
)
from edgeflow.streaming.graph import CycleCountStream, PathCountStream
from edgeflow.streaming.runner import StreamJob

DELIVERIES = 3


def stream_follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each account's followers as edge files arrive."""
    return _replay_as_stream(
        FollowerCountStream, read_table(spark, data_dir, "edge_lines"), "text"
    )


STREAM_FOLLOWER_COUNT_SQL = f"WITH {EXPORTED_CTE} SELECT dst AS user_id, count(*) AS followers FROM exported GROUP BY dst"


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count words as text files arrive."""
    return _replay_as_stream(
        WordCountStream,
        read_table(spark, data_dir, "text_lines").dropna(subset="line"),
        "text",
    )


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def stream_path2_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count edges, accounts and two-hop paths as edges arrive."""
    return _replay_as_stream(
        PathCountStream, read_table(spark, data_dir, "follow_edges")
    )


STREAM_PATH2_CARDINALITY_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT count(*) AS edges,
           (SELECT count(*) FROM (SELECT src FROM complete UNION SELECT dst FROM complete)) AS accounts,
           (SELECT count(*) FROM complete x JOIN complete y ON y.src = x.dst) AS paths
    FROM complete"""


def stream_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each account's follow cycles (directed triangles) as edges arrive."""
    return _replay_as_stream(
        CycleCountStream, read_table(spark, data_dir, "follow_edges")
    )


STREAM_TRIANGLE_COUNTS_SQL = f"""
    WITH {FOLLOWS_CTE} SELECT a AS user_id, count(*) AS cycles FROM {closed_walks("follows")} GROUP BY a"""


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest follow state of each (src, dst) pair in the event stream."""
    return _replay_as_stream(
        EdgeStateStream, read_table(spark, data_dir, "follow_events")
    )


STREAM_EDGE_STATE_SQL = f"""
    WITH {CHANGES_CTE}
    SELECT src, dst, last(kind ORDER BY event_time, event_id) = 'follow' AS is_following,
           max(event_time) AS last_event_time, count(*) AS event_count
    FROM changes GROUP BY src, dst"""


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by new follows in each 24-hour sliding window."""
    return _replay_as_stream(
        TrendingStream, read_table(spark, data_dir, "follow_events")
    )


STREAM_TRENDING_ACCOUNTS_SQL = f"""
    WITH {ON_TIME_FOLLOWS_CTE}
    SELECT window_start, dst AS user_id, count(*) AS new_follows,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, dst))::INT AS place
    FROM (SELECT dst, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
          FROM timely)
    GROUP BY window_start, dst QUALIFY place <= 10"""


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's session windows with ten or more follows and no gap over five minutes."""
    return _replay_as_stream(
        FollowBurstStream, read_table(spark, data_dir, "follow_events")
    )


STREAM_FOLLOW_BURSTS_SQL = f"""
    WITH {ON_TIME_FOLLOWS_CTE},
    paused AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY src ORDER BY event_time) AS pause FROM timely),
    numbered AS (SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
                           OVER (PARTITION BY src ORDER BY event_time) AS burst
                 FROM paused)
    SELECT src AS user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS follow_count
    FROM numbered GROUP BY src, burst HAVING count(*) >= 10"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each follow to the reciprocal follows that occur in the next 24 hours."""
    return _replay_as_stream(
        FollowBackStream, read_table(spark, data_dir, "follow_events")
    )


STREAM_FOLLOW_BACKS_SQL = f"""
    WITH {ON_TIME_FOLLOWS_CTE}
    SELECT x.event_id, y.event_id AS answer_event_id, x.src, x.dst,
           epoch_us(y.event_time) - epoch_us(x.event_time) AS delay_us
    FROM timely x JOIN timely y ON y.src = x.dst AND y.dst = x.src
    WHERE (y.event_time, y.event_id) > (x.event_time, x.event_id) AND y.event_time <= x.event_time + INTERVAL 24 HOUR"""


def stream_triangle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed follows that close a cycle with a two-hop path in the stored graph."""
    return _replay_as_stream(
        CycleAlertStream,
        read_table(spark, data_dir, "follow_events"),
        edges=table_path(data_dir, "follow_edges"),
    )


STREAM_TRIANGLE_ALERTS_SQL = f"""
    WITH {FOLLOWS_CTE},
    fresh AS (SELECT DISTINCT event_id, src, dst FROM follow_events ANTI JOIN follows USING (src, dst)
              WHERE kind = 'follow' AND src <> dst)
    SELECT event_id, fresh.src, fresh.dst, count(*) AS cycles_closed
    FROM fresh JOIN follows y ON y.src = fresh.dst JOIN follows z ON z.src = y.dst AND z.dst = fresh.src GROUP BY ALL"""


def _replay_as_stream(
    kind: type[StreamJob], rows: DataFrame, file_format: str = "parquet", **options: str
) -> DataFrame:
    spark = rows.sparkSession
    input_path = new_scratch_path(spark, "inbox")
    output_path = new_scratch_path(spark, "stream")
    job = kind(
        spark,
        input_path,
        output_path,
        state_partitions=choose_num_partitions(spark, rows.count()),
        **options,
    )
    for _ in write_in_batches(rows, input_path, file_format, DELIVERIES):
        job.run()
    return job.result()
