"""Queries over the change log of follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.jobs import merges
from edgeflow.operators import backtest, cascades, events
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.queries.shared_sql import (
    CHANGES_CTE,
    NON_NULL_EDGES_CTE,
    FOLLOWS_CTE,
    MERGED_EDGES_CTES,
    closed_walks,
)
from edgeflow.sources.tables import read_table, table_path


def edge_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into the edge table one day at a time and return the table."""
    output_path = new_scratch_path(spark, "edges")
    merges.merge_edge_table(
        spark,
        table_path(data_dir, "follow_edges"),
        table_path(data_dir, "follow_events"),
        output_path,
    )
    return merges.EdgeTable(spark, output_path).read()


EDGE_TABLE_MERGE_SQL = f"WITH {NON_NULL_EDGES_CTE}, {CHANGES_CTE}, {MERGED_EDGES_CTES} SELECT * FROM merged"


def follower_count_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert end-of-day follower counts from the event log in batches and return the table."""
    output_path = new_scratch_path(spark, "followers")
    merges.update_daily_followers(
        spark,
        table_path(data_dir, "follow_edges"),
        table_path(data_dir, "follow_events"),
        output_path,
    )
    return merges.DailyFollowerTable(spark, output_path).read()


FOLLOWER_COUNT_DAILY_UPSERT_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, {CHANGES_CTE},
    initial AS (SELECT DISTINCT *, 1 AS present FROM complete),
    steps AS (SELECT dst, event_time::DATE AS event_date,
                     (kind = 'follow')::INT - coalesce(
                         lag((kind = 'follow')::INT) OVER (PARTITION BY src, dst ORDER BY event_time, event_id),
                         present, 0) AS change
              FROM changes LEFT JOIN initial USING (src, dst)),
    daily AS (SELECT dst, event_date, sum(change)::BIGINT AS net_change FROM steps GROUP BY ALL)
    SELECT dst AS user_id, event_date,
           (coalesce(n, 0) + sum(net_change) OVER (PARTITION BY dst ORDER BY event_date))::BIGINT AS followers,
           net_change
    FROM daily LEFT JOIN (SELECT dst, count(*) AS n FROM initial GROUP BY dst) USING (dst)"""


def triangle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed triangles created or removed by the follow and unfollow events."""
    return events.find_cycle_changes(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "follow_events"),
    )


TRIANGLE_CHANGES_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, {FOLLOWS_CTE}, {CHANGES_CTE}, {MERGED_EDGES_CTES}
    SELECT a, b, c, min(outcome) AS outcome
    FROM (SELECT *, 'broken' AS outcome FROM {closed_walks("follows")}
          UNION ALL SELECT *, 'made' FROM {closed_walks("merged")})
    WHERE a < b AND a < c AND b <> c GROUP BY a, b, c HAVING count(*) = 1"""


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event log in batches and return the validity intervals of each follow (SCD Type 2)."""
    output_path = new_scratch_path(spark, "history")
    merges.update_follow_history(
        spark,
        table_path(data_dir, "follow_edges"),
        table_path(data_dir, "follow_events"),
        output_path,
    )
    return merges.FollowHistory(spark, output_path).read()


FOLLOW_HISTORY_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, {CHANGES_CTE},
    history AS (SELECT src, dst, event_time, event_id, kind = 'follow' AS present FROM changes
                UNION SELECT src, dst, NULL, NULL, true FROM complete),
    turns AS (FROM history QUALIFY present <> lag(present, 1, false)
                  OVER (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id))
    SELECT src, dst, count(*) FILTER (present) OVER in_order AS period_no, event_time AS valid_from,
           lead(event_time) OVER in_order AS valid_to
    FROM turns WINDOW in_order AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id) QUALIFY present"""


def follow_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new follow with the parent event that likely prompted it and the cascade it belongs to."""
    return cascades.build_follow_cascades(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "follow_events"),
    )


_ADOPTIONS = """adoptions AS MATERIALIZED (
    SELECT event_id, src, dst, event_time FROM follow_events ANTI JOIN follows USING (src, dst)
    WHERE kind = 'follow' AND src <> dst
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time, event_id) = 1)"""

FOLLOW_CASCADES_SQL = f"""
    WITH RECURSIVE {FOLLOWS_CTE}, {_ADOPTIONS},
    parents AS MATERIALIZED (
        SELECT x.event_id, last(y.event_id ORDER BY y.event_time, y.event_id) AS parent_event_id
        FROM adoptions x JOIN follows f ON f.src = x.src JOIN adoptions y ON y.src = f.dst AND y.dst = x.dst
        WHERE (y.event_time, y.event_id) < (x.event_time, x.event_id) GROUP BY x.event_id),
    rooted AS (SELECT event_id, event_id AS root_event_id, 0::BIGINT AS depth
               FROM adoptions ANTI JOIN parents USING (event_id)
               UNION ALL SELECT parents.event_id, root_event_id, depth + 1
               FROM parents JOIN rooted ON rooted.event_id = parent_event_id)
    SELECT event_id, src, dst, parent_event_id, root_event_id, depth,
           count(*) OVER (PARTITION BY root_event_id) AS cascade_size
    FROM adoptions JOIN rooted USING (event_id) LEFT JOIN parents USING (event_id)"""


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two-hop recommendations and a popularity baseline against the logged follows."""
    return backtest.backtest_recommendations(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "follow_events"),
        limit=10,
    )


RECOMMENDATION_BACKTEST_SQL = f"""
    WITH {FOLLOWS_CTE}, {_ADOPTIONS},
    users AS (SELECT src, count(*) AS new_follows FROM adoptions GROUP BY src),
    scores AS (SELECT 'two_step' AS method, x.src, y.dst, count(*) AS score
               FROM users JOIN follows x USING (src) JOIN follows y ON y.src = x.dst GROUP BY ALL
               UNION ALL SELECT 'popular', src, dst, score
               FROM users, (SELECT dst, count(*) AS score FROM follows GROUP BY dst)),
    lists AS (SELECT *, row_number() OVER (PARTITION BY method, src ORDER BY score DESC, dst) AS place
              FROM scores ANTI JOIN follows USING (src, dst) WHERE src <> dst QUALIFY place <= 10),
    judged AS (FROM lists JOIN users USING (src) LEFT JOIN adoptions USING (src, dst))
    SELECT cuts.method, k::INT AS k, count(src) AS suggestions, count(event_id) AS hits,
           count(DISTINCT src) FILTER (event_id IS NOT NULL) AS users_hit,
           coalesce(sum(1 / new_follows) FILTER (event_id IS NOT NULL), 0)
               / (SELECT nullif(count(*), 0) FROM users) AS mean_recall
    FROM (SELECT unnest(['two_step', 'popular']) AS method, k FROM range(1, 11) AS places(k)) AS cuts
    LEFT JOIN judged ON judged.method = cuts.method AND place <= k GROUP BY cuts.method, k"""
