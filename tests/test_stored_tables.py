"""Tests for upsert tables and the jobs that merge the follow log into them."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgeflow.jobs import merges
from edgeflow.plans.scratch import materialize
from edgeflow.sources.follow_index import FollowIndex
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import EVENT_SCHEMA
from tests.helpers import assert_same_rows, frame, to_tuples

SCHEMA = "key BIGINT, value BIGINT"


def create_events_df(spark, *rows):
    """Create an events DataFrame from (event_id, src, dst, kind, day of March 2025) tuples."""
    return frame(
        spark,
        [
            (*row[:4], datetime(2025, 3, row[4]), datetime(2025, 3, row[4]))
            for row in rows
        ],
        EVENT_SCHEMA,
    )


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after=3
    )
    keyed_table.replace(frame(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA))
    return keyed_table


def test_upsert_inserts_updates_and_deletes(spark, table):
    table.upsert(
        frame(spark, [(2, 21), (3, None), (4, 40)], SCHEMA), deleted="value IS NULL"
    )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (4, 40)])
    assert_same_rows(table.read(before=1), [(1, 10), (2, 20), (3, 30)])
    assert_same_rows(
        table.read(touching=materialize(frame(spark, [(2,), (3,)], "key BIGINT"))),
        [(2, 21)],
    )


def test_upsert_ignores_already_committed_version(spark, table):
    for value in (11, 12):
        table.upsert(frame(spark, [(1, value)], SCHEMA), version=1)
    assert (1, 11) in to_tuples(table.read())


def test_failed_write_preserves_last_committed_version(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).select(
                F.col("id").alias("key"),
                F.expr("IF(id = 3, raise_error('stopped'), 0) AS value"),
            )
        )
    assert_same_rows(table.read(), [(1, 10), (2, 20), (3, 30)])


def test_compaction_preserves_rows_and_earlier_versions(spark, table):
    for rows in ([(1, 1), (2, None)], [(1, 2)], [(1, 3)], [(1, 4)]):
        table.upsert(frame(spark, rows, SCHEMA), deleted="value IS NULL")
    assert_same_rows(table.read(), [(1, 4), (3, 30)])
    assert_same_rows(table.read(before=3), [(1, 2), (3, 30)])

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded()}
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        3,
        3,
        set(),
    )


def test_keyless_table_preserves_all_rows_across_compaction_levels(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    for _ in range(5):
        table.upsert(frame(spark, [(1, 1)], SCHEMA))
    assert table.read().count() == 5


def test_tombstone_suppresses_late_row_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], newest=["value"], compact_after=2
    )
    table.upsert(frame(spark, [(1, 5)], SCHEMA), deleted="true")
    for value in (3, 4):
        table.upsert(frame(spark, [(1, value), (2, value)], SCHEMA))
    assert_same_rows(table.read(), [(2, 4)])


def test_point_lookup_reads_one_bucket_per_commit(crowded, tmp_path):
    table = KeyedTable(crowded, str(tmp_path), SCHEMA, ["key"], bucket_by=["key"])
    table.replace(crowded.range(1000).selectExpr("id AS key", "0 AS value"))
    table.upsert(crowded.range(200).selectExpr("id AS key", "1 AS value"))
    matched_df = table.read(touching=materialize(frame(crowded, [(7,)], "key INT")))
    assert to_tuples(matched_df) == [(7, 1)]
    assert len([file for file in matched_df.inputFiles() if str(tmp_path) in file]) == 2
    assert len(table.read().inputFiles()) == 40


def test_follow_index_prunes_files_for_single_edge_lookup(crowded, tmp_path):
    index = FollowIndex(crowded, str(tmp_path))
    index.add(crowded.range(500).selectExpr("id AS src", "id + 1 AS dst"))
    adjacent_edges_df = index.around(materialize(frame(crowded, [(12, 10)])))
    assert_same_rows(adjacent_edges_df, [(10, 11), (11, 12)])
    assert (
        len([file for file in adjacent_edges_df.inputFiles() if str(tmp_path) in file])
        <= 2
    )
    assert len(list(tmp_path.rglob("part-*"))) == 32


def test_deltas_larger_than_snapshot_are_compacted_into_it(crowded, tmp_path):
    table = KeyedTable(crowded, str(tmp_path), SCHEMA, ["key"], newest=["value"])
    table.replace(frame(crowded, [(-1, 1), (0, 1)], SCHEMA))
    table.upsert(
        crowded.range(20).selectExpr("id AS key", "5 AS value"), deleted="key = 0"
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    table.upsert(frame(crowded, [(0, 3), (1, 3)], SCHEMA))
    assert_same_rows(table.read(), [(-1, 1), *((key, 5) for key in range(1, 20))])
    assert_same_rows(table.read(before=1), [(-1, 1), (0, 1)])


def test_follow_history_applies_late_events_and_supports_point_in_time_reads(
    spark, tmp_path
):
    def march_timestamp(day):
        return datetime(2025, 3, day)

    history = merges.FollowHistory(spark, str(tmp_path))
    history.start(frame(spark, [(1, 2), (5, 6)]))
    history.apply(
        create_events_df(spark, (8, 1, 2, "follow", 7), (9, 3, 4, "follow", 7))
    )
    for _ in range(2):
        history.apply(
            create_events_df(spark, (1, 1, 2, "unfollow", 4), (2, 3, 4, "follow", 5))
        )
    expected = [
        (1, 2, 1, None, march_timestamp(4)),
        (1, 2, 2, march_timestamp(7), None),
        (3, 4, 1, march_timestamp(5), None),
        (5, 6, 1, None, None),
    ]
    assert_same_rows(history.read(), expected)
    assert_same_rows(history.edges_at(march_timestamp(4)), [(5, 6)])
    assert_same_rows(history.edges_at(march_timestamp(7)), [(1, 2), (3, 4), (5, 6)])


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    edge_table = merges.EdgeTable(spark, str(tmp_path))
    edge_table.start(frame(spark, [(1, 2), (1, 2), (3, 4), (5, 6), (None, 1)]))
    later_df = create_events_df(
        spark,
        (3, 1, 2, "unfollow", 5),
        (4, 3, 4, "follow", 5),
        (5, 8, 9, "unfollow", 5),
    )
    earlier_df = create_events_df(spark, (1, 1, 2, "follow", 4), (2, 7, 7, "follow", 4))
    for batch_df in (later_df, earlier_df, earlier_df):
        edge_table.merge(batch_df)
    assert_same_rows(edge_table.read(), [(3, 4, 4), (5, 6, None), (7, 7, 2)])


def test_invalid_events_are_quarantined_with_reason(spark, tmp_path):
    edges_path, log_path, table_path = (
        str(tmp_path / name) for name in ("edges", "log", "table")
    )
    frame(spark, [(1, 2)]).write.parquet(edges_path)
    create_events_df(
        spark, (1, 1, 2, "mute", 3), (2, None, 2, "follow", 3), (3, 2, 1, "follow", 4)
    ).write.parquet(log_path)
    assert merges.merge_edge_table(spark, edges_path, log_path, table_path) == {
        "ignored_events": 2,
        "batches": 1,
    }
    quarantined_df = spark.read.parquet(f"{table_path}.rejected").select(
        "event_id", "reason"
    )
    assert_same_rows(quarantined_df, [(1, "unknown_kind"), (2, "missing_account")])


def test_late_event_updates_daily_counts_from_event_date_onward(spark, tmp_path):
    daily_table = merges.DailyFollowerTable(spark, str(tmp_path))
    daily_table.start(frame(spark, [(1, 9)]))
    daily_table.apply(
        create_events_df(spark, (5, 2, 9, "follow", 5), (6, 1, 9, "unfollow", 6))
    )
    assert_same_rows(
        daily_table.read(), [(9, date(2025, 3, 5), 2, 1), (9, date(2025, 3, 6), 1, -1)]
    )
    for _ in range(2):
        daily_table.apply(
            create_events_df(spark, (1, 2, 9, "follow", 3), (2, 3, 9, "follow", 3))
        )
        assert_same_rows(
            daily_table.read(),
            [
                (9, date(2025, 3, 3), 3, 2),
                (9, date(2025, 3, 5), 3, 0),
                (9, date(2025, 3, 6), 2, -1),
            ],
        )


def test_follower_sketches_have_bounded_size_and_ignore_duplicates(spark, tmp_path):
    sketch_table = merges.FollowerSketchTable(spark, str(tmp_path))
    estimates = []
    for start, end in ((0, 60_000), (40_000, 100_000), (10_000, 70_000)):
        sketch_table.add(spark.range(start, end).selectExpr("id AS src", "7 AS dst"))
        estimates += [estimate for _, estimate in to_tuples(sketch_table.read())]
    assert estimates[:2] == pytest.approx([60_000, 100_000], rel=0.1)
    assert estimates[2] == estimates[1]
    sketches_df = spark.read.parquet(f"{tmp_path}/0*", recursiveFileLookup=True)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000
