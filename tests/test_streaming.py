"""Check that streams resume without losing or double-counting input. The malformed lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgeflow.sources.tables import EDGE_SCHEMA, EVENT_SCHEMA
from edgeflow.streaming.counts import FollowerCountStream, WordCountStream
from edgeflow.streaming.follow_log import (
    CycleAlertStream,
    EdgeStateStream,
    FollowBackStream,
    FollowBurstStream,
    TrendingStream,
)
from edgeflow.streaming.graph import CycleCountStream, PathCountStream
from tests.helpers import to_arrow_table, assert_same_rows, write_text_files


def timestamp_at(minute: int) -> datetime:
    return datetime(2025, 3, 3) + timedelta(minutes=minute)


def make_follow_event(
    event_id: int, src: int, dst: int, minute: int, delay: int = 0
) -> tuple:
    return (
        event_id,
        src,
        dst,
        "follow",
        timestamp_at(minute),
        timestamp_at(minute + delay),
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def make_job(spark, inbox, tmp_path):
    return lambda stream_cls, **options: stream_cls(
        spark, str(inbox), str(tmp_path / "out"), **options
    )


def write_input_file(inbox, rows, schema=EVENT_SCHEMA) -> None:
    pq.write_table(
        to_arrow_table(rows, schema), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


def run_with_crash_recovery(job) -> None:
    """Fail the job after it writes a micro-batch but before Spark commits it, then restart the job."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.run()
    job.apply = original_apply
    job.run()


def test_follower_counts_and_rejected_lines_recover_after_crash(spark, make_job, inbox):
    job = make_job(FollowerCountStream, max_files_per_batch=1)
    write_text_files(inbox, "1,9\nsrc,dst\n", "2,9\n1,8\n")
    assert job.run() == {"last_batch": 1}
    write_text_files(inbox, "3,9\n7\n")
    run_with_crash_recovery(job)
    write_text_files(inbox, "4,9\n")
    job.run()
    assert_same_rows(job.result(), [(9, 4), (8, 1)])
    assert_same_rows(
        spark.read.parquet(f"{job.output}/rejected"),
        [("not_integer", "src,dst"), ("missing_field", "7")],
    )


@pytest.mark.parametrize(
    ("kind", "between", "after"),
    [
        (PathCountStream, [(2, 3, 1)], [(5, 3, 9)]),
        (CycleCountStream, [], [(1, 1), (2, 1), (3, 1)]),
    ],
)
def test_edge_batch_replay_is_idempotent(make_job, inbox, kind, between, after):
    job = make_job(kind)
    write_input_file(inbox, [(1, 2), (2, 3)], EDGE_SCHEMA)
    job.run()
    assert_same_rows(job.result(), between)
    write_input_file(inbox, [(3, 1), (1, 2), (2, 2), (None, 1)], EDGE_SCHEMA)
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), after)


def test_counts_cycles_closed_by_small_batch_in_large_graph(make_job, inbox):
    job = make_job(CycleCountStream)
    for rows in (
        [(account, account + 1) for account in range(100)],
        [(12, 10), (13, 11), (50, 40)],
    ):
        write_input_file(inbox, rows, EDGE_SCHEMA)
        job.run()
    assert_same_rows(job.result(), [(10, 1), (11, 2), (12, 2), (13, 1)])


def test_word_counts_recover_after_crash(make_job, inbox):
    job = make_job(WordCountStream)
    write_text_files(inbox, "a b\n")
    job.run()
    write_text_files(inbox, "b c\n")
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), [("a", 1), ("b", 2), ("c", 1)])


def test_edge_state_counts_late_events_and_quarantines_once_after_crash(
    spark, make_job, inbox
):
    job = make_job(EdgeStateStream)
    minutes_per_week = 7 * 1440
    unfollow = (
        2,
        1,
        2,
        "unfollow",
        timestamp_at(minutes_per_week),
        timestamp_at(minutes_per_week),
    )
    for rows in (
        [unfollow],
        [make_follow_event(3, 1, 2, 5, delay=2 * minutes_per_week), unfollow],
    ):
        write_input_file(inbox, rows)
        job.run()
    write_input_file(
        inbox,
        [
            make_follow_event(1, 1, 2, 0),
            (4, 1, 2, "mute", timestamp_at(0), timestamp_at(0)),
            (5, None, 2, "follow", timestamp_at(0), timestamp_at(0)),
        ],
    )
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), [(1, 2, False, timestamp_at(minutes_per_week), 3)])
    quarantined_df = spark.read.parquet(f"{job.output}/rejected").select(
        "event_id", "reason"
    )
    assert_same_rows(quarantined_df, [(4, "unknown_kind"), (5, "missing_account")])


@pytest.mark.parametrize(
    ("kind", "options", "expected"),
    [
        (
            TrendingStream,
            {"slide": "24 hours"},
            [(timestamp_at(0), 1, 1, 1), (timestamp_at(0), 2, 1, 2)],
        ),
        (
            FollowBurstStream,
            {"min_follows": 1},
            [
                (1, timestamp_at(0), timestamp_at(0), 1),
                (2, timestamp_at(1), timestamp_at(1), 1),
            ],
        ),
        (FollowBackStream, {}, [(1, 2, 1, 2, 60_000_000)]),
    ],
)
def test_deduplicates_events_across_batches(make_job, inbox, kind, options, expected):
    job = make_job(kind, **options)
    for _ in range(2):
        write_input_file(
            inbox, [make_follow_event(1, 1, 2, 0), make_follow_event(2, 2, 1, 1)]
        )
        job.run()
    assert_same_rows(job.result(), expected)


def test_cycle_alerts_recover_after_crash_and_reuse_index_on_restart(
    make_job, inbox, tmp_path
):
    pq.write_table(
        to_arrow_table([(2, 3), (3, 1), (2, 4), (4, 1)], EDGE_SCHEMA),
        tmp_path / "edges.parquet",
    )
    job = make_job(CycleAlertStream, edges=str(tmp_path / "edges.parquet"))
    write_input_file(inbox, [make_follow_event(1, 1, 2, 0)])
    job.run()
    index_files = sorted(Path(job.output, "graph").rglob("*"))

    restarted_job = make_job(CycleAlertStream, edges=str(tmp_path / "never read"))
    write_input_file(
        inbox,
        [
            make_follow_event(1, 1, 2, 0),
            make_follow_event(2, 1, 2, 5),
            make_follow_event(3, 2, 3, 5),
        ],
    )
    run_with_crash_recovery(restarted_job)
    assert_same_rows(restarted_job.result(), [(1, 1, 2, 2), (2, 1, 2, 2)])
    assert sorted(Path(job.output, "graph").rglob("*")) == index_files


def test_late_follow_in_session_gap_merges_two_bursts(spark, make_job, inbox):
    job = make_job(FollowBurstStream, min_follows=2)
    write_input_file(
        inbox,
        [make_follow_event(minute, 1, 2, minute) for minute in (0, 5, 15, 20)]
        + [make_follow_event(99, 1, 2, 10, delay=61)],
    )
    job.run()
    assert_same_rows(
        job.result(),
        [
            (1, timestamp_at(0), timestamp_at(5), 2),
            (1, timestamp_at(15), timestamp_at(20), 2),
        ],
    )
    write_input_file(inbox, [make_follow_event(10, 1, 2, 10, delay=60)])
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), [(1, timestamp_at(0), timestamp_at(20), 5)])
    assert_same_rows(
        spark.read.parquet(f"{job.output}/late").select("event_id"), [(99,)]
    )


def test_matches_follow_back_that_arrives_before_original_follow(make_job, inbox):
    job = make_job(FollowBackStream)
    write_input_file(
        inbox,
        [
            make_follow_event(2, 8, 7, 1440),
            make_follow_event(3, 8, 7, 1441),
            make_follow_event(4, 5, 6, 90_000),
        ],
    )
    job.run()
    write_input_file(inbox, [make_follow_event(1, 7, 8, 0)])
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), [(1, 2, 7, 8, 86_400_000_000)])


def test_trending_retains_counts_for_accounts_outside_top_n(make_job, inbox):
    job = make_job(TrendingStream, slide="24 hours", limit=1)
    write_input_file(
        inbox,
        [
            make_follow_event(1, 1, 8, 0),
            make_follow_event(2, 2, 8, 0),
            make_follow_event(3, 1, 9, 0),
        ],
    )
    job.run()
    write_input_file(
        inbox, [make_follow_event(4, 2, 9, 5), make_follow_event(5, 3, 9, 5)]
    )
    run_with_crash_recovery(job)
    assert_same_rows(job.result(), [(timestamp_at(0), 9, 3, 1)])
