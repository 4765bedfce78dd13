"""Tests for the contents of the follow history's change log."""

from datetime import datetime

from edgeflow.jobs.merges import FollowHistory
from edgeflow.sources.tables import EVENT_SCHEMA
from tests.helpers import assert_same_rows, frame


def test_log_excludes_follows_without_events(spark, tmp_path):
    history = FollowHistory(spark, str(tmp_path))
    event_time = datetime(2025, 3, 4)
    history.start(frame(spark, [(1, 2), (3, 4)]))
    history.apply(
        frame(spark, [(7, 1, 2, "unfollow", event_time, event_time)], EVENT_SCHEMA)
    )
    assert_same_rows(
        history.read(), [(1, 2, 1, None, event_time), (3, 4, 1, None, None)]
    )
    log_df = spark.read.parquet(str(tmp_path / "log"), recursiveFileLookup=True)
    assert_same_rows(log_df.select("src", "dst", "event_id"), [(1, 2, None), (1, 2, 7)])
