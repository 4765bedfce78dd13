"""Tests for streaming cycle counts with duplicate edges across micro-batches."""

from edgeflow.queries.streams import STREAM_TRIANGLE_COUNTS_SQL
from edgeflow.streaming.graph import CycleCountStream
from tests.helpers import assert_same_rows, frame


def test_micro_batch_avoids_per_edge_shuffle_of_existing_edges(
    watched, edges, edge_shuffles, by_sql, tmp_path
):
    job = CycleCountStream(watched, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = sorted(edges)
    for batch_id, batch in enumerate((rows[::2] * 2, [*rows, (1, 1)])):
        job.apply(frame(watched, batch), batch_id)
    assert not edge_shuffles
    assert_same_rows(
        job.result(), by_sql(STREAM_TRIANGLE_COUNTS_SQL, follow_edges=rows)
    )
