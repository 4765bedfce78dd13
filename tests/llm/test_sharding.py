"""Tests for weighted shard assignment, minimal rebalancing and contiguous slot numbering."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from edgeflow.llm import queries
from edgeflow.llm.sharding import assign_shards, shard_for_key, write_shards
from edgeflow.llm.tables import SCHEMAS
from edgeflow.plans.metrics import describe_plan
from tests.helpers import assert_same_rows, frame, to_tuples
from tests.llm import samples

NUM_KEYS = 40_000


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        to_tuples(
            spark.range(NUM_KEYS).groupBy(shard_for_key("id", [1, 0, 3, 4])).count()
        )
    )
    assert sizes == pytest.approx(
        {0: NUM_KEYS / 8, 2: 3 * NUM_KEYS / 8, 3: NUM_KEYS / 2}, rel=0.05
    )


@pytest.mark.parametrize(
    ("after", "allowed", "share"),
    [
        (9, "after = 8", 1 / 9),
        ([1, 1, 0, 1, 1, 1, 1, 1], "before = 2", 1 / 8),
        ([3, *[1] * 7], "after = 0", 0.175),
    ],
    ids=["added", "retired", "enlarged"],
)
def test_resharding_moves_only_necessary_records(spark, after, allowed, share):
    df = spark.range(NUM_KEYS).select(
        shard_for_key("id", 8).alias("before"),
        shard_for_key("id", after).alias("after"),
    )
    [(moved, all_allowed)] = to_tuples(
        df.where("before <> after").selectExpr("count(1)", f"every({allowed})")
    )
    assert all_allowed
    assert moved == pytest.approx(share * NUM_KEYS, rel=0.05)


def test_slots_are_independent_of_partitioning(spark, crowded):
    rows = (
        samples.make_edge_case_documents() + [samples.make_document(None, "hot")] * 60
    )
    rows += [samples.make_document(5, str(i)) for i in range(9)]
    df = samples.with_clashing_columns(samples.create_documents_df(crowded, rows))
    sharded_df = assign_shards(df.selectExpr("*", "'old' AS shard"), 3)
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    actual = to_tuples(sharded_df)
    assert_contiguous_slots([row[-2:] for row in actual])
    assert_same_rows(
        actual,
        assign_shards(
            samples.with_clashing_columns(
                samples.create_documents_df(spark, rows[::-1])
            ),
            3,
        ),
    )


def test_output_files_are_sorted_by_slot(crowded, tmp_path):
    write_shards(crowded.range(500), str(tmp_path / "out"), 2, key="id")
    shards = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        for shard in range(2)
    ]
    slots = [
        [
            slot
            for part in parts
            for slot in pq.ParquetFile(part).read()["slot"].to_pylist()
        ]
        for parts in shards
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == 500


@pytest.mark.parametrize("shards", [0, [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", shards)


def test_query_checksums_every_row_and_moves_rows_only_to_new_shard(spark, tmp_path):
    rows = samples.read_test_rows() + samples.make_edge_case_documents()
    actual = to_tuples(
        queries.stable_shards(spark, samples.write_data_dir(tmp_path, documents=rows))
    )
    data = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert_same_rows(
        [row[:4] for row in actual],
        [(key, len(text) + 1, zlib.crc32(text), "key") for key, text in data],
    )
    assert_contiguous_slots([row[4:6] for row in actual])
    assert {row[4] for row in actual} == set(range(16))
    assert {row[6] for row in actual if row[6] != row[4]} == {16}


def test_shuffles_once_and_slots_are_independent_of_shuffle_partition_count(spark):
    rows = samples.make_numbered_documents(map(str, range(500)))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "40")
    assigned = [
        assign_shards(frame(session, rows, SCHEMAS["documents"]), 2)
        for session in (spark, other_session)
    ]
    assert describe_plan(assigned[0]).count("Exchange hashpartitioning") == 1
    assert_same_rows(*assigned)
