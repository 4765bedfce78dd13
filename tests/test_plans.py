"""Tests for skew handling, broadcast size checks, and the lifecycle of materialized tables."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from edgeflow.operators.paths import join_closing_edges
from edgeflow.plans.links import PartitionedEdges
from edgeflow.plans.metrics import describe_plan
from edgeflow.plans.ordering import add_row_numbers, top_n_per_group
from edgeflow.plans.scratch import (
    get_shared_dir,
    materialize,
    store_at,
    temporary_tables,
)
from edgeflow.plans.skew import LANE, SaltPlan, attach, many_to_many_join
from tests.helpers import assert_same_rows, to_tuples

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with 16 shuffle partitions, and with partition coalescing and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.edgeflow.minLaneRows", "100")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return a table of distinct edges, a third of which have account 0 as their source."""
    return materialize(
        wide.range(NUM_ROWS).selectExpr(
            "IF(id % 3 = 0, 0, 1 + id % 1000) AS src", "id AS dst"
        )
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        count for _, count in to_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(wide, skewed, how):
    lookup = materialize(wide.range(600).selectExpr("id AS src", "id * 2 AS value"))
    assert_same_rows(
        attach(skewed, lookup, how=how), skewed.frame.join(lookup.frame, "src", how)
    )


def test_lookup_and_message_passing_distribute_hot_key(wide, skewed):
    lookup = materialize(wide.range(1001).selectExpr("id AS src", "id * 2 AS value"))
    assert largest_partition_fraction(skewed.frame.join(lookup.frame, "src")) > 1 / 3
    assert largest_partition_fraction(attach(skewed, lookup)) < 1 / 8
    with PartitionedEdges(skewed) as partitioned_edges:
        messages_df = partitioned_edges.send(lookup.select("src AS id", "value"))
        assert messages_df.count() == NUM_ROWS
        assert largest_partition_fraction(messages_df) < 1 / 8


@pytest.mark.parametrize("width", [2, 200])
def test_message_passing_does_not_shuffle_cached_edges(spark, width):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", width)
    edges = materialize(session.range(100).selectExpr("id AS src", "id + 1 AS dst"))
    with PartitionedEdges(edges) as partitioned_edges:
        plan = describe_plan(
            partitioned_edges.send(
                edges.view(edges.frame.groupBy(F.expr("dst AS id")).count())
            )
        )
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize("flipped", [False, True])
def test_many_to_many_join_balances_output_partitions(wide, skewed, flipped):
    other = materialize(
        wide.range(1040).selectExpr("IF(id > 1000, 0, id) AS src", "id AS origin")
    )
    joined_df = many_to_many_join(*((other, skewed) if flipped else (skewed, other)))
    checksum = ["count(1)", "sum(dst * origin + src)"]
    assert_same_rows(
        joined_df.selectExpr(*checksum),
        skewed.frame.join(other.frame, "src").selectExpr(*checksum),
    )
    assert largest_partition_fraction(joined_df) < 1 / 6


def test_salts_thousands_of_hot_keys(wide):
    num_keys = 5000
    salt_plan = SaltPlan.of(
        ["src"], wide.range(num_keys).selectExpr("id AS src", "20 AS work"), capacity=10
    )
    salted_df = salt_plan.spread(
        wide.range(20 * num_keys).selectExpr(f"id % {num_keys} AS src", "id AS dst")
    )
    assert (
        salted_df.groupBy("src")
        .agg(F.count_distinct(LANE).alias("lanes"))
        .where("lanes > 1")
        .count()
        == num_keys
    )
    assert (
        salted_df.join(
            salt_plan.replicate(wide.range(num_keys).toDF("src")), salt_plan.join_keys
        ).count()
        == 20 * num_keys
    )


def test_heavily_duplicated_closing_edge_is_distributed_across_partitions(wide):
    paths_df = wide.range(301).selectExpr(
        "IF(id < 300, 1L, 7L) AS a", "2L AS b", "3L AS c"
    )
    triangles_df = join_closing_edges(
        paths_df,
        materialize(
            wide.range(202).selectExpr("3L AS src", "IF(id < 200, 1L, 7L) AS dst")
        ),
    )
    assert_same_rows(
        triangles_df.groupBy("a", "b", "c").count(), [(1, 2, 3, 60_000), (7, 2, 3, 2)]
    )
    assert largest_partition_fraction(triangles_df) < 1 / 6


def test_row_numbers_match_window_function_on_skewed_groups(skewed):
    expected_df = skewed.frame.selectExpr(
        "*", "row_number() OVER (PARTITION BY src ORDER BY dst DESC)"
    )
    assert_same_rows(add_row_numbers(skewed, ["src"], [F.desc("dst")]), expected_df)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in describe_plan(
        top_n_per_group(skewed.frame, ["src"], ["dst"], 5)
    )


def test_join_uses_requested_strategy_but_never_broadcasts_above_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    small, large = (
        materialize(session.range(num_rows).selectExpr("id", "id AS x"))
        for num_rows in (10, 10_000)
    )
    assert "BroadcastHashJoin" in describe_plan(
        many_to_many_join(large, small.select("id"), "broadcast")
    )
    assert "Broadcast" not in describe_plan(
        many_to_many_join(large, large.select("id"), "broadcast")
    )
    assert "SortMergeJoin" in describe_plan(
        many_to_many_join(large, small.select("id"), "merge")
    )
    assert "ShuffledHashJoin" in describe_plan(
        many_to_many_join(large, small.select("id"), "shuffle_hash")
    )
    assert not materialize(
        session.range(10).selectExpr("array_repeat(id, 1000) AS ids")
    ).fits_broadcast


def test_metrics_are_exact_when_tasks_are_retried(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    table = materialize(
        spark.range(0, 30_000, 1, 2).mapInArrow(fail_first_attempt, "id BIGINT"),
        total="sum(id)",
    )
    assert (table.rows, table.metrics["total"], table.frame.count()) == (
        30_000,
        sum(range(30_000)),
        30_000,
    )


def test_cleanup_removes_only_temporary_tables(spark, tmp_path):
    with temporary_tables():
        temp_file = Path(
            materialize(spark.range(3)).frame.inputFiles()[0].removeprefix("file://")
        )
        store_at(spark.range(3), str(tmp_path / "kept")).discard()
        assert temp_file.exists()
    assert temp_file.is_relative_to(
        os.path.abspath(get_shared_dir(spark).removeprefix("file:"))
    )
    assert not temp_file.exists()
    assert (tmp_path / "kept").exists()


def test_retained_table_is_cleaned_up_by_enclosing_scope(spark):
    with temporary_tables():
        with temporary_tables() as scope:
            retained_file = Path(
                scope.keep(materialize(spark.range(3)))
                .frame.inputFiles()[0]
                .removeprefix("file://")
            )
        assert retained_file.exists()
    assert not retained_file.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
