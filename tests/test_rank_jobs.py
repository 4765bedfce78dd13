"""Tests for the PageRank jobs: reference values, output formats and restarts."""

from datetime import datetime

import pytest

from edgeflow.jobs import ranks
from edgeflow.operators.pagerank import (
    NotConvergedError,
    RankGraph,
    PageRankRunner,
    pagerank,
)
from edgeflow.plans.metrics import describe_plan
from edgeflow.sources import folders
from edgeflow.sources.tables import EVENT_SCHEMA
from tests.helpers import assert_same_rows, frame, read_output_lines, to_tuples

# Reference ranks for the first pages of a chain, given 100 chains of 100 pages and ten iterations.
EXPECTED_CHAIN_RANKS = {
    0: 0.0,
    1: 1.5888125735610845e-5,
    2: 2.9391220523344354e-5,
    10: 8.501325886262295e-5,
    11: 1.0470069929669521e-4,
    19: 1.0470069929669521e-4,
}


def read_rank_pairs(path) -> dict[int, float]:
    return {
        int(page): float(rank)
        for page, rank in (
            line.strip("()").split(",") for line in read_output_lines(path)
        )
    }


@pytest.fixture
def crawl(spark, tmp_path):
    path = str(tmp_path / "links")
    frame(
        spark, [(1, 2), (1, 2), (1, 0), (2, 3), (3, 1), (3, 4), (5, 5)]
    ).write.parquet(path)
    return path


def test_chain_ranks_match_reference_values(spark, tmp_path):
    report = ranks.rank_chains(spark, 100, str(tmp_path / "out"))
    actual = read_rank_pairs(tmp_path / "out")
    assert list(actual) == list(range(10_001))
    assert {page: actual[page] for page in EXPECTED_CHAIN_RANKS} == pytest.approx(
        EXPECTED_CHAIN_RANKS, rel=1e-12, abs=0
    )
    assert sum(actual.values()) == pytest.approx(1)
    assert (0.15 + 0.85 * report["dangling_mass"]) / 10_000 == pytest.approx(actual[1])


def test_deferred_redistribution_differs_only_by_final_dangling_share(spark, tmp_path):
    graph_path = str(tmp_path / "graph")
    deferred_path = str(tmp_path / "later")
    ranks.export_chain_graph(spark, 2, graph_path)
    assert sorted(read_output_lines(graph_path)) == [
        "0 0 0",
        "1 2 0.25",
        "2 0 0.25",
        "3 4 0.25",
        "4 0 0.25",
    ]

    history = ranks.rank_graph_file(
        spark, graph_path, deferred_path, iterations=3, strict=True
    )["iterations"]
    assert history[0]["dangling_mass"] == 0.5
    assert sorted(read_output_lines(f"{deferred_path}/1"))[:2] == [
        "1 2 0.0375000000",
        "2 0 0.2500000000",
    ]

    ranks.rank_chains(spark, 2, str(tmp_path / "at_once"), iterations=3)
    dangling_share = 0.85 * history[-1]["dangling_mass"] / 4
    expected = [
        (page, rank - dangling_share)
        for page, rank in read_rank_pairs(tmp_path / "at_once").items()
        if page
    ]
    assert_same_rows(
        ranks.read_iteration(spark, deferred_path, 3).deferred_ranks("page"), expected
    )


def test_restart_skips_completed_iterations_and_reruns_incomplete_one(
    spark, tmp_path, crawl, monkeypatch
):
    interrupted_path = str(tmp_path / "stopped")
    baseline_path = str(tmp_path / "straight")
    original_mark_finished = folders.mark_finished

    def fail_on_third_iteration(session, path, metrics):
        if path == f"{interrupted_path}/3":
            raise OSError("stopped")
        original_mark_finished(session, path, metrics)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "mark_finished", fail_on_third_iteration)
        ranks.rank_crawl(spark, crawl, interrupted_path, iterations=4)
    checkpoint_files = sorted((tmp_path / "stopped/state/2").iterdir())

    resumed, expected = (
        ranks.rank_crawl(spark, crawl, output, iterations=4)
        for output in (interrupted_path, baseline_path)
    )
    assert resumed["resumed_after"] == 2
    assert sorted((tmp_path / "stopped/state/2").iterdir()) == checkpoint_files
    assert resumed["iterations"] == [
        pytest.approx(metrics) for metrics in expected["iterations"]
    ]
    assert_same_rows(
        spark.read.parquet(f"{interrupted_path}/ranks"),
        spark.read.parquet(f"{baseline_path}/ranks"),
    )


def test_restart_raises_when_input_has_changed(spark, tmp_path, crawl):
    ranks.rank_crawl(spark, crawl, str(tmp_path / "out"), iterations=1)
    frame(spark, [(9, 1)]).write.mode("append").parquet(crawl)
    with pytest.raises(FileExistsError):
        ranks.rank_crawl(spark, crawl, str(tmp_path / "out"), iterations=2)


def test_non_convergence_raises_and_writes_no_output(spark, tmp_path, crawl):
    with pytest.raises(NotConvergedError):
        ranks.rank_crawl_until_settled(
            spark, crawl, str(tmp_path / "out"), max_iterations=2
        )
    assert not (tmp_path / "out").exists()


def test_refresh_adds_and_removes_accounts_and_warm_starts_from_stored_ranks(
    spark, tmp_path, crawl
):
    log_path = str(tmp_path / "log")
    table_path = str(tmp_path / "ranks")
    now = datetime(2025, 3, 3)
    frame(
        spark,
        [(1, 3, 4, "unfollow", now, now), (2, 8, 1, "follow", now, now)],
        EVENT_SCHEMA,
    ).write.parquet(log_path)
    assert ranks.refresh_ranks(spark, crawl, log_path, table_path, iterations=2) == {
        "accounts": 5,
        "added": 1,
        "removed": 1,
    }
    previous_ranks = to_tuples(
        ranks.get_rank_table(spark, table_path).read().select("user_id", "page_rank")
    )

    assert ranks.refresh_ranks(spark, crawl, log_path, table_path, iterations=2) == {
        "accounts": 5,
        "added": 0,
        "removed": 0,
    }
    assert_same_rows(
        ranks.get_rank_table(spark, table_path)
        .read()
        .select("user_id", "previous_rank"),
        previous_ranks,
    )


def test_ranks_sum_to_one_without_dangling_nodes(spark):
    final_state = pagerank(
        RankGraph.of_follows(frame(spark, [(1, 2), (2, 1), (3, 1)])), iterations=2
    )
    assert_same_rows(
        final_state.ranks("id"),
        [(1, 0.05 + 0.85 * (0.1 + 0.85 / 3)), (2, 0.05 + 0.85 * 1.85 / 3), (3, 0.05)],
    )
    assert final_state.dangling_mass == 0


def test_ranks_join_to_every_edge_without_shuffling_edges(spark):
    records_df = frame(
        spark,
        [(1, 2, 0.5), (1, 0, 0.5), (2, 9, 0.25)],
        "page BIGINT, to_page BIGINT, page_rank DOUBLE",
    )
    with PageRankRunner(RankGraph.of_records(records_df), stepwise=True) as runner:
        ranked_edges_df = runner.per_link(runner.start.ranks("id")).select(
            "src", "dst", "page_rank"
        )
        plan = describe_plan(ranked_edges_df)
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
        assert_same_rows(ranked_edges_df, records_df)


def test_account_ranks_are_sorted_by_id_and_include_isolated_accounts(
    spark, tmp_path, crawl
):
    frame(spark, [(9,), (None,), (1,)], "user_id BIGINT").write.parquet(
        str(tmp_path / "accounts")
    )
    ranks.rank_accounts(
        spark, crawl, str(tmp_path / "accounts"), str(tmp_path / "out"), iterations=2
    )
    output_rows = [
        row
        for part in sorted((tmp_path / "out").glob("part-*"))
        for row in to_tuples(spark.read.parquet(str(part)))
    ]
    assert [account for account, _ in output_rows] == [0, 1, 2, 3, 4, 5, 9]
    assert sum(rank for _, rank in output_rows) == pytest.approx(1)
