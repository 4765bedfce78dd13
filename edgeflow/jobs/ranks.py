"""PageRank jobs for generated chains, graph files, crawls and the follower graph."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from edgeflow.functions.formats import (
    format_exact_graph_line,
    format_graph_line,
    format_pair_line,
)
from edgeflow.functions.lines import GRAPH_RECORD_FORMAT
from edgeflow.operators.events import compare_follow_states
from edgeflow.operators.pagerank import (
    ITERATIONS,
    Iteration,
    RankGraph,
    PageRankRunner,
    pagerank_until_converged,
    pagerank,
)
from edgeflow.operators.pages import DUMMY_PAGE, generate_chain_graph
from edgeflow.plans.metrics import collect_metrics, fingerprint
from edgeflow.plans.scratch import materialize, store_at, temporary_tables
from edgeflow.sources import folders
from edgeflow.sources.keyed_table import KeyedTable
from edgeflow.sources.tables import read_accounts, read_edges, read_events
from edgeflow.sources.text import (
    default_quarantine_path,
    read_lines,
    ingest_lines,
    write_lines,
)

log = logging.getLogger(__name__)


def export_chain_graph(spark: SparkSession, k: int, output: str) -> dict:
    """Write k chains of k pages as a 'page target rank' graph file, including the dummy page's record."""
    folders.require_path_absent(spark, output)
    return {
        "records": write_lines(
            generate_chain_graph(spark, k),
            format_exact_graph_line("page", "to_page", "page_rank"),
            output,
        )
    }


@temporary_tables()
def rank_chains(
    spark: SparkSession, k: int, output: str, iterations: int = ITERATIONS
) -> dict:
    """Run PageRank on k chains of k pages and write '(page,rank)' sorted by page, starting with the dummy page."""
    folders.require_path_absent(spark, output)
    result = pagerank(
        RankGraph.of_crawl(
            generate_chain_graph(spark, k).selectExpr("page AS src", "to_page AS dst")
        ),
        iterations,
    )
    ranks = result.ranks("page").union(spark.sql(f"SELECT {DUMMY_PAGE}L, 0D"))
    write_lines(ranks.orderBy("page"), format_pair_line("page", "page_rank"), output)
    return {"pages": k * k, "dangling_mass": result.dangling_mass}


@temporary_tables()
def rank_graph_file(
    spark: SparkSession,
    source: str,
    output: str,
    iterations: int = ITERATIONS,
    quarantine: str | None = None,
    strict: bool = False,
) -> dict:
    """Run PageRank on a graph file, writing each iteration to `output`/1, /2, ...

    Dangling mass is redistributed one iteration later. Each numbered directory is itself a graph file
    with ten decimal places. Full-precision ranks are checkpointed alongside them, so a rerun resumes
    after the last completed iteration.
    """
    ingest_result = ingest_lines(
        read_lines(spark, source),
        GRAPH_RECORD_FORMAT,
        quarantine or default_quarantine_path(output),
        strict,
    )
    graph = RankGraph.of_records(ingest_result.accepted.frame)
    return ingest_result.report(
        **_run_restartable(
            graph, ingest_result.fingerprint, output, iterations, _write_graph_file
        )
    )


@temporary_tables()
def rank_crawl(
    spark: SparkSession, source: str, output: str, iterations: int = ITERATIONS
) -> dict:
    """Run PageRank on a link table, checkpointing each iteration in `output` and writing `output`/ranks.

    A rerun, whether after an interruption or with more iterations, resumes after the last completed iteration.
    """
    links = read_edges(spark, source)
    input_fingerprint = collect_metrics(
        links.selectExpr(f"{fingerprint('src', 'dst')} AS input")
    )["input"]
    report = _run_restartable(
        RankGraph.of_crawl(links),
        input_fingerprint,
        output,
        iterations,
        _measure_progress,
    )
    with folders.replacing(spark, folders.join_path(output, "ranks")) as target_path:
        read_iteration(spark, output, iterations).ranks("page").write.parquet(
            target_path
        )
    return report


@temporary_tables()
def rank_crawl_until_settled(
    spark: SparkSession,
    source: str,
    output: str,
    tolerance: float = 0.001,
    max_iterations: int = 300,
) -> dict:
    """Run PageRank on a link table until every rank converges to within `tolerance` of its limit, or fail."""
    folders.require_path_absent(spark, output)
    result = pagerank_until_converged(
        RankGraph.of_crawl(read_edges(spark, source)), tolerance, max_iterations
    )
    result.ranks("page").write.parquet(output)
    report = {
        "iterations": result.number,
        "total_change": result.progress()["total_change"],
    }
    log.info("ranks settled: %s", report)
    return report


@temporary_tables()
def rank_accounts(
    spark: SparkSession,
    edges: str,
    accounts: str,
    output: str,
    iterations: int = ITERATIONS,
) -> dict:
    """Run PageRank on all accounts in an edge table and an account list, and write a table sorted by `user_id`."""
    folders.require_path_absent(spark, output)
    result = pagerank(
        RankGraph.of_follows(read_edges(spark, edges), read_accounts(spark, accounts)),
        iterations,
    )
    output_table = store_at(result.ranks("user_id").orderBy("user_id"), output)
    return {"accounts": output_table.rows, "dangling_mass": result.dangling_mass}


@temporary_tables()
def refresh_ranks(
    spark: SparkSession,
    edges: str,
    events: str,
    table: str,
    iterations: int = ITERATIONS,
) -> dict:
    """Update a rank table after applying the events, warm-starting PageRank from the stored ranks.

    If the table does not exist, it is first initialized with the ranks of the graph before the events.
    """
    rank_table = get_rank_table(spark, table)
    follow_states = materialize(
        compare_follow_states(read_edges(spark, edges), read_events(spark, events))
    ).frame
    if not rank_table.exists():
        initial_result = pagerank(
            RankGraph.of_follows(follow_states.where("before")), iterations
        )
        rank_table.replace(
            initial_result.ranks("user_id").selectExpr("*", "NULL AS previous_rank")
        )

    previous_ranks = rank_table.read().selectExpr(
        "user_id", "page_rank AS previous_rank"
    )
    result = pagerank(
        RankGraph.of_follows(follow_states.where("after")).starting_from(
            previous_ranks.toDF("id", "rank")
        ),
        iterations,
    )
    merged = materialize(
        result.ranks("user_id").join(previous_ranks, "user_id", "full"),
        added="count_if(previous_rank IS NULL)",
        removed="count_if(page_rank IS NULL)",
    )
    # Every rank changes, so overwrite the whole table.
    rank_table.replace(merged.frame.where("page_rank IS NOT NULL"))
    return {"accounts": merged.rows - merged.metrics["removed"], **merged.metrics}


def get_rank_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `refresh_ranks`."""
    return KeyedTable(
        spark,
        path,
        "user_id BIGINT, previous_rank DOUBLE, page_rank DOUBLE",
        ["user_id"],
    )


def read_iteration(
    spark: SparkSession, output: str, iteration_number: int
) -> Iteration:
    """Load the full-precision ranks and metrics of a completed iteration of a restartable job."""
    metrics = folders.read_completed_metrics(
        spark, folders.join_path(output, iteration_number)
    )
    if metrics is None:
        raise FileNotFoundError(
            f"{output} holds no finished iteration {iteration_number}"
        )
    return Iteration.load(
        spark, folders.join_path(output, "state", iteration_number), metrics
    )


def _write_graph_file(run: PageRankRunner, iteration: Iteration, folder: str) -> dict:
    records = run.per_link(iteration.deferred_ranks("id"))
    return {
        "records": write_lines(
            records, format_graph_line("src", "dst", "page_rank"), folder
        )
    }


def _measure_progress(run: PageRankRunner, iteration: Iteration, folder: str) -> dict:
    return iteration.progress()


def _run_restartable(
    graph: RankGraph,
    input_fingerprint: str,
    output: str,
    iterations: int,
    finalize: Callable[[PageRankRunner, Iteration, str], dict],
) -> dict:
    """Run the remaining iterations, resuming after the last one completed in `output`.

    `finalize` writes to an iteration's numbered directory and returns additional metrics for it. It runs
    concurrently with the next iteration. An iteration is committed only once its directory is marked finished.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    spark = graph.pages.spark
    history: list[dict] = []
    for iteration_number in range(1, iterations + 1):
        metrics = folders.read_completed_metrics(
            spark, folders.join_path(output, iteration_number), input=input_fingerprint
        )
        if metrics is None:
            break
        history.append(metrics)
    resumed_after = len(history)

    def commit_iteration(
        run: PageRankRunner, iteration: Iteration, folder: str
    ) -> None:
        history.append(
            {
                **iteration.figures(),
                **finalize(run, iteration, folder),
                "input": input_fingerprint,
            }
        )
        folders.mark_finished(spark, folder, history[-1])
        log.info(
            "iteration %d: dangling mass %.12g",
            iteration.number,
            iteration.dangling_mass,
        )

    with PageRankRunner(graph, stepwise=True) as run, ThreadPoolExecutor(
        1
    ) as commit_pool:
        current, pending_commit = (
            read_iteration(spark, output, resumed_after) if resumed_after else run.start
        ), None
        for iteration_number in range(resumed_after + 1, iterations + 1):
            folder, state_path = folders.join_path(
                output, iteration_number
            ), folders.join_path(output, "state", iteration_number)
            for stale_path in (folder, state_path):
                folders.archive_path(spark, stale_path, "unfinished")
            current = run.advance(current, steps=1, keep_in=state_path)
            if pending_commit:
                pending_commit.result()
            pending_commit = commit_pool.submit(commit_iteration, run, current, folder)
        if pending_commit:
            pending_commit.result()
    return {"resumed_after": resumed_after, "iterations": history}
