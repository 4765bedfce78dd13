"""Operators for page graphs: crawled links, generated chains and graph file records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.plans.links import advance
from edgeflow.plans.scratch import materialize
from edgeflow.plans.skew import attach

# Sentinel target for dangling pages. It is not a real page and has no rank of its own.
DUMMY_PAGE = 0


def filter_crawled_links(page_links: DataFrame) -> DataFrame:
    """Return links whose source is a real page, keeping duplicates, self-loops and links to the dummy page."""
    return drop_null_endpoints(page_links).where(f"src <> {DUMMY_PAGE}")


def generate_chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """Generate (page, to_page, page_rank) records for k chains of k pages, each ending at the dummy page."""
    if k < 0:
        raise ValueError("k must not be negative")
    return spark.range(k * k + 1).selectExpr(
        "id AS page",
        f"IF(id % {max(k, 1)} = 0, {DUMMY_PAGE}, id + 1) AS to_page",
        f"IF(id = {DUMMY_PAGE}, 0D, 1D / {max(k * k, 1)}) AS page_rank",
    )


def merge_duplicate_links(records: DataFrame) -> DataFrame:
    """Deduplicate links, adding the `copies` count, the source page's maximum rank and a `target_known` flag."""
    links = materialize(
        records.groupBy("page", "to_page").agg(
            F.expr("count(1) AS copies"), F.expr("max(page_rank) AS top")
        )
    )
    pages = materialize(
        links.frame.groupBy("page").agg(F.expr("max(top) AS page_rank"))
    )
    return attach(
        links, pages, pages.select("page AS to_page", "true AS recorded"), how="left"
    ).selectExpr(
        "page",
        "to_page",
        "copies",
        "page_rank",
        f"to_page = {DUMMY_PAGE} OR recorded IS NOT NULL AS target_known",
    )


def find_chain_ends(records: DataFrame) -> DataFrame:
    """Follow each page's smallest target until reaching the dummy page, a missing page or a cycle.

    Uses pointer jumping: each iteration extends an unfinished walk with the walk starting at its current
    page, doubling its length, so a chain of n pages takes about log2(n) iterations. As long as any walk can
    still terminate, at least one does per iteration; the walks remaining after that are in cycles.
    """
    walks = materialize(
        records.where(f"page <> {DUMMY_PAGE}")
        .groupBy("page")
        .agg(F.expr("min(to_page) AS at"))
        .selectExpr("page", "at", "1L AS hops", "page AS last_page", "false AS ended")
    )
    num_unfinished = walks.rows
    while num_unfinished:
        next_walks = walks.select(
            "page AS at",
            "at AS next_at",
            "hops AS more",
            "last_page AS next_last",
            "ended AS ends",
        )
        extended_walks = attach(
            walks.where("NOT ended", rows=num_unfinished), next_walks, how="left"
        ).selectExpr(
            "page",
            "coalesce(next_at, at)",
            "hops + coalesce(more, 0)",
            "coalesce(next_last, last_page)",
            "coalesce(ends, true)",
        )
        walks = advance(
            walks,
            walks.frame.where("ended").union(extended_walks),
            unfinished="count_if(NOT ended)",
        )
        if walks.metrics["unfinished"] == num_unfinished:
            break
        num_unfinished = walks.metrics["unfinished"]

    return walks.frame.selectExpr(
        "page",
        f"CASE WHEN NOT ended THEN 'loop' WHEN at = {DUMMY_PAGE} THEN 'dummy' ELSE 'missing' END AS ending",
        "IF(ended, hops, NULL) AS hops",
        "IF(ended, last_page, NULL) AS last_page",
    )
