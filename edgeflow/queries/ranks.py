"""Queries for PageRank and related link analysis algorithms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from edgeflow.jobs import ranks as jobs
from edgeflow.operators import influence
from edgeflow.plans.metrics import create_report_df
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.queries.shared_sql import (
    ACCOUNTS_CTE,
    CHANGES_CTE,
    NON_NULL_EDGES_CTE,
    CRAWL_CTES,
    FOLLOWS_CTE,
    MERGED_EDGES_CTES,
    RECORDS_CTE,
    closed_walks,
    build_uniform_rank_cte,
    build_pagerank_ctes,
)
from edgeflow.sources.tables import write_text_folder, read_table, table_path
from edgeflow.sources.text import parse_bracketed_pairs, read_delimited, read_lines

_CHAINS = """chains AS MATERIALIZED (
    SELECT page, CASE WHEN page = 0 OR page % k = 0 THEN 0 ELSE page + 1 END AS to_page,
           CASE WHEN page = 0 THEN 0 ELSE 1 / (k * k) END AS page_rank
    FROM (SELECT k, unnest(range(k * k + 1)) AS page
          FROM (SELECT floor(sqrt(count(*)))::BIGINT AS k FROM page_lines)))"""


def chain_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a graph of k chains of k pages as text and read it back.

    k is the largest integer whose square does not exceed the graph file's line count.
    """
    output_path = new_scratch_path(spark, "graph")
    jobs.export_chain_graph(spark, _get_chain_length(spark, data_dir), output_path)
    return read_delimited(
        spark,
        output_path,
        "page BIGINT, to_page BIGINT, page_rank DOUBLE",
        separator=" ",
    )


CHAIN_GRAPH_EXPORT_SQL = f"WITH {_CHAINS} SELECT * FROM chains"


def pagerank_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of the chain graph after ten iterations."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_chains(spark, _get_chain_length(spark, data_dir), output_path)
    return parse_bracketed_pairs(
        read_lines(spark, output_path), ("page", "bigint"), ("page_rank", "double")
    ).drop("line")


PAGERANK_CHAINS_SQL = f"""
    WITH {_CHAINS}, links AS (SELECT page AS src, to_page AS dst, page AS id FROM chains WHERE page > 0),
    {build_uniform_rank_cte("r", "links")}, {build_pagerank_ctes("r", "(SELECT src, dst FROM links)")}
    SELECT id AS page, rank AS page_rank FROM r10 UNION ALL SELECT 0, 0"""


def pagerank_graph_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph file's PageRank after ten iterations, redistributing dangling mass one iteration late."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_graph_file(
        spark,
        write_text_folder(read_table(spark, data_dir, "page_lines")),
        output_path,
        iterations=10,
    )
    return jobs.read_iteration(spark, output_path, 10).deferred_ranks("page")


_DEFERRED_STEPS = ",\n".join(f"""sent{i} AS MATERIALIZED (
            SELECT dst AS id, sum((rank + 0.85 * mass / n) * share) AS total
            FROM shares JOIN r{i} ON id = src GROUP BY dst),
        r{i + 1} AS MATERIALIZED (
            SELECT id, 0.15 / n + 0.85 * coalesce(total, 0) AS rank, n,
                   (SELECT coalesce(sum(total), 0) FROM sent{i} ANTI JOIN r0 USING (id)) AS mass
            FROM r0 LEFT JOIN sent{i} USING (id))""" for i in range(10))
PAGERANK_GRAPH_FILE_SQL = f"""
    WITH {RECORDS_CTE},
    shares AS MATERIALIZED (SELECT page AS src, to_page AS dst, 1 / count(*) OVER (PARTITION BY page) AS share
                            FROM (SELECT DISTINCT page, to_page FROM records WHERE page <> 0)),
    r0 AS MATERIALIZED (SELECT page AS id, max(page_rank) AS rank, count(*) OVER () AS n, 0::DOUBLE AS mass
                        FROM records WHERE page <> 0 GROUP BY page),
    {_DEFERRED_STEPS}
    SELECT id AS page, rank AS page_rank FROM r10"""


def pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration metrics for a ten-iteration run on the crawl that stops after four and resumes."""
    input_path = table_path(data_dir, "page_links")
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_crawl(spark, input_path, output_path, iterations=4)
    history = jobs.rank_crawl(spark, input_path, output_path, iterations=10)[
        "iterations"
    ]
    metrics_df = create_report_df(
        spark,
        history,
        "iteration INT, dangling_mass DOUBLE, total_change DOUBLE, top_rank DOUBLE",
    )
    return metrics_df.withColumnRenamed("iteration", "round_no")


_FIGURES = " UNION ALL ".join(
    f"""SELECT {i} AS round_no, coalesce(max(mass), 0) AS dangling_mass,
               coalesce(sum(abs(rank - previous)), 0) AS total_change, max(rank) AS top_rank FROM r{i}"""
    for i in range(1, 11)
)
PAGERANK_RESTART_SQL = f"WITH {CRAWL_CTES}, {build_uniform_rank_cte('r', 'crawled')}, {build_pagerank_ctes('r', 'links')} {_FIGURES}"


def pagerank_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of every account in the full follower graph after ten iterations."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_accounts(
        spark,
        table_path(data_dir, "follow_edges"),
        table_path(data_dir, "user_nodes"),
        output_path,
    )
    return spark.read.parquet(output_path)


PAGERANK_FOLLOWERS_SQL = f"""
    WITH {NON_NULL_EDGES_CTE},
    everyone AS (SELECT src AS id FROM complete UNION SELECT dst FROM complete
                 UNION SELECT user_id FROM user_nodes WHERE user_id IS NOT NULL),
    {build_uniform_rank_cte("r", "everyone")}, {build_pagerank_ctes("r", "complete")}
    SELECT id AS user_id, rank AS page_rank FROM r10"""


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl until every rank is within 0.1% of its converged value."""
    output_path = new_scratch_path(spark, "ranks")
    jobs.rank_crawl_until_settled(
        spark, table_path(data_dir, "page_links"), output_path
    )
    return spark.read.parquet(output_path)


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's stored rank before the logged events and its refreshed rank after them."""
    ranks_path = new_scratch_path(spark, "ranks")
    jobs.refresh_ranks(
        spark,
        table_path(data_dir, "follow_edges"),
        table_path(data_dir, "follow_events"),
        ranks_path,
    )
    return (
        jobs.get_rank_table(spark, ranks_path)
        .read()
        .toDF("user_id", "old_rank", "new_rank")
    )


PAGERANK_REFRESH_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, {FOLLOWS_CTE}, {ACCOUNTS_CTE}, {CHANGES_CTE}, {MERGED_EDGES_CTES},
    {build_uniform_rank_cte("earlier", "accounts")}, {build_pagerank_ctes("earlier", "follows")},
    present AS MATERIALIZED (SELECT src, dst FROM merged WHERE src <> dst),
    carried AS (SELECT id, coalesce(rank, 1 / count(*) OVER ()) AS rank
                FROM (SELECT src AS id FROM present UNION SELECT dst FROM present) LEFT JOIN earlier10 USING (id)),
    later0 AS MATERIALIZED (SELECT id, rank / sum(rank) OVER () AS rank FROM carried),
    {build_pagerank_ctes("later", "present")}
    SELECT id AS user_id, earlier10.rank AS old_rank, later10.rank AS new_rank
    FROM later10 LEFT JOIN earlier10 USING (id)"""


def pagerank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, using each topic's curated accounts as the teleport set."""
    return influence.topic_pagerank(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "topic_accounts"),
    )


_TOPIC_STEPS = ",\n".join(f"""r{i + 1} AS MATERIALIZED (
        SELECT topic, id, sum(part) AS rank
        FROM (SELECT topic, dst AS id, 0.85 * rank * share AS part FROM r{i} JOIN shares ON id = src
              UNION ALL
              SELECT topic, id, rank * (0.15 + 0.85 * coalesce(mass, 0))
              FROM r0 LEFT JOIN (SELECT topic, sum(rank) AS mass FROM r{i} ANTI JOIN shares ON id = src
                                 GROUP BY topic) USING (topic))
        GROUP BY topic, id)""" for i in range(10))
PAGERANK_BY_TOPIC_SQL = f"""
    WITH {FOLLOWS_CTE},
    shares AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM follows),
    r0 AS MATERIALIZED (SELECT topic, user_id AS id, 1 / count(*) OVER (PARTITION BY topic) AS rank
                        FROM (SELECT DISTINCT * FROM topic_accounts)),
    {_TOPIC_STEPS}
    SELECT topic, id AS user_id, rank AS page_rank FROM r10"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return influence.hubs_and_authorities(read_table(spark, data_dir, "page_links"))


_HITS_STEPS = ",\n".join(
    f"""a{i + 1} AS MATERIALIZED (SELECT dst AS id, sum(score) / sum(sum(score)) OVER () AS score
                                       FROM links JOIN h{i} ON id = src GROUP BY dst),
        h{i + 1} AS MATERIALIZED (SELECT src AS id, sum(score) / sum(sum(score)) OVER () AS score
                                       FROM links JOIN a{i + 1} ON id = dst GROUP BY src)"""
    for i in range(10)
)
HUBS_AND_AUTHORITIES_SQL = f"""
    WITH links AS MATERIALIZED (SELECT DISTINCT src, dst FROM page_links WHERE src <> dst AND src <> 0 AND dst <> 0),
    h0 AS (SELECT DISTINCT src AS id, 1::DOUBLE AS score FROM links),
    {_HITS_STEPS}
    SELECT id AS page, coalesce(h10.score, 0) AS hub, coalesce(a10.score, 0) AS authority
    FROM h10 FULL JOIN a10 USING (id)"""


def influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by PageRank with their follower and follow cycle counts."""
    return influence.influence_report(
        read_table(spark, data_dir, "follow_edges"), limit=100
    )


INFLUENCE_REPORT_SQL = f"""
    WITH {FOLLOWS_CTE}, {ACCOUNTS_CTE}, {build_uniform_rank_cte("r", "accounts")}, {build_pagerank_ctes("r", "follows")},
    counted AS (SELECT id, count(src) AS followers, rank() OVER (ORDER BY count(src) DESC) AS follower_place
                FROM accounts LEFT JOIN follows ON id = dst GROUP BY id)
    SELECT id AS user_id, rank AS page_rank, followers, follower_place, coalesce(closed, 0) AS cycles
    FROM r10 JOIN counted USING (id)
    LEFT JOIN (SELECT a AS id, count(*) AS closed FROM {closed_walks("follows")} GROUP BY a) USING (id)
    ORDER BY rank DESC, id LIMIT 100"""


def _get_chain_length(spark: SparkSession, data_dir: str) -> int:
    return math.isqrt(read_table(spark, data_dir, "page_lines").count())
