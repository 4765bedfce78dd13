"""Queries that load, audit and reshape the edge data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeflow.functions.lines import EDGE_FORMAT
from edgeflow.jobs import loads
from edgeflow.operators import adjacency, audits, edges
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.queries.shared_sql import (
    NON_NULL_EDGES_CTE,
    CRAWL_CTES,
    EDGE_PATTERN,
    EXPORTED_CTE,
    FOLLOWS_CTE,
    RECORDS_CTE,
)
from edgeflow.sources.folders import join_path
from edgeflow.sources.tables import (
    write_text_folder,
    read_edges,
    read_table,
    table_path,
)
from edgeflow.sources.text import (
    QUARANTINE_SCHEMA,
    parse_lines,
    default_quarantine_path,
)

CANDIDATE_MAX_IDS = (500, 10_000, 40_000, 50_000, 1_000_000, 2**63 - 1)


def edge_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge export and return each line as a typed edge or a quarantined record with its rejection reason."""
    output_path = new_scratch_path(spark, "edges")
    loads.load_edge_files(
        spark, write_text_folder(read_table(spark, data_dir, "edge_lines")), output_path
    )
    rejected_df = spark.read.schema(QUARANTINE_SCHEMA).parquet(
        default_quarantine_path(output_path)
    )
    return (
        read_edges(spark, output_path)
        .selectExpr("'ok' AS verdict", "*")
        .unionByName(rejected_df, allowMissingColumns=True)
    )


EDGE_FILE_LOAD_SQL = f"""
    WITH {EXPORTED_CTE}
    SELECT 'ok' AS verdict, src, dst, NULL::VARCHAR AS rejected_line FROM exported
    UNION ALL
    SELECT CASE WHEN text = '' THEN 'empty' WHEN text LIKE '%,%' THEN 'not_integer' ELSE 'missing_field' END,
           NULL, NULL, text
    FROM (SELECT coalesce(line, '') AS text FROM edge_lines) WHERE NOT regexp_matches(text, '{EDGE_PATTERN}')"""


def graph_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph file's deduplicated links with their formatted output lines, flagging unknown targets."""
    output_path = new_scratch_path(spark, "graph")
    loads.load_graph_files(
        spark, write_text_folder(read_table(spark, data_dir, "page_lines")), output_path
    )
    return spark.read.parquet(join_path(output_path, "table"))


GRAPH_FILE_LOAD_SQL = f"""
    WITH {RECORDS_CTE},
    merged AS (SELECT page, to_page, count(*) AS copies, max(max(page_rank)) OVER (PARTITION BY page) AS page_rank
               FROM records GROUP BY page, to_page)
    SELECT *, to_page = 0 OR to_page IN (SELECT page FROM records) AS target_known,
           concat_ws(' ', page, to_page, page_rank::VARCHAR::DECIMAL(38, 30)::DECIMAL(12, 10)) AS out_line
    FROM merged"""


def edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in the edge table that affect counts."""
    return audits.quality_report(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "user_nodes"),
    )


EDGE_QUALITY_REPORT_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, listed AS (SELECT DISTINCT user_id FROM user_nodes WHERE user_id IS NOT NULL)
    SELECT (SELECT count(*) FROM follow_edges) AS total_rows,
           (SELECT count(*) FROM follow_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
           count(*) FILTER (src = dst) AS self_follow_rows,
           count(*) - count(DISTINCT (src, dst)) AS repeated_rows,
           count(*) FILTER (src NOT IN (FROM listed)) AS unknown_src_rows,
           count(*) FILTER (dst NOT IN (FROM listed)) AS unknown_dst_rows,
           (SELECT count(*) FROM (FROM listed EXCEPT SELECT unnest([src, dst]) FROM complete)) AS idle_accounts
    FROM complete"""


def edges_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct edge with its occurrence count."""
    output_path = new_scratch_path(spark, "edges")
    loads.deduplicate_edges(spark, table_path(data_dir, "follow_edges"), output_path)
    return spark.read.parquet(output_path)


EDGES_DEDUPLICATED_SQL = f"WITH {NON_NULL_EDGES_CTE} SELECT src, dst, count(*) AS copies FROM complete GROUP BY src, dst"


def incident_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge once per endpoint, so a single key lookup finds all of an account's neighbours."""
    return edges.incident_edges(read_table(spark, data_dir, "follow_edges"))


INCIDENT_EDGES_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT src AS user_id, 'A' AS side, dst AS other_id FROM complete UNION ALL SELECT dst, 'B', src FROM complete"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of accounts that follow each other."""
    return edges.find_mutual_edges(read_table(spark, data_dir, "follow_edges")).toDF(
        "user_a", "user_b"
    )


MUTUAL_FOLLOWS_SQL = f"""
    WITH {FOLLOWS_CTE}
    SELECT src AS user_a, dst AS user_b FROM follows WHERE src < dst INTERSECT SELECT dst, src FROM follows"""


def following_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of accounts that each account follows."""
    return adjacency.following_sets(read_table(spark, data_dir, "follow_edges"))


FOLLOWING_SETS_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT src AS user_id, list_sort(list(DISTINCT dst)) AS followees, count(DISTINCT dst) AS followee_count
    FROM complete GROUP BY src"""


def follower_list_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's complete follower list in chunks of 1000."""
    return adjacency.follower_chunks(
        read_table(spark, data_dir, "follow_edges"), size=1000
    )


FOLLOWER_LIST_CHUNKS_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT dst AS user_id, chunk_no, list(src ORDER BY src) AS follower_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS chunk_no
          FROM (SELECT DISTINCT * FROM complete))
    GROUP BY dst, chunk_no"""


def follower_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample up to 20 followers per account, producing a graph without hubs for test runs."""
    return adjacency.follower_sample(
        read_table(spark, data_dir, "follow_edges"), size=20
    )


def page_outlink_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled page's link targets, flagging dangling pages."""
    return adjacency.outlink_lists(read_table(spark, data_dir, "page_links"))


PAGE_OUTLINK_LISTS_SQL = f"""
    WITH {CRAWL_CTES}
    SELECT id AS page, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS targets,
           count(dst) AS out_degree, count(*) FILTER (dst <> 0) = 0 AS dangling
    FROM crawled LEFT JOIN links ON id = src GROUP BY id"""


def max_id_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges, accounts and paths within each candidate max id cutoff, for sizing a path or triangle job."""
    return audits.profile_max_id_cutoffs(
        read_table(spark, data_dir, "follow_edges"), CANDIDATE_MAX_IDS
    )


MAX_ID_SIZING_SQL = f"""
    WITH {NON_NULL_EDGES_CTE},
    bounds AS (SELECT max_id, unnest([true, false]) AS inclusive
               FROM (SELECT unnest({list(CANDIDATE_MAX_IDS)}) AS max_id)),
    ends AS (SELECT max_id, inclusive, unnest([src, dst]) AS id, unnest([1, 0]) AS leaves
             FROM bounds JOIN complete ON greatest(src, dst) <= max_id - (NOT inclusive)::INT),
    degrees AS (SELECT max_id, inclusive, id, sum(leaves) AS o, sum(1 - leaves) AS i FROM ends GROUP BY ALL)
    SELECT max_id, inclusive, coalesce(sum(o), 0)::BIGINT AS edges, count(id) AS accounts,
           coalesce(sum(i * o), 0)::BIGINT AS paths
    FROM bounds LEFT JOIN degrees USING (max_id, inclusive) GROUP BY ALL"""


def export_follower_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the followers each account gained and lost between the older export and the edge table."""
    exported_edges = parse_lines(read_table(spark, data_dir, "edge_lines"), EDGE_FORMAT)
    return audits.follower_diff(
        exported_edges, read_table(spark, data_dir, "follow_edges")
    )


EXPORT_FOLLOWER_DIFF_SQL = f"""
    WITH {EXPORTED_CTE}, {NON_NULL_EDGES_CTE}
    SELECT dst AS user_id, count(was) AS old_followers, count(now) AS new_followers,
           count(*) - count(was) AS gained, count(*) - count(now) AS lost
    FROM (SELECT DISTINCT *, 1 AS was FROM exported)
    FULL JOIN (SELECT DISTINCT *, 1 AS now FROM complete) USING (src, dst)
    GROUP BY 1 HAVING gained + lost > 0"""
