"""Follower, degree and word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.jobs import counts as jobs
from edgeflow.operators import counts, folds
from edgeflow.operators.edges import drop_null_endpoints
from edgeflow.operators.paths import count_paths_per_account
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.queries.shared_sql import (
    NON_NULL_EDGES_CTE,
    EDGE_PATTERN,
    EXPORTED_CTE,
    FOLLOWS_CTE,
)
from edgeflow.sources.folders import join_path
from edgeflow.sources.tables import write_text_folder, read_table
from edgeflow.sources.text import (
    parse_bracketed_pairs,
    read_delimited,
    read_lines,
    read_numbered_lines,
)


def follower_count_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower report for a directory of account and edge files, with 0 for accounts without followers."""
    input_path = write_text_folder(
        read_table(spark, data_dir, "node_lines").union(
            read_table(spark, data_dir, "edge_lines")
        )
    )
    output_path = new_scratch_path(spark, "followers")
    jobs.count_followers_zero_filled(spark, input_path, output_path)
    return read_delimited(spark, output_path, "user_id BIGINT, followers BIGINT")


FOLLOWER_COUNT_ZERO_FILLED_SQL = f"""
    WITH lines AS (SELECT line FROM node_lines UNION ALL SELECT line FROM edge_lines)
    SELECT user_id, sum(follower)::BIGINT AS followers
    FROM (SELECT try_cast(line AS BIGINT) AS user_id, 0 AS follower
          FROM lines WHERE regexp_full_match(line, '[+-]?[0-9]{{1,18}}')
          UNION ALL
          SELECT try_cast(split_part(line, ',', 2) AS BIGINT), 1
          FROM lines WHERE regexp_matches(line, '{EDGE_PATTERN}'))
    WHERE user_id % 100 = 0 GROUP BY user_id"""


def follower_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower report sorted by ascending count, with each row's position in the output as `place`."""
    output_path = new_scratch_path(spark, "followers")
    jobs.count_followers_sorted(
        spark, write_text_folder(read_table(spark, data_dir, "edge_lines")), output_path
    )
    output_df = parse_bracketed_pairs(
        read_numbered_lines(spark, output_path),
        ("user_id", "bigint"),
        ("followers", "bigint"),
    )
    return output_df.selectExpr("user_id", "followers", "position AS place")


FOLLOWER_COUNT_SORTED_SQL = f"""
    WITH {EXPORTED_CTE}
    SELECT dst AS user_id, count(*) AS followers, row_number() OVER (ORDER BY count(*), dst) AS place
    FROM exported WHERE dst % 100 = 0 GROUP BY dst"""


def follower_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower report with each account's exported line in both pair and row format."""
    output_path = new_scratch_path(spark, "followers")
    jobs.export_follower_counts(
        spark, write_text_folder(read_table(spark, data_dir, "edge_lines")), output_path
    )
    pairs_df, rows_df = (
        parse_bracketed_pairs(
            read_lines(spark, join_path(output_path, subdir)),
            ("user_id", "bigint"),
            ("total_count", "bigint"),
        )
        for subdir in ("pairs", "rows")
    )
    return pairs_df.join(rows_df, ["user_id", "total_count"]).toDF(
        "user_id", "total_count", "pair_line", "row_line"
    )


FOLLOWER_COUNT_EXPORT_SQL = f"""
    WITH {EXPORTED_CTE}
    SELECT dst AS user_id, count(*) AS total_count,
           printf('(%d,%d)', dst, count(*)) AS pair_line, printf('[%d,%d]', dst, count(*)) AS row_line
    FROM exported WHERE dst % 100 = 0 GROUP BY dst"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated word in the text."""
    output_path = new_scratch_path(spark, "words")
    jobs.count_words(
        spark,
        write_text_folder(
            read_table(spark, data_dir, "text_lines").dropna(subset="line")
        ),
        output_path,
    )
    return parse_bracketed_pairs(
        read_lines(spark, output_path), ("word", "string"), ("occurrences", "bigint")
    ).drop("line")


WORD_COUNT_SQL = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
          FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '')
    GROUP BY word"""


def follower_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and distinct follower counts for every account that is followed or listed in `user_nodes`."""
    return counts.listed_follower_counts(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "user_nodes"),
    )


FOLLOWER_COUNT_ALL_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}, listed AS (SELECT DISTINCT user_id FROM user_nodes WHERE user_id IS NOT NULL)
    SELECT coalesce(dst, user_id) AS user_id, count(src) AS follow_rows,
           count(DISTINCT src) FILTER (src <> dst) AS followers, count(listed.user_id) > 0 AS listed
    FROM complete FULL JOIN listed ON user_id = dst GROUP BY 1"""


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree, out-degree and number of two-hop paths through it, to identify hubs."""
    return count_paths_per_account(read_table(spark, data_dir, "follow_edges"))


USER_DEGREES_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT user_id, coalesce(i, 0) AS in_degree, coalesce(o, 0) AS out_degree, coalesce(i * o, 0) AS paths_through
    FROM (SELECT dst AS user_id, count(*) AS i FROM complete GROUP BY 1)
    FULL JOIN (SELECT src AS user_id, count(*) AS o FROM complete GROUP BY 1) USING (user_id)"""


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most followed accounts."""
    return counts.top_followed(read_table(spark, data_dir, "follow_edges"), limit=100)


TOP_FOLLOWED_SQL = f"""
    WITH {FOLLOWS_CTE}
    SELECT dst AS user_id, (row_number() OVER (ORDER BY count(*) DESC, dst))::INT AS place, count(*) AS followers,
           count(*) / (SELECT count(*) FROM follows) AS edge_share
    FROM follows GROUP BY dst QUALIFY place <= 100"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions over all accounts."""
    return counts.degree_distribution(
        read_table(spark, data_dir, "follow_edges"),
        read_table(spark, data_dir, "user_nodes"),
    )


DEGREE_DISTRIBUTION_SQL = f"""
    WITH {FOLLOWS_CTE},
    everyone AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows
                 UNION SELECT user_id FROM user_nodes WHERE user_id IS NOT NULL),
    degrees AS (SELECT 'in' AS direction, count(dst) AS degree FROM everyone LEFT JOIN follows ON id = dst GROUP BY id
                UNION ALL SELECT 'out', count(src) FROM everyone LEFT JOIN follows ON id = src GROUP BY id)
    SELECT direction, degree, count(*) AS accounts,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM everyone)
               AS share_at_least
    FROM degrees GROUP BY direction, degree"""


def follower_checksum_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an XOR checksum of each account's follower ids, for comparing copies of the graph."""
    edges = drop_null_endpoints(read_table(spark, data_dir, "follow_edges"))
    checksums = folds.fold_by_key(
        edges,
        "dst",
        "src",
        F.lit(0).cast("long"),
        lambda left, right: left.bitwiseXOR(right),
    )
    return checksums.toDF("user_id", "checksum")


FOLLOWER_CHECKSUM_FOLD_SQL = f"""
    WITH {NON_NULL_EDGES_CTE} SELECT dst AS user_id, bit_xor(src) AS checksum FROM complete GROUP BY dst"""


def follower_summary_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's follow row count, lowest follower id and three highest distinct follower ids."""

    def merge_summaries(left: Column, right: Column) -> Column:
        return F.struct(
            (left["rows"] + right["rows"]).alias("rows"),
            F.least(left["lowest"], right["lowest"]).alias("lowest"),
            F.slice(
                F.sort_array(
                    F.array_union(left["highest"], right["highest"]), asc=False
                ),
                1,
                3,
            ).alias("highest"),
        )

    def add_follower(acc: Column, follower: Column) -> Column:
        return merge_summaries(
            acc,
            F.struct(
                F.lit(1).alias("rows"),
                follower.alias("lowest"),
                F.array(follower).alias("highest"),
            ),
        )

    zero_value = F.expr(
        "CAST(struct(0, NULL, array()) AS STRUCT<rows BIGINT, lowest BIGINT, highest ARRAY<BIGINT>>)"
    )
    summaries = folds.aggregate_by_key(
        drop_null_endpoints(read_table(spark, data_dir, "follow_edges")),
        "dst",
        "src",
        zero_value,
        add_follower,
        merge_summaries,
    )
    return summaries.select("dst", "state.*").toDF(
        "user_id", "follow_rows", "lowest_follower", "highest_followers"
    )


FOLLOWER_SUMMARY_AGGREGATE_SQL = f"""
    WITH {NON_NULL_EDGES_CTE}
    SELECT dst AS user_id, count(*) AS follow_rows, min(src) AS lowest_follower,
           list_reverse_sort(list(DISTINCT src))[1:3] AS highest_followers
    FROM complete GROUP BY dst"""
