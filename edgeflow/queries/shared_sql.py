"""Common table expressions (CTEs) shared by the queries' DuckDB statements."""

from __future__ import annotations

EDGE_PATTERN = "^([+-]?[0-9]{1,18}),([+-]?[0-9]{1,18})(,|$)"
RECORD_PATTERN = "^[+-]?[0-9]{1,18} [+-]?[0-9]{1,18} ([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?( |$)"

EXPORTED_CTE = f"""exported AS MATERIALIZED (
    SELECT try_cast(split_part(line, ',', 1) AS BIGINT) AS src, try_cast(split_part(line, ',', 2) AS BIGINT) AS dst
    FROM edge_lines WHERE regexp_matches(line, '{EDGE_PATTERN}'))"""

RECORDS_CTE = f"""records AS MATERIALIZED (
    SELECT try_cast(split_part(line, ' ', 1) AS BIGINT) AS page,
           try_cast(split_part(line, ' ', 2) AS BIGINT) AS to_page,
           try_cast(split_part(line, ' ', 3) AS DOUBLE) AS page_rank
    FROM page_lines WHERE regexp_matches(line, '{RECORD_PATTERN}') AND page_rank <= 1)"""

NON_NULL_EDGES_CTE = "complete AS MATERIALIZED (SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
FOLLOWS_CTE = "follows AS MATERIALIZED (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst)"
ACCOUNTS_CTE = "accounts AS MATERIALIZED (SELECT src AS id FROM follows UNION SELECT dst FROM follows)"
NEIGHBOURS_CTE = "neighbours AS MATERIALIZED (SELECT src, dst FROM follows UNION SELECT dst, src FROM follows)"
CRAWL_CTES = """links AS MATERIALIZED (SELECT src, dst FROM page_links WHERE src <> 0 AND dst IS NOT NULL),
    crawled AS MATERIALIZED (SELECT src AS id FROM links UNION SELECT dst FROM links WHERE dst <> 0)"""

CHANGES_CTE = """changes AS MATERIALIZED (
    SELECT DISTINCT * FROM follow_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND kind IN ('follow', 'unfollow'))"""

MERGED_EDGES_CTES = """latest AS MATERIALIZED (
        SELECT * FROM changes
        QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
    merged AS MATERIALIZED (
        SELECT src, dst, event_id AS last_event_id FROM latest WHERE kind = 'follow'
        UNION SELECT src, dst, NULL FROM complete ANTI JOIN latest USING (src, dst))"""

ON_TIME_FOLLOWS_CTE = """timely AS MATERIALIZED (
    SELECT DISTINCT * FROM follow_events
    WHERE kind = 'follow' AND src <> dst AND logged_time <= event_time + INTERVAL 1 HOUR)"""


def closed_walks(first_edges: str, other_edges: str | None = None) -> str:
    """Build a subquery with one row (a, b, c) per a -> b in `first_edges` and b -> c, c -> a in `other_edges`."""
    other_edges = other_edges or first_edges
    return f"""(SELECT x.src AS a, x.dst AS b, y.dst AS c
                FROM {first_edges} x JOIN {other_edges} y ON y.src = x.dst JOIN {other_edges} z ON z.src = y.dst AND z.dst = x.src)"""


def build_uniform_rank_cte(prefix: str, nodes: str) -> str:
    """Build the CTE `<prefix>0`, which assigns all `nodes` the same initial rank."""
    return f"{prefix}0 AS MATERIALIZED (SELECT id, 1 / count(*) OVER () AS rank FROM {nodes})"


def build_pagerank_ctes(prefix: str, links: str, iterations: int = 10) -> str:
    """Build one CTE of (id, rank, previous, mass) per PageRank iteration.

    The CTEs are named `<prefix>1`, `<prefix>2`, ... and start from the ranks in `<prefix>0`.
    """
    ctes = [
        f"""{prefix}_shares AS MATERIALIZED (
            SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM {links})"""
    ]
    for i in range(iterations):
        ctes.append(
            f"""{prefix}{i + 1} AS MATERIALIZED (
                SELECT id, 0.15 / n + 0.85 * (received + mass / n) AS rank, previous, mass
                FROM (SELECT id, rank AS previous, coalesce(total, 0) AS received, count(*) OVER () AS n,
                             sum(rank - coalesce(total, 0)) OVER () AS mass
                      FROM {prefix}{i} LEFT JOIN (
                          SELECT dst AS id, sum(rank * share) AS total
                          FROM {prefix}_shares JOIN {prefix}{i} ON id = src GROUP BY dst) USING (id)))"""
        )
    return ",\n".join(ctes)
