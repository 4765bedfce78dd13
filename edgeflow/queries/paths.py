"""Two-hop path and triangle queries over the edge export, covering each counting method."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgeflow.functions.lines import EDGE_FORMAT
from edgeflow.jobs import paths as jobs
from edgeflow.operators.triangles import UndirectedGraph
from edgeflow.plans.metrics import create_report_df
from edgeflow.plans.scratch import new_scratch_path
from edgeflow.queries.shared_sql import EXPORTED_CTE, closed_walks
from edgeflow.sources.tables import write_text_folder, read_table
from edgeflow.sources.text import parse_lines, read_delimited

# Upper bound on the ids of the early accounts, which form a dense subgraph.
MAX_ID = 40_000

_SETS = "sets AS (SELECT DISTINCT * FROM kept)"
_UP_TO_MAX = f"{EXPORTED_CTE}, kept AS (FROM exported WHERE greatest(src, dst) <= {MAX_ID}), {_SETS}"
_BELOW_MAX = f"{EXPORTED_CTE}, kept AS (FROM exported WHERE greatest(src, dst) < {MAX_ID}), {_SETS}"


def path2_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of two-hop paths in the full export."""
    return _run_count_job(
        spark,
        data_dir,
        jobs.count_paths,
        "edges BIGINT, rejected_lines BIGINT, paths BIGINT",
    )


PATH2_CARDINALITY_SQL = f"""
    WITH {EXPORTED_CTE}
    SELECT count(*) AS edges, (SELECT count(*) FROM edge_lines) - count(*) AS rejected_lines,
           (SELECT count(*) FROM exported x JOIN exported y ON y.src = x.dst) AS paths
    FROM exported"""


def path2_bounded_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-hop paths among accounts with ids up to MAX_ID."""
    output_path = new_scratch_path(spark, "paths")
    jobs.export_paths(spark, _write_edge_files(spark, data_dir), output_path, MAX_ID)
    return jobs.read_triples(spark, output_path)


PATH2_BOUNDED_EXPORT_SQL = f"""
    WITH {_UP_TO_MAX} SELECT x.src AS a, x.dst AS b, y.dst AS c FROM kept x JOIN kept y ON y.src = x.dst"""


def path2_closure_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-hop path with distinct endpoints in the full export, with its number of closing edges."""
    output_path = new_scratch_path(spark, "closure")
    jobs.export_path_closure(
        spark, _write_edge_files(spark, data_dir), output_path, gzip=True
    )
    return read_delimited(
        spark, output_path, "a BIGINT, b BIGINT, c BIGINT, closing_lines BIGINT"
    )


PATH2_CLOSURE_EXPORT_SQL = f"""
    WITH {EXPORTED_CTE}, closing AS (SELECT src, dst, count(*) AS lines FROM exported GROUP BY ALL)
    SELECT x.src AS a, x.dst AS b, y.dst AS c, coalesce(lines, 0) AS closing_lines
    FROM exported x JOIN exported y ON y.src = x.dst AND y.dst <> x.src
    LEFT JOIN closing z ON z.src = y.dst AND z.dst = x.src"""


def triangle_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rotations of each triangle with ids up to MAX_ID, by writing two-hop paths and then closing them."""
    output_path = new_scratch_path(spark, "triangles")
    jobs.export_triangles(
        spark,
        _write_edge_files(spark, data_dir),
        new_scratch_path(spark, "paths"),
        output_path,
        MAX_ID,
    )
    return jobs.read_triples(spark, output_path)


TRIANGLE_TWO_STAGE_SQL = f"WITH {_UP_TO_MAX} SELECT * FROM {closed_walks('kept')}"


def path2_triangle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-hop paths and triangles with ids up to MAX_ID, including duplicate edges on the first hop only."""
    return _run_count_job(
        spark,
        data_dir,
        jobs.count_paths_and_triangles,
        "paths BIGINT, triangles BIGINT",
        max_id=MAX_ID,
    )


PATH2_TRIANGLE_COUNTERS_SQL = f"""
    WITH {_UP_TO_MAX}
    SELECT (SELECT count(*) FROM kept x JOIN sets y ON y.src = x.dst) AS paths, count(*) AS triangles
    FROM {closed_walks("kept", "sets")}"""


def triangle_count_below_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles with ids below MAX_ID, including duplicate edges on every hop."""
    return _run_count_job(
        spark, data_dir, jobs.count_triangles, "triangles BIGINT", max_id=MAX_ID
    )


TRIANGLE_COUNT_BELOW_MAX_SQL = (
    f"WITH {_BELOW_MAX} SELECT count(*) AS triangles FROM {closed_walks('kept')}"
)


def triangle_count_distinct_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles with ids below MAX_ID, closing only two-hop paths with distinct endpoints."""
    return _run_count_job(
        spark,
        data_dir,
        jobs.count_triangles,
        "triangles BIGINT",
        max_id=MAX_ID,
        distinct_ends=True,
    )


TRIANGLE_COUNT_DISTINCT_ENDS_SQL = f"{TRIANGLE_COUNT_BELOW_MAX_SQL} WHERE a <> c"


def triangle_count_follow_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles with ids below MAX_ID, including duplicate edges on the first hop only."""
    return _run_count_job(
        spark,
        data_dir,
        jobs.count_triangles,
        "triangles BIGINT",
        max_id=MAX_ID,
        repeats="first_step",
    )


TRIANGLE_COUNT_FOLLOW_SETS_SQL = f"WITH {_BELOW_MAX} SELECT count(*) AS triangles FROM {closed_walks('kept', 'sets')}"


def triangle_count_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full export's triangles by every method, to show the effect of duplicate edges and self-loops."""
    return UndirectedGraph(
        parse_lines(read_table(spark, data_dir, "edge_lines"), EDGE_FORMAT)
    ).count_every_way()


TRIANGLE_COUNT_VARIANTS_SQL = (
    f"WITH {EXPORTED_CTE}, sets AS (SELECT DISTINCT * FROM exported) "
    + " UNION ALL ".join(
        f"""SELECT '{repeats}' AS repeats, unnest([false, true]) AS distinct_ends,
               unnest([count(*), count(*) FILTER (a <> c)]) AS triangles FROM {walks_sql}"""
        for repeats, walks_sql in {
            "every_step": closed_walks("exported"),
            "first_step": closed_walks("exported", "sets"),
            "none": closed_walks("sets"),
        }.items()
    )
)


def _write_edge_files(spark: SparkSession, data_dir: str) -> str:
    return write_text_folder(read_table(spark, data_dir, "edge_lines"))


def _run_count_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., dict],
    schema: str,
    **options: object,
) -> DataFrame:
    report = job(
        spark,
        _write_edge_files(spark, data_dir),
        quarantine=new_scratch_path(spark, "rejected"),
        **options,
    )
    return create_report_df(spark, [report], schema)
