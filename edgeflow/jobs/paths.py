"""Two-hop path and triangle jobs over a directory of 'src,dst' text files.

`max_id` restricts a job to account IDs up to that value, excluding it if not `inclusive`; without it
the job covers the whole graph. `distinct_ends` excludes paths that end at their start vertex.
Records are delimited by `separator` (newline by default). Malformed lines are written to `quarantine`;
with `strict` they fail the job. Metrics come from query results, so task retries cannot inflate them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.formats import format_csv_line
from edgeflow.functions.lines import EDGE_FORMAT
from edgeflow.operators.edges import within_max_id
from edgeflow.operators.paths import (
    join_closing_edges,
    list_paths,
    with_closing_edge_counts,
)
from edgeflow.operators.triangles import UndirectedGraph
from edgeflow.plans.metrics import collect_metrics, describe_plan, observe_metrics
from edgeflow.plans.scratch import materialize, temporary_tables
from edgeflow.sources import folders, text
from edgeflow.sources.text import (
    IngestResult,
    default_quarantine_path,
    read_delimited,
    read_lines,
    ingest_lines,
    write_lines,
)

log = logging.getLogger(__name__)


@temporary_tables()
def count_paths(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Count all two-hop paths exactly, as the sum of in-degree times out-degree over all accounts.

    A single aggregation yields both the degrees and the rejected lines; only the latter are materialized.
    """
    # Give each rejected line a unique ID so that the aggregation does not collapse duplicates.
    endpoints_expr = (
        "posexplode(IF(verdict = 'ok', array(src, dst), array(number))) AS (side, id)"
    )
    degrees = (
        text.parse_lines(read_lines(spark, source, separator), EDGE_FORMAT)
        .withColumn("number", F.monotonically_increasing_id())
        .selectExpr("rejected_line AS line", endpoints_expr)
        .groupBy("id", "line")
        .agg(
            F.expr("count_if(side = 0) AS leaving"),
            F.expr("count_if(side = 1) AS entering"),
        )
    )
    observed_df, observation = observe_metrics(
        degrees,
        lines="coalesce(sum(leaving), 0)",
        paths="coalesce(sum(leaving * entering), 0)",
    )
    rejects = materialize(
        text.select_rejected_lines(
            text.parse_lines(observed_df.where("line IS NOT NULL"), EDGE_FORMAT)
        )
    )
    return {
        "lines_read": observation.get["lines"],
        "rejected_lines": rejects.rows,
        "quarantine": text.quarantine_rejects(rejects, quarantine, strict),
        "edges": observation.get["lines"] - rejects.rows,
        "paths": observation.get["paths"],
    }


@temporary_tables()
def export_paths(
    spark: SparkSession,
    source: str,
    output: str,
    max_id: int | None = None,
    inclusive: bool = True,
    distinct_ends: bool = False,
    strategy: str = "auto",
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Write every two-hop path among the accounts up to `max_id` as 'a,b,c', overwriting `output`."""
    lines = read_lines(spark, source, separator)
    ingest_result = _edges(
        lines, max_id, inclusive, quarantine or default_quarantine_path(output), strict
    )
    paths = list_paths(ingest_result.accepted.frame, distinct_ends, strategy)
    with folders.replacing(spark, output) as target_path:
        rows_written = write_lines(paths, format_csv_line("a", "b", "c"), target_path)
    return ingest_result.report(paths=rows_written)


@temporary_tables()
def export_path_closure(
    spark: SparkSession,
    source: str,
    output: str,
    max_id: int | None = None,
    inclusive: bool = True,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
    gzip: bool = False,
) -> dict:
    """Write every path with distinct endpoints as 'a,b,c,n', where n counts its closing edges.

    Overwrites `output`. The result is many times the size of the input; set `gzip` to compress it.
    """
    lines = read_lines(spark, source, separator)
    ingest_result = _edges(
        lines, max_id, inclusive, quarantine or default_quarantine_path(output), strict
    )
    paths = with_closing_edge_counts(
        list_paths(ingest_result.accepted.frame, distinct_ends=True),
        ingest_result.accepted,
    )
    observed_df, observation = observe_metrics(
        paths, triangles="coalesce(sum(closing_lines), 0)"
    )
    with folders.replacing(spark, output) as target_path:
        rows_written = write_lines(
            observed_df, format_csv_line(*paths.columns), target_path, gzip
        )
    return ingest_result.report(paths=rows_written, **observation.get)


@temporary_tables()
def export_triangles(
    spark: SparkSession,
    source: str,
    path_output: str,
    triangle_output: str,
    max_id: int | None = None,
    inclusive: bool = True,
    distinct_ends: bool = False,
    strategy: str = "auto",
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Write the two-hop paths up to `max_id`, then join them to their closing edges to write 'a,b,c' triangles.

    On restart, the job reuses any stage that completed on the same edges. Partial output is
    archived and rewritten.
    """
    lines = read_lines(spark, source, separator)
    ingest_result = _edges(
        lines,
        max_id,
        inclusive,
        quarantine or default_quarantine_path(triangle_output),
        strict,
    )
    edges = ingest_result.accepted
    stages = {
        "paths": (
            path_output,
            lambda: list_paths(edges.frame, distinct_ends, strategy),
        ),
        "triangles": (
            triangle_output,
            lambda: join_closing_edges(
                read_triples(spark, path_output), edges, strategy
            ),
        ),
    }
    report = ingest_result.report(reused=[])
    for stage, (output, build_df) in stages.items():
        stage_config = {
            "stage": stage,
            "input": ingest_result.fingerprint,
            "distinct_ends": distinct_ends,
        }
        if metrics := folders.read_completed_metrics(spark, output, **stage_config):
            report[stage] = metrics["rows"]
            report["reused"].append(stage)
            continue
        folders.archive_path(spark, output, "unfinished")
        report[stage] = write_lines(build_df(), format_csv_line("a", "b", "c"), output)
        folders.mark_finished(spark, output, {**stage_config, "rows": report[stage]})
    return report


@temporary_tables()
def count_triangles(
    spark: SparkSession,
    source: str,
    max_id: int | None = None,
    inclusive: bool = False,
    repeats: str = "every_step",
    distinct_ends: bool = False,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Count triangles a -> b -> c -> a, once per rotation, among the accounts below `max_id`.

    `repeats` sets where duplicate edges count: at "every_step", at the "first_step" only (later hops
    use deduplicated followee sets) or at "none". `distinct_ends` only closes paths with a <> c.
    """
    ingest_result = _edges(
        read_lines(spark, source, separator), max_id, inclusive, quarantine, strict
    )
    count_df = UndirectedGraph(ingest_result.accepted.frame).count_closed_walks(
        repeats, distinct_ends
    )
    log.info("triangle count plan:\n%s", describe_plan(count_df))
    return ingest_result.report(**collect_metrics(count_df))


@temporary_tables()
def count_paths_and_triangles(
    spark: SparkSession,
    source: str,
    max_id: int | None = None,
    inclusive: bool = True,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Count paths and triangles up to `max_id`, extending each input edge through deduplicated followee sets."""
    ingest_result = _edges(
        read_lines(spark, source, separator), max_id, inclusive, quarantine, strict
    )
    return ingest_result.report(
        **collect_metrics(
            UndirectedGraph(ingest_result.accepted.frame).count_through_sets()
        )
    )


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of 'a,b,c' paths or triangles."""
    return read_delimited(spark, path, "a BIGINT, b BIGINT, c BIGINT")


def _edges(
    lines: DataFrame,
    max_id: int | None,
    inclusive: bool,
    quarantine: str | None,
    strict: bool,
) -> IngestResult:
    id_filter = None if max_id is None else within_max_id(max_id, inclusive)
    return ingest_lines(lines, EDGE_FORMAT, quarantine, strict, id_filter)
