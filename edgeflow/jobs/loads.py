"""Jobs that validate raw files or derive tables from the edge table, overwriting any previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.formats import format_graph_line
from edgeflow.functions.lines import EDGE_FORMAT, GRAPH_RECORD_FORMAT
from edgeflow.operators.edges import count_edge_copies
from edgeflow.operators.pages import merge_duplicate_links
from edgeflow.operators.triangles import UndirectedGraph, canonicalize_cycles
from edgeflow.plans.scratch import store_at, temporary_tables
from edgeflow.sources import folders
from edgeflow.sources.tables import read_edges
from edgeflow.sources.text import (
    parse_lines,
    default_quarantine_path,
    read_lines,
    ingest_lines,
    write_lines,
)


@temporary_tables()
def load_edge_files(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Load 'src,dst' text files into a typed edge table and quarantine invalid lines with a rejection reason.

    Records are delimited by `separator`, by default line breaks. The validation pass stores only rejected
    lines, so each edge is written once, and only if the load proceeds.
    """
    lines = read_lines(spark, source, separator)
    ingest_result = ingest_lines(
        lines,
        EDGE_FORMAT,
        quarantine or default_quarantine_path(output),
        strict,
        keep=F.lit(False),
    )
    return ingest_result.report(
        loaded=_overwrite_table(
            parse_lines(lines, EDGE_FORMAT)
            .where("verdict = 'ok'")
            .select("src", "dst"),
            output,
        )
    )


@temporary_tables()
def load_graph_files(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> dict:
    """Merge duplicate graph records and write them to `output`/table and, with ten-decimal ranks, `output`/text."""
    ingest_result = ingest_lines(
        read_lines(spark, source),
        GRAPH_RECORD_FORMAT,
        quarantine or default_quarantine_path(output),
        strict,
    )
    merged = merge_duplicate_links(ingest_result.accepted.frame).withColumn(
        "out_line", format_graph_line("page", "to_page", "page_rank")
    )
    with folders.replacing(spark, output) as target:
        table = store_at(
            merged,
            folders.join_path(target, "table"),
            unknown_targets="count_if(NOT target_known)",
        )
        write_lines(
            table.frame, table.frame.out_line, folders.join_path(target, "text")
        )
    return ingest_result.report(links=table.rows, **table.metrics)


def deduplicate_edges(spark: SparkSession, source: str, output: str) -> dict:
    """Write a table with one row per distinct edge and its occurrence count."""
    return {
        "edges": _overwrite_table(count_edge_copies(read_edges(spark, source)), output)
    }


@temporary_tables()
def list_cycles(spark: SparkSession, source: str, output: str) -> dict:
    """Write a table with one row per directed 3-cycle, rotated so that the smallest id comes first."""
    return {
        "cycles": _overwrite_table(
            canonicalize_cycles(UndirectedGraph(read_edges(spark, source)).cycles()),
            output,
        )
    }


def _overwrite_table(df: DataFrame, path: str) -> int:
    with folders.replacing(df.sparkSession, path) as target:
        return store_at(df, target).rows
