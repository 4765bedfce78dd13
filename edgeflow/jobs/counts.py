"""Follower count and word count jobs with text input and output.

Malformed lines are written to `quarantine`, by default `<output>.rejected`; with `strict` they
fail the job before anything is written. These jobs never write to an existing directory.
Records are delimited by `separator`, by default line breaks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.formats import (
    format_csv_line,
    format_pair_line,
    format_row_line,
)
from edgeflow.functions.lines import ACCOUNT_OR_EDGE_FORMAT, EDGE_FORMAT, LineFormat
from edgeflow.operators.counts import follower_counts, word_counts
from edgeflow.plans.metrics import describe_plan
from edgeflow.plans.scratch import materialize, temporary_tables
from edgeflow.sources import folders
from edgeflow.sources.text import (
    IngestResult,
    default_quarantine_path,
    read_lines,
    ingest_lines,
    write_lines,
)

log = logging.getLogger(__name__)

# Follower counts include only accounts whose id is divisible by this value; 1 includes all accounts.
ID_DIVISOR = 100


@temporary_tables()
def count_followers_zero_filled(
    spark: SparkSession,
    source: str,
    output: str,
    divisor: int = ID_DIVISOR,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Write 'id,count' for declared or followed accounts from input that mixes account and edge lines.

    Accounts with no followers get a count of 0. Each output file is sorted by id.
    """
    lines = read_lines(spark, source, separator)
    ingest_result, counts = _count(
        lines, output, ACCOUNT_OR_EDGE_FORMAT, divisor, quarantine, strict
    )
    rows_written = write_lines(
        counts.sortWithinPartitions("user_id"),
        format_csv_line("user_id", "followers"),
        output,
    )
    return ingest_result.report(accounts=rows_written)


@temporary_tables()
def count_followers_sorted(
    spark: SparkSession,
    source: str,
    output: str,
    divisor: int = ID_DIVISOR,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Write '(id,count)' for followed accounts, globally sorted by ascending count."""
    lines = read_lines(spark, source, separator)
    ingest_result, counts = _count(
        lines, output, EDGE_FORMAT, divisor, quarantine, strict
    )
    # Most accounts have the same small count; also sorting by id spreads ties across partitions to avoid skew.
    rows_written = write_lines(
        counts.orderBy("followers", "user_id"),
        format_pair_line("user_id", "followers"),
        output,
    )
    return ingest_result.report(accounts=rows_written)


@temporary_tables()
def export_follower_counts(
    spark: SparkSession,
    source: str,
    output: str,
    divisor: int = ID_DIVISOR,
    quarantine: str | None = None,
    strict: bool = False,
    separator: str | None = None,
) -> dict:
    """Write unsorted follower counts as '(id,count)' to `output`/pairs and as '[id,count]' to `output`/rows."""
    lines = read_lines(spark, source, separator)
    ingest_result, counts = _count(
        lines, output, EDGE_FORMAT, divisor, quarantine, strict
    )
    log.info("follower count plan:\n%s", describe_plan(counts))
    table = materialize(counts)
    write_lines(
        table.frame,
        format_pair_line("user_id", "followers"),
        folders.join_path(output, "pairs"),
    )
    write_lines(
        table.frame,
        format_row_line("user_id", "followers"),
        folders.join_path(output, "rows"),
    )
    return ingest_result.report(accounts=table.rows)


def count_words(
    spark: SparkSession, source: str, output: str, separator: str | None = None
) -> dict:
    """Write '(word,count)' for every space-separated word in a directory of UTF-8 text files."""
    folders.require_path_absent(spark, output)
    counts = word_counts(read_lines(spark, source, separator))
    return {
        "words": write_lines(counts, format_pair_line("word", "occurrences"), output)
    }


def _count(
    lines: DataFrame,
    output: str,
    line_format: LineFormat,
    divisor: int,
    quarantine: str | None,
    strict: bool,
) -> tuple[IngestResult, DataFrame]:
    folders.require_path_absent(lines.sparkSession, output)
    account_filter = F.expr(f"dst % {divisor:d} = 0")
    ingest_result = ingest_lines(
        lines,
        line_format,
        quarantine or default_quarantine_path(output),
        strict,
        account_filter,
    )
    return ingest_result, follower_counts(ingest_result.accepted.frame)
