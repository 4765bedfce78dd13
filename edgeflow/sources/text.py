"""Read, validate, quarantine and write directories of headerless text files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.formats import parse_bracketed_fields
from edgeflow.functions.lines import LineFormat
from edgeflow.plans.metrics import fingerprint, observe_metrics
from edgeflow.plans.ordering import add_row_numbers
from edgeflow.plans.scratch import MaterializedTable, get_shared_dir, materialize
from edgeflow.sources import folders

QUARANTINE_SCHEMA = "verdict STRING, rejected_line STRING"
# On lines of ids, higher compression levels take several times as long for little gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class RejectedLinesError(ValueError):
    """Raised in strict mode when the input contains malformed lines."""


@dataclass(frozen=True)
class IngestResult:
    """The valid rows of a text directory, with line counts and the quarantine path."""

    accepted: MaterializedTable
    lines_read: int
    rejected_lines: int
    quarantine: str | None

    @cached_property
    def fingerprint(self) -> str:
        """Fingerprint of the accepted rows, used to detect changed input on restart."""
        df = self.accepted.frame
        return df.selectExpr(fingerprint(*df.columns)).first()[0]

    def report(self, **counters: Any) -> dict[str, Any]:
        """Build a job report from the ingestion metrics followed by the job's own `counters`."""
        return {
            "lines_read": self.lines_read,
            "rejected_lines": self.rejected_lines,
            "quarantine": self.quarantine,
            **counters,
        }


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read UTF-8 files into a `line` column. Lines end at LF, CRLF or CR unless a separator is given."""
    return spark.read.text(path, lineSep=line_separator).selectExpr("value AS line")


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse each line into a `verdict` and either typed fields or, if invalid, the raw `rejected_line`."""
    return (
        lines.selectExpr("coalesce(line, '') AS line")
        .selectExpr("line", f"{line_format.verdict} AS verdict")
        .selectExpr(
            "verdict",
            *(
                f"IF(verdict = 'ok', {expr}, NULL) AS {name}"
                for name, expr in line_format.fields.items()
            ),
            "IF(verdict = 'ok', NULL, line) AS rejected_line",
        )
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines and their verdicts in the quarantine schema."""
    return parsed_df.where("rejected_line IS NOT NULL").select(
        "verdict", "rejected_line"
    )


def ingest_lines(
    lines: DataFrame,
    line_format: LineFormat,
    quarantine_path: str | None = None,
    strict: bool = False,
    keep: Column | None = None,
) -> IngestResult:
    """Validate lines in a single pass and return the valid rows that match the `keep` predicate.

    Rejected lines overwrite the Parquet directory `quarantine_path`, which defaults to a new directory
    under `spark.checkpoint.dir`. With `strict`, they raise `RejectedLinesError` instead.
    """
    parsed_df, observation = observe_metrics(
        parse_lines(lines, line_format), lines="count(1)"
    )
    if keep is not None:
        parsed_df = parsed_df.where(F.col("rejected_line").isNotNull() | keep)
    table = materialize(
        parsed_df.withColumn("verdict", F.expr("nullif(verdict, 'ok')")),
        rejects="count(rejected_line)",
    )
    num_rejects = table.metrics["rejects"]
    quarantine_path = quarantine_rejects(
        table.view(select_rejected_lines(table.frame), num_rejects),
        quarantine_path,
        strict,
    )
    valid_df = table.frame.where("verdict IS NULL").select(*line_format.fields)
    return IngestResult(
        MaterializedTable(valid_df, table.rows - num_rejects),
        observation.get["lines"],
        num_rejects,
        quarantine_path,
    )


def quarantine_rejects(
    rejects: MaterializedTable, path: str | None, strict: bool
) -> str | None:
    """Handle rejected lines as described in `ingest_lines` and return the quarantine path, if written."""
    if strict and rejects.rows:
        verdict, line = rejects.frame.first()
        raise RejectedLinesError(
            f"{rejects.rows} lines rejected, for example {line!r} ({verdict})"
        )
    if strict or not (path or rejects.rows):
        return None
    path = path or folders.join_path(
        get_shared_dir(rejects.spark), folders.make_unique_name("edgeflow-rejected")
    )
    with folders.replacing(rejects.spark, path) as target_path:
        rejects.frame.write.parquet(target_path)
    return path


def default_quarantine_path(output_path: str) -> str:
    """Return the default quarantine path, a sibling of the job's output directory."""
    return folders.sibling_path(output_path, "rejected")


def write_lines(df: DataFrame, line_col: Column, path: str, gzip: bool = False) -> int:
    """Write one text line per row to a new directory, optionally gzipped, and return the line count."""
    observed_df, observation = observe_metrics(df.select(line_col), lines="count(1)")
    observed_df.write.options(**(GZIP_OPTIONS if gzip else {})).text(path)
    return observation.get["lines"]


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read a job's delimited numeric output, failing on any malformed line."""
    return spark.read.csv(path, schema=schema, sep=separator, mode="FAILFAST")


def parse_bracketed_pairs(
    lines: DataFrame, key: tuple[str, str], value: tuple[str, str]
) -> DataFrame:
    """Parse '(key,value)' or '[key,value]' lines into two new columns, each specified as (name, type)."""
    fields = zip(parse_bracketed_fields("line"), (key, value))
    return lines.select(
        *(field.cast(data_type).alias(name) for field, (name, data_type) in fields), "*"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a 1-based `position`, numbered across all files in file name order."""
    lines_with_metadata = spark.read.text(path).selectExpr(
        "value AS line",
        "0 AS folder",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS slot",
    )
    # Sort by name length first so that part-100000 comes after part-99999.
    order_by = [F.length("file"), "file", "block", "slot"]
    return add_row_numbers(
        materialize(lines_with_metadata), ["folder"], order_by
    ).select("line", "position")
