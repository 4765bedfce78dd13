"""Column expressions for the jobs' text output formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_csv_line(*columns: str) -> Column:
    """Format columns as a comma-separated line, e.g. `700,12`."""
    return F.concat_ws(",", *columns)


def format_pair_line(*columns: str) -> Column:
    """Format columns as a comma-separated line in parentheses, e.g. `(700,12)`."""
    return F.concat(F.lit("("), format_csv_line(*columns), F.lit(")"))


def format_row_line(*columns: str) -> Column:
    """Format columns as a comma-separated line in square brackets, e.g. `[700,12]`."""
    return F.concat(F.lit("["), format_csv_line(*columns), F.lit("]"))


def format_graph_line(page: str, target: str, rank: str) -> Column:
    """`7 8 0.0001000000`: the rank has ten decimals, half up."""
    return F.concat_ws(" ", page, target, F.format_string("%.10f", rank))


def format_exact_graph_line(page: str, target: str, rank: str) -> Column:
    """Format a graph record with enough precision for the rank to round-trip, e.g. `7 8 1.0E-4`."""
    rank_str = F.when(F.col(rank) == 0, "0").otherwise(F.col(rank).cast("string"))
    return F.concat_ws(" ", page, target, rank_str)


def parse_bracketed_fields(line: str) -> tuple[Column, Column]:
    """Parse a `(key,value)` or `[key,value]` line. Only the key may contain commas or brackets."""
    tail = F.substring_index(line, ",", -1)
    key = F.substr(line, F.lit(2), F.length(line) - F.length(tail) - 2)
    return key, F.left(tail, F.length(tail) - 1)
