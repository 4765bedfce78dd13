"""Input text formats, defined as SQL expressions that validate and parse a `line` column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# An id is an optional sign and up to 18 digits, so it always fits in 64 bits.
INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
# A rank is an unsigned decimal with an optional exponent.
DECIMAL_PATTERN = "(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


@dataclass(frozen=True)
class LineFormat:
    """SQL expressions for a line's validation result ('ok' or a rejection reason) and its typed fields."""

    verdict: str
    fields: Mapping[str, str]


def _leading_fields_match_sql(separator: str, *patterns: str) -> str:
    """Return a SQL predicate that checks the leading fields against `patterns`. Extra fields are allowed."""
    return rf"line RLIKE r'^{separator.join(patterns)}(?:{separator}|\z)'"


def _field_sql(separator: str, position: int, data_type: str = "BIGINT") -> str:
    return f"try_cast(substring_index(substring_index(line, '{separator}', {position}), '{separator}', -1) AS {data_type})"


EDGE_FORMAT = LineFormat(
    verdict=f"""
        CASE WHEN {_leading_fields_match_sql(",", INTEGER_PATTERN, INTEGER_PATTERN)} THEN 'ok'
             WHEN line = '' THEN 'empty'
             WHEN NOT contains(line, ',') THEN 'missing_field'
             ELSE 'not_integer' END""",
    fields={"src": _field_sql(",", 1), "dst": _field_sql(",", 2)},
)

# For input that mixes 'id' and 'src,dst' lines. A bare id is parsed as an account with a null follower.
ACCOUNT_OR_EDGE_FORMAT = LineFormat(
    verdict=rf"IF(NOT contains(line, ',') AND line RLIKE r'^{INTEGER_PATTERN}\z', 'ok', {EDGE_FORMAT.verdict})",
    fields={
        "src": f"IF(contains(line, ','), {_field_sql(',', 1)}, NULL)",
        "dst": _field_sql(",", 2),
    },
)

GRAPH_RECORD_FORMAT = LineFormat(
    verdict=f"""
        CASE WHEN {_leading_fields_match_sql(" ", INTEGER_PATTERN, INTEGER_PATTERN, DECIMAL_PATTERN)} AND {_field_sql(" ", 3, "DOUBLE")} <= 1 THEN 'ok'
             WHEN line = '' THEN 'empty'
             WHEN size(split(line, ' ', 3)) < 3 THEN 'missing_field'
             WHEN NOT {_leading_fields_match_sql(" ", INTEGER_PATTERN, INTEGER_PATTERN)} THEN 'not_integer'
             ELSE 'bad_rank' END""",
    fields={
        "page": _field_sql(" ", 1),
        "to_page": _field_sql(" ", 2),
        "page_rank": _field_sql(" ", 3, "DOUBLE"),
    },
)
