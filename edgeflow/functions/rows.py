"""SQL helpers for exploding one row into several."""

from __future__ import annotations


def explode_rows_sql(columns: str, *rows: str) -> str:
    """Return a `stack` expression that emits `rows` aliased as `columns`. Unlike a union, it scans its input once."""
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
