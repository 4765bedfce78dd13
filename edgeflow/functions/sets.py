"""Aggregates that summarize a set of ids without collecting it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_fingerprint(column: str) -> Column:
    """Return an order-independent 128-bit hash of a group's `column` values, which must be distinct."""
    hash_exprs = (
        f"lpad(hex(bit_xor(xxhash64({seed}, {column}))), 16, '0')" for seed in (1, 2)
    )
    return F.expr(f"unhex(concat({', '.join(hash_exprs)}))")
