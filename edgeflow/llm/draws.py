"""Hash-based pseudorandom numbers that are deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*columns: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) determined only by the values of `columns`."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
