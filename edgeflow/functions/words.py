"""Word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: str) -> Column:
    """Split a line on single spaces, keeping all empty tokens except trailing ones.

    An empty line yields one empty token, while a line containing only spaces yields null.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (F.col(line) == ""), F.split(trimmed, " "))
