"""Counters and plan descriptions for job reports."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def observe_metrics(frame: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Evaluate the SQL aggregates `metrics` during the next action on the returned DataFrame.

    Do not add a shuffle between the returned DataFrame and the action: Spark counts each task in an
    action's final stage only once, even if it is retried, which keeps the counters exact.
    """
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in metrics.items()
    ]
    return frame.observe(observation, *columns), observation


def fingerprint(*columns: str) -> str:
    """Return a SQL aggregate that computes a checksum of `columns`, independent of row order."""
    return f"coalesce(string(sum(CAST(xxhash64({', '.join(columns)}) AS DECIMAL(28, 0)))), '0')"


def collect_metrics(aggregate_df: DataFrame) -> dict[str, Any]:
    """Run a global aggregate and return its single row as a dict keyed by column name."""
    return aggregate_df.first().asDict()


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with the given `schema` from a small number of report rows."""
    return spark.sql(
        "SELECT inline(from_json(?, ?))",
        [json.dumps(list(rows)), f"ARRAY<STRUCT<{schema}>>"],
    )


def describe_plan(frame: DataFrame) -> str:
    """Return the physical plan that `explain` would print, as a string for logging."""
    return frame._jdf.queryExecution().simpleString()
