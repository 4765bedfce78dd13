"""Discover the built-in queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgeflow.plans.scratch import store_at
from edgeflow.queries import (
    changes,
    counts,
    edges,
    estimates,
    layouts,
    models,
    paths,
    ranks,
    streams,
    structure,
    triangles,
)
from edgeflow.sources import folders

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    counts,
    paths,
    edges,
    layouts,
    triangles,
    ranks,
    structure,
    changes,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def write_query(spark: SparkSession, name: str, data_dir: str, output: str) -> dict:
    """Run a built-in query on the tables in a data directory and write the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    folders.require_path_absent(spark, output)
    return {"rows": store_at(queries[name](spark, data_dir), output).rows}
