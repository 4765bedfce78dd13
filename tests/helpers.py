"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeflow.sources.tables import EDGE_SCHEMA

DATASETS = ("supplied", "odd", "empty")


def query(name: str, datasets: Iterable[str] = DATASETS):
    """Parametrize a test over `datasets`, configuring the `result` and `tables` fixtures for the query `name`."""
    return pytest.mark.parametrize(
        ("name", "dataset"),
        [(name, dataset) for dataset in datasets],
        ids=list(datasets),
    )


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = EDGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def to_tuples(rows: pa.Table | DataFrame | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal as multisets, comparing floats with relative `tolerance`."""

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert left == right or (
                both_floats and math.isclose(left, right, rel_tol=tolerance)
            ), (actual_row, expected_row)


def write_text_files(path: Path, *contents: str) -> str:
    """Write each string to a separate file, preserving line endings."""
    path.mkdir(parents=True, exist_ok=True)
    for text in contents:
        (path / f"{len(list(path.iterdir()))}.txt").write_bytes(text.encode())
    return str(path)


def read_lines_by_file(path: Path | str) -> list[list[str]]:
    return [
        part_file.read_text().splitlines()
        for part_file in sorted(Path(path).glob("part-*"))
    ]


def read_output_lines(path: Path | str) -> list[str]:
    return [line for lines in read_lines_by_file(path) for line in lines]
