"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from edgeflow.plans.sizing import MIN_SALT_BUCKET_ROWS_SETTING
from edgeflow.queries.catalog import all_queries
from edgeflow.session import build_session
from edgeflow.sources.tables import SCHEMAS, table_path
from tests import odd_tables


@dataclass(frozen=True)
class Dataset:
    """A data directory and the Spark session used to query it."""

    spark: SparkSession
    folder: str

    def sql(self, statement: str):
        """Run a DuckDB statement over the dataset's tables and return an Arrow table."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(table_path(self.folder, table)).create_view(
                    table
                )
            return connection.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[tuple]:
        return list(
            zip(*(column.to_pylist() for column in self.sql(statement).columns))
        )

    def follows(self) -> set[tuple[int, int]]:
        return set(self.rows("SELECT src, dst FROM follow_edges WHERE src <> dst"))


def pytest_collection_modifyitems(items):
    """Run tests that use the `result` fixture last, when most background queries have finished."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "edgeflow tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """A session that forces large-table plans on small data: no broadcast joins and a low salting threshold.

    Its time zone has a DST transition within the two weeks of events, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set(MIN_SALT_BUCKET_ROWS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def datasets(spark, crowded, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_case_dir, odd_tables.build_tables())
    odd_tables.write(empty_dir, {})
    return {
        "supplied": Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")),
        "larger": Dataset(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")),
        "odd": Dataset(crowded, str(edge_case_dir)),
        "empty": Dataset(spark, str(empty_dir)),
    }


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    """Run the selected tests' queries in background threads, since on small tables they are mostly idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    queries = all_queries()
    datasets = request.getfixturevalue("datasets") if cases else {}

    def run_query(name: str, dataset: str):
        return queries[name](
            datasets[dataset].spark, datasets[dataset].folder
        ).toArrow()

    pool = ThreadPoolExecutor(3)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys((case["name"], case["dataset"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(datasets, dataset):
    return datasets[dataset]


@pytest.fixture
def result(running_queries, name, dataset):
    """The result of the query `name` on `dataset`, as an Arrow table."""
    return running_queries[name, dataset].result()
