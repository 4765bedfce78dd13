"""Fixtures for scaling tests: small graphs and spies that record shuffles and join sizes."""

import random
import re
import threading

import duckdb
import pytest

from edgeflow.plans import scratch
from edgeflow.plans.blocks import BlockPartitionedGraph
from edgeflow.plans.metrics import describe_plan
from edgeflow.plans.sizing import MIN_SALT_BUCKET_ROWS_SETTING
from edgeflow.sources.tables import SCHEMAS
from tests.helpers import to_arrow_table


@pytest.fixture
def edges():
    """Return a few hundred edges among 40 accounts, plus a hub, a short chain and a disconnected component."""
    rng = random.Random(3)
    dense_edges = {tuple(rng.sample(range(40), 2)) for _ in range(600)}
    return (
        dense_edges
        | {(account, -(2**40)) for account in range(50)}
        | {(0, 60), (60, 61), (70, 71)}
    )


@pytest.fixture
def letters(monkeypatch):
    """Record the number of message rows shuffled in the first superstep, and split wide values into two slices."""
    counts = []
    original_send = BlockPartitionedGraph.send
    original_slices = BlockPartitionedGraph.slices

    def is_main_thread():
        return threading.current_thread() is threading.main_thread()

    def spy_send(graph, state, along):
        messages = original_send(graph, state, along)
        if is_main_thread() and not counts:
            counts.append(messages.count())
        return messages

    def split_in_half(graph, columns, size):
        return (
            [slice(0, columns // 2), slice(columns // 2, columns)]
            if is_main_thread()
            else original_slices(graph, columns, size)
        )

    monkeypatch.setattr(BlockPartitionedGraph, "send", spy_send)
    monkeypatch.setattr(BlockPartitionedGraph, "slices", split_in_half)
    return counts


@pytest.fixture
def joined_rows(monkeypatch):
    """Return a function that spies on a module's lookup joins, recording each large side's row count in a list."""

    def install_spy(module):
        sizes, original_attach = [], module.attach

        def spy_attach(large_table, *lookups, **options):
            if threading.current_thread() is threading.main_thread():
                sizes.append(large_table.rows)
            return original_attach(large_table, *lookups, **options)

        monkeypatch.setattr(module, "attach", spy_attach)
        return sizes

    return install_spy


@pytest.fixture
def hub_edges():
    """Return a sparse graph with duplicate edges, self-loops and three interconnected hubs, two with extreme IDs."""
    rng = random.Random(5)
    hubs = (-(2**63), 7, 2**63 - 1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(400)]
    spokes = [
        pair
        for hub in hubs
        for other in range(300)
        for pair in ((hub, other), (other, hub))
    ]
    pairs += [pair for pair in spokes if rng.random() < 0.9] + [
        (a, b) for a in hubs for b in hubs
    ]
    return (
        pairs
        + pairs[:50]
        + [(follower, 7) for follower in range(300, 700)]
        + [(7, 5)] * 900
    )


@pytest.fixture
def watched(spark):
    """Return an isolated session with automatic broadcast joins disabled and a low hot-key salting threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "6")
    session.conf.set(MIN_SALT_BUCKET_ROWS_SETTING, "8")
    return session


@pytest.fixture
def edge_shuffles(watched, monkeypatch):
    """Record per-edge shuffles in the plans of tables materialized by the `watched` session."""
    shuffles, original_store_at = [], scratch.store_at

    def spy_store_at(df, path, **options):
        if df.sparkSession is watched:
            shuffles.extend(
                re.findall(
                    r"Exchange hashpartitioning\((?:src|lo)#\w+, (?:dst|hi)#",
                    describe_plan(df),
                )
            )
        return original_store_at(df, path, **options)

    monkeypatch.setattr(scratch, "store_at", spy_store_at)
    return shuffles


@pytest.fixture
def by_sql():
    """Return a function that runs a DuckDB query over tables passed as collections of rows."""

    def run_query(sql, **tables):
        with duckdb.connect() as conn:
            for name, rows in tables.items():
                conn.register(name, to_arrow_table(rows, SCHEMAS[name]))
            return conn.sql(sql).to_arrow_table()

    return run_query


@pytest.fixture
def many_hubs():
    """Return random edges in both directions between accounts and more hubs than fit in a 64-bit mask."""
    rng = random.Random(1)
    pairs = [
        pair
        for account in range(90)
        for hub in range(-70, 0)
        for pair in ((account, hub), (hub, account))
    ]
    return [pair for pair in pairs if rng.random() < 0.4] + [
        (0, other) for other in range(1, 45)
    ] * 2
