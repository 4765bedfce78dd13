"""PageRank with dangling mass redistributed uniformly across all pages.

Ranks are propagated over the cached links as arrays, one block of pages at a time. The pass that
materializes an iteration also sums the dangling mass for the next one. A run that stores every iteration
as a table uses row-based joins instead, and accumulates the dangling mass in one extra node, the pool.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.functions.packed import reduce_sorted_by_key, sum_by_slot
from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.edges import drop_null_endpoints, select_account_ids
from edgeflow.operators.pages import DUMMY_PAGE, filter_crawled_links
from edgeflow.plans import sizing
from edgeflow.plans.blocks import (
    BlockPartitionedGraph,
    keep,
    select_messages,
    unpack_blocks,
)
from edgeflow.plans.links import PartitionedEdges, advance
from edgeflow.plans.metrics import collect_metrics
from edgeflow.plans.parcels import count_pairs
from edgeflow.plans.scratch import MaterializedTable, materialize, store_at
from edgeflow.plans.skew import attach

DAMPING = 0.85
ITERATIONS = 10
MAX_UNCHECKED_ITERATIONS = 25
# Upper bound on the relative rank change caused by rounding to single precision.
ROUNDING_TOLERANCE = 1e-6

# Dangling links are redirected to the pool node, whose id is 0.
_TARGET_ID_EXPR = "IF(dangles, 0L, dst) AS id"


class NotConvergedError(RuntimeError):
    """Raised when the ranks do not converge within the maximum number of iterations."""


@dataclass(frozen=True)
class RankGraph:
    """PageRank input: `links` (src, dst, dangles, share) and `pages` (id, rank) with their initial ranks.

    `share` is the fraction of the source page's rank that a link carries, and `dangles` is true if its
    target is not a real page. A page with no outgoing links is given one dangling link.
    """

    links: MaterializedTable
    pages: MaterializedTable

    @classmethod
    def of_follows(
        cls, edges: DataFrame, accounts: DataFrame | None = None, repeats: bool = True
    ) -> RankGraph:
        """Build a graph of all accounts in `edges` or `accounts`, with uniform ranks. `repeats` counts duplicate edges."""
        return cls._even(edges, accounts, dangles="false", repeats=repeats)

    @classmethod
    def of_crawl(cls, page_links: DataFrame) -> RankGraph:
        """Build a graph of all link endpoints, with uniform ranks. Links to the dummy page are dangling."""
        return cls._even(
            filter_crawled_links(page_links), None, dangles=f"dst = {DUMMY_PAGE}"
        )

    @classmethod
    def of_records(cls, records: DataFrame) -> RankGraph:
        """Build a graph from graph file records, deduplicating links and using each page's maximum rank.

        Links to the dummy page or to a page without a record are dangling.
        """
        real_records = records.where(f"page <> {DUMMY_PAGE}").selectExpr(
            "page AS src", "to_page AS dst", "page_rank"
        )
        distinct_links = materialize(
            real_records.groupBy("src", "dst").agg(F.expr("max(page_rank) AS rank"))
        )
        by_page = distinct_links.frame.groupBy(F.expr("src AS id"))
        pages = materialize(
            by_page.agg(F.expr("count(1) AS weight"), F.expr("max(rank) AS rank"))
        )
        endpoint_lookups = pages.select(
            "id AS src", "1 / weight AS share"
        ), pages.select("id AS dst", "true AS recorded")
        links = attach(distinct_links, *endpoint_lookups, how="left").selectExpr(
            "src", "dst", "recorded IS NULL AS dangles", "share"
        )
        return cls(advance(distinct_links, links), pages.select("id", "rank"))

    def starting_from(self, ranks: DataFrame) -> RankGraph:
        """Warm-start from previous `ranks` (id, rank) where available, normalizing the result to sum to 1."""
        merged = self.pages.frame.join(
            ranks.selectExpr("id", "rank AS earlier"), "id", "left"
        )
        pages = materialize(
            merged.selectExpr("id", "coalesce(earlier, rank) AS rank"),
            total="coalesce(sum(rank), 1D)",
        )
        return RankGraph(
            self.links, pages.select("id", f"rank / {pages.metrics['total']}D AS rank")
        )

    @classmethod
    def _even(
        cls,
        edges: DataFrame,
        accounts: DataFrame | None,
        dangles: str,
        repeats: bool = True,
    ) -> RankGraph:
        edge_counts = count_pairs(drop_null_endpoints(edges), repeats)
        endpoints = edge_counts.frame.selectExpr(
            explode_rows_sql("id, sent", "src, copies", f"IF({dangles}, src, dst), 0L")
        )
        if accounts is not None:
            endpoints = endpoints.union(
                select_account_ids(accounts).selectExpr("id", "0L")
            )
        pages = materialize(
            endpoints.groupBy("id").agg(F.expr("sum(sent) AS weight")),
            dead_ends="count_if(weight = 0)",
        )
        links = edge_counts.frame.selectExpr(
            "src", "dst", f"{dangles} AS dangles", "copies / total AS share"
        )
        dangling_links = pages.frame.where("weight = 0").selectExpr(
            "id", "id", "true", "1D"
        )
        links = edge_counts.view(
            links.union(dangling_links),
            rows=edge_counts.rows + pages.metrics["dead_ends"],
        )
        return cls(links, pages.select("id", f"1D / {max(pages.rows, 1)} AS rank"))


@dataclass(frozen=True)
class Iteration:
    """Ranks after iteration `number`: each page's `inflow` from links plus the uniform `even_share`."""

    number: int
    inflows: MaterializedTable
    even_share: float = 0.0
    dangling_mass: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Iteration:
        """Restore an iteration from its checkpoint directory and the `metadata` returned by `figures`."""
        inflows = MaterializedTable(spark.read.parquet(path), metadata["rows"])
        return cls(
            metadata["iteration"],
            inflows,
            metadata["even_share"],
            metadata["dangling_mass"],
        )

    def ranks(self, id_col: str) -> DataFrame:
        """Return each page with its `page_rank`."""
        return self._pages().selectExpr(
            f"id AS {id_col}", f"inflow + {self.even_share}D AS page_rank"
        )

    def deferred_ranks(self, id_col: str, damping: float = DAMPING) -> DataFrame:
        """Return the ranks with the redistribution of dangling mass deferred to the next iteration."""
        teleport_share = (
            self.even_share
            * (1 - damping)
            / (1 - damping + damping * self.dangling_mass)
        )
        return self._pages().selectExpr(
            f"id AS {id_col}", f"inflow + {teleport_share}D AS page_rank"
        )

    def figures(self) -> dict:
        """Return the checkpoint metadata needed to resume from this iteration."""
        return {
            "iteration": self.number,
            "rows": self.inflows.rows,
            "even_share": self.even_share,
            "dangling_mass": self.dangling_mass,
        }

    def progress(self) -> dict:
        """Compute the top rank and the total and maximum change from the stored ranks these were derived from."""
        delta_expr = f"abs(inflow + {self.even_share}D - previous)"
        return collect_metrics(
            self._pages().selectExpr(
                f"coalesce(sum({delta_expr}), 0D) AS total_change",
                f"coalesce(max({delta_expr}), 0D) AS largest_change",
                f"max(inflow) + {self.even_share}D AS top_rank",
            )
        )

    def _pages(self) -> DataFrame:
        return self.inflows.frame.where("NOT pool")


class PageRankRunner:
    """Runs PageRank iterations on a partitioned, cached graph. Use as a context manager to release the cache.

    A `stepwise` runner advances only one iteration at a time and supports `per_link`.
    """

    def __init__(
        self, graph: RankGraph, damping: float = DAMPING, stepwise: bool = False
    ):
        if not 0 < damping < 1:
            raise ValueError("damping must lie between 0 and 1")
        self._pages = graph.pages
        self._damping = damping
        self._stepwise = stepwise
        self._count = max(graph.pages.rows, 1)
        self.start = Iteration(
            0,
            graph.pages.select(
                "false AS pool", "id", "rank AS inflow", "rank AS previous"
            ),
        )
        self._links = (
            PartitionedEdges(graph.links) if stepwise else self._in_blocks(graph)
        )

    def __enter__(self) -> PageRankRunner:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.release()

    def advance(
        self, current: Iteration, steps: int, keep_in: str | None = None
    ) -> Iteration:
        """Run `steps` iterations, write to scratch storage or the new directory `keep_in`, and discard `current`."""
        if self._stepwise and steps > 1:
            raise ValueError("a stepwise run advances one iteration at a time")
        inflows, intermediates = (
            (self._by_rows(current), [])
            if self._stepwise
            else self._by_blocks(current, steps)
        )
        metrics = {"pooled": "coalesce(sum(IF(pool, inflow, 0D)), 0D)"}
        table = (
            store_at(inflows, keep_in, **metrics)
            if keep_in
            else materialize(inflows, **metrics)
        )
        for stale_table in (current.inflows, *intermediates):
            stale_table.discard()
        pool_inflow = table.metrics["pooled"]
        damping = self._damping
        return Iteration(
            current.number + steps,
            table,
            (1 - damping + pool_inflow) / self._count,
            pool_inflow / damping,
        )

    def run_to(self, current: Iteration, target_iteration: int) -> Iteration:
        """Advance to `target_iteration`."""
        return (
            self.advance(current, target_iteration - current.number)
            if current.number < target_iteration
            else current
        )

    def settle(self, tolerance: float, max_iterations: int) -> Iteration | None:
        """Iterate until the error bound is within `tolerance`, or return None after `max_iterations`.

        Ranks stay block-partitioned throughout. Large graphs shuffle them in single precision, except in
        iterations that check convergence, so the error bound never depends on a rounded delta.
        """
        is_large = self._count > sizing.get_min_salt_bucket_rows(self._pages.spark)
        dtype = (
            np.float32
            if is_large and tolerance >= self._error_bound(1, ROUNDING_TOLERANCE)
            else np.float64
        )
        initial_ranks, state = self._packed(self.start)
        iteration, unchecked_steps = 0, ITERATIONS
        while iteration < max_iterations:
            unchecked_steps = min(unchecked_steps, max_iterations - iteration - 1)
            for _ in range(unchecked_steps):
                state = keep(self._iterated(state, dtype), state)
            prev_state = state
            state = keep(self._iterated(state))
            iteration = iteration + unchecked_steps + 1
            error = self._error_bound(*self._largest_changes(prev_state, state))
            if error <= tolerance:
                return self._unpacked(iteration, initial_ranks, prev_state, state)
            prev_state.discard()
            # Deltas decay by about the damping factor or faster, so use that rate to schedule the next check.
            unchecked_steps = min(
                MAX_UNCHECKED_ITERATIONS,
                math.floor(math.log(tolerance / error, self._damping)),
            )
        return None

    def per_link(self, values: DataFrame) -> DataFrame:
        """Join `values`, keyed by `id`, to each page's outgoing links without shuffling the links. Stepwise only."""
        return self._links.send(self._pages.view(values))

    @staticmethod
    def _in_blocks(graph: RankGraph) -> BlockPartitionedGraph:
        """Block-partition the links between real pages and record each page's dangling fraction as `lost`."""
        dangling = graph.links.frame.where("dangles").selectExpr("src AS id", "share")
        dangling_shares = (
            dangling.union(graph.pages.frame.selectExpr("id", "0D"))
            .groupBy("id")
            .agg(F.expr("sum(share) AS lost"))
        )
        links = graph.links.where("NOT dangles").select("src", "dst", "share")
        return BlockPartitionedGraph(
            links, graph.pages.view(dangling_shares), single_number=True
        )

    def _by_rows(self, current: Iteration) -> DataFrame:
        """Compute the next iteration's inflows with a row-based join."""
        ranks = current.ranks("id")
        contributions = self.per_link(ranks).selectExpr(
            "dangles AS pool", _TARGET_ID_EXPR, "page_rank * share AS sent"
        )
        return (
            ranks.selectExpr("false AS pool", "id", "0D AS sent", "page_rank")
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("pool", "id")
            .agg(
                F.expr(f"{self._damping}D * sum(sent) AS inflow"),
                F.expr("max(page_rank) AS previous"),
            )
        )

    def _by_blocks(
        self, current: Iteration, steps: int
    ) -> tuple[DataFrame, list[MaterializedTable]]:
        """Return the inflows after `steps` iterations and the intermediate tables they depend on."""
        damping = self._damping

        def compute_inflows(rank_block, messages):
            return (
                (
                    rank_block[0],
                    damping * sum_by_slot(len(rank_block[0]), messages),
                    rank_block[1],
                ),
                None,
                0,
            )

        initial_ranks, state = self._packed(current)
        for _ in range(steps - 1):
            state = keep(self._iterated(state), state)
        final_blocks = self._links.combine(
            compute_inflows, initial_ranks.frame, letters=self._sent(state)
        )
        pool_row = initial_ranks.spark.sql(
            f"SELECT true, 0L, {damping * state.metrics['figure']!r}D, NULL"
        )
        return _unpack_inflows(final_blocks).union(pool_row), [initial_ranks, state]

    def _packed(
        self, current: Iteration
    ) -> tuple[MaterializedTable, MaterializedTable]:
        """Return the packed (id, rank) blocks and an initial state whose `figure` metric is the dangling mass."""

        def init_state(pages, rank_block):
            dangling_idx = np.flatnonzero(pages[1])
            return (
                (len(pages[1]), dangling_idx, pages[1][dangling_idx]),
                rank_block[1:],
                (pages[1] * rank_block[1]).sum(),
            )

        initial_ranks = keep(self._links.pack(current.ranks("id")))
        return initial_ranks, keep(
            self._links.combine(init_state, self._links.nodes, initial_ranks.frame)
        )

    def _sent(self, state: MaterializedTable, dtype: type = np.float64) -> DataFrame:
        def send_contributions(links, outgoing):
            dst_idx, sums = reduce_sorted_by_key(
                links[1], outgoing[0][links[0]] * links[2], np.add
            )
            yield dst_idx, sums.astype(dtype, copy=False)

        return self._links.send(state.frame, send_contributions)

    def _iterated(
        self, state: MaterializedTable, dtype: type = np.float64
    ) -> DataFrame:
        """Return the state after one more iteration."""
        damping = self._damping
        uniform_share = self._even_share(state)

        def update_ranks(block_state, messages):
            size, dangling_idx, dangling_shares = block_state
            ranks = (damping * sum_by_slot(size, messages) + uniform_share).astype(
                dtype, copy=False
            )
            return block_state, (ranks,), (ranks[dangling_idx] * dangling_shares).sum()

        return self._links.combine(
            update_ranks, state.frame, letters=self._sent(state, dtype)
        )

    def _even_share(self, state: MaterializedTable) -> float:
        return (
            1 - self._damping + self._damping * state.metrics["figure"]
        ) / self._count

    def _largest_changes(
        self, prev_state: MaterializedTable, state: MaterializedTable
    ) -> tuple[float, float]:
        """Return the maximum rank delta between two states, both absolute and relative to the new rank."""

        def compute_max_deltas(old, new):
            deltas = np.abs(new[0] - old[0])
            return (
                (deltas.max(keepdims=True), (deltas / new[0]).max(keepdims=True)),
                None,
                0,
            )

        delta_blocks = self._links.combine(
            compute_max_deltas,
            select_messages(prev_state.frame),
            select_messages(state.frame),
        )
        deltas = unpack_blocks(delta_blocks, "change DOUBLE, share DOUBLE")
        return tuple(
            deltas.selectExpr(
                "coalesce(max(change), 0D)", "coalesce(max(share), 0D)"
            ).first()
        )

    def _error_bound(self, max_delta: float, max_relative_delta: float) -> float:
        """Return an upper bound on any page's relative error, given the last iteration's maximum deltas.

        The exact ranks are the teleport share (1 - damping) / n propagated along links indefinitely, and the
        remaining error is the last delta propagated in the same way. Their ratio is therefore a bound, but it
        gets harder for high-rank pages to meet as the graph grows. The second bound avoids this: a delta within
        some fraction of the ranks stays within that fraction at each further hop, and once it has been damped
        to the teleport share, all remaining hops contribute no more than 1 / (1 - damping) hops' worth.
        """
        teleport_share = (1 - self._damping) / self._count
        propagated_error = max_relative_delta * (
            math.ceil(math.log(teleport_share, self._damping)) + 1 / (1 - self._damping)
        )
        return min(
            max_delta / teleport_share,
            (
                propagated_error / (1 - propagated_error)
                if propagated_error < 1
                else math.inf
            ),
        )

    def _unpacked(
        self,
        iteration: int,
        initial_ranks: MaterializedTable,
        prev_state: MaterializedTable,
        state: MaterializedTable,
    ) -> Iteration:
        """Materialize the step from `prev_state` to `state` as an `Iteration` and discard all three input tables."""
        uniform_share = self._even_share(prev_state)

        def compute_inflows(rank_block, old, new):
            return (rank_block[0], new[0] - uniform_share, old[0]), None, 0

        final_blocks = self._links.combine(
            compute_inflows,
            initial_ranks.frame,
            select_messages(prev_state.frame),
            select_messages(state.frame),
        )
        return Iteration(
            iteration,
            keep(_unpack_inflows(final_blocks), initial_ranks, prev_state, state),
            uniform_share,
            prev_state.metrics["figure"],
        )


def pagerank(
    graph: RankGraph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> Iteration:
    """Run a fixed number of iterations and return the last one."""
    with PageRankRunner(graph, damping) as runner:
        return runner.run_to(runner.start, iterations)


def pagerank_until_converged(
    graph: RankGraph,
    tolerance: float = 0.001,
    max_iterations: int = 300,
    damping: float = DAMPING,
) -> Iteration:
    """Iterate until the relative error of every rank is within `tolerance`."""
    with PageRankRunner(graph, damping) as runner:
        if converged := runner.settle(tolerance, max_iterations):
            return converged
    raise NotConvergedError(
        f"ranks have not settled to within {tolerance} after {max_iterations} iterations"
    )


def _unpack_inflows(blocks: DataFrame) -> DataFrame:
    return unpack_blocks(
        blocks, "id BIGINT, inflow DOUBLE, previous DOUBLE"
    ).selectExpr("false AS pool", "*")
