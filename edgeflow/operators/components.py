"""Connected components and related decompositions of account and page graphs.

All operators share one label propagation loop, which labels each node with the first node that has a
path to it, in a hash order that starts at a high-degree pivot. Most of a large follower graph is one
strongly connected component (SCC), so the bulk of it is contracted to one node before the loop runs.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.functions.rows import explode_rows_sql
from edgeflow.operators.bulk import ContractedGraph, contract_core
from edgeflow.operators.edges import (
    drop_null_endpoints,
    compute_degrees,
    follows,
    select_account_ids,
    find_mutual_edges,
    ties,
)
from edgeflow.operators.pages import filter_crawled_links
from edgeflow.plans.links import PartitionedEdges, advance, symmetrize_edges
from edgeflow.plans.scratch import MaterializedTable, union_materialized, materialize
from edgeflow.plans.skew import attach

SMALLEST_LONG = -(2**63)


@dataclass(frozen=True)
class _HashOrder:
    """A pseudorandom ordering of ids that starts at the pivot `first`. Hashes of 64-bit ids never collide."""

    seed: int
    first: int

    def place(self, column: str) -> str:
        return f"xxhash64({self.seed}, {column}) ^ xxhash64({self.seed}, {self.first}L) ^ {SMALLEST_LONG}L"


def weakly_connected_components(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's `component_id` (smallest member id) and `component_size`, ignoring edge direction."""
    singleton_candidates = select_account_ids(accounts).union(
        drop_null_endpoints(edges).where("src = dst").select("src")
    )
    return _with_component_id_and_size(
        _add_singleton_labels(
            _label_connected_components(ties(edges)), singleton_candidates
        )
    ).toDF("user_id", "component_id", "component_size")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each account's `component_id` (smallest member id) and `component_size`, respecting edge direction."""
    return _compute_strong_components(contract_core(edges))


def find_rank_sinks(page_links: DataFrame) -> DataFrame:
    """Return the pages of every rank sink (trap): an SCC that links only to itself.

    All pages of a sink share the same first reachable page, which also has a path back to them. A
    group found this way is a sink if it has at least one link and no link leaves the group.
    """
    graph = materialize(filter_crawled_links(page_links).distinct())
    order = _HashOrder(seed=0, first=_find_internal_nodes(graph).metrics["busiest"])
    descendant_labels = _propagate_min_labels(
        graph.select("dst AS src", "src AS dst"), order
    )
    ancestor_labels = _propagate_min_labels(
        _filter_intra_class_edges(
            graph, descendant_labels.select("id", "label AS class")
        ),
        order,
    )
    members = materialize(
        descendant_labels.frame.join(ancestor_labels.frame, ["id", "label"], "semi")
    )

    src_labels = members.select("id AS src", "label")
    dst_labels = members.select("id AS dst", "label AS target")
    links_by_label = attach(graph, src_labels, dst_labels, how="left").groupBy("label")
    sink_labels = materialize(
        links_by_label.agg(F.expr("bool_and(label <=> target) AS closed"))
        .where("closed")
        .select("label")
    )
    return _with_component_id_and_size(
        materialize(attach(members, sink_labels, how="semi"))
    ).toDF("page", "trap_id", "trap_size")


def bow_tie_decomposition(edges: DataFrame) -> DataFrame:
    """Assign each account a bow-tie `region` relative to the largest SCC (Broder et al., 2000).

    That SCC is the 'core'; 'in' reaches it and 'out' is reachable from it. A 'tube' leads from in to
    out bypassing the core, a 'tendril' is otherwise connected to it, and an 'island' is disconnected.
    """
    contracted = contract_core(edges)
    graph = contracted.graph
    largest_component_sql = (
        "coalesce(min_by(component_id, struct(-component_size, component_id)), 0)"
    )
    pivot = (
        contracted.stand_in
        if contracted.known
        else _compute_strong_components(contracted)
        .selectExpr(largest_component_sql)
        .first()[0]
    )
    core_order = _HashOrder(seed=0, first=pivot)
    default_regions = graph.frame.selectExpr(
        "explode(array(src, dst)) AS id", "5 AS region"
    )

    bidirectional_sql = explode_rows_sql(
        "forward, src, dst", "true, src, dst", "false, dst, src"
    )
    region_col = F.expr(
        "CASE WHEN count(1) = 2 THEN 0 WHEN bool_or(forward) THEN 2 ELSE 1 END AS region"
    )
    layered_graph = graph.select(bidirectional_sql, rows=2 * graph.rows)
    reachable = (
        _expand_reachable(layered_graph, core_order, contracted.known)
        if contracted.known
        else _find_reachable(layered_graph, core_order, "forward")
    )
    main_regions = materialize(reachable.groupBy("id").agg(region_col))

    # Contract the core, in and out regions into the pivot to classify the remaining nodes.
    endpoint_regions = main_regions.select(
        "id AS src", "region AS tail"
    ), main_regions.select("id AS dst", "region AS head")
    endpoint_region_cols = (("src", "tail"), ("dst", "head"))
    contraction_exprs = (
        f"IF({region} IS NULL, {endpoint}, {core_order.first}L) AS {endpoint}"
        for endpoint, region in endpoint_region_cols
    )
    remaining_edges = materialize(
        attach(graph, *endpoint_regions, how="left")
        .where("tail + head IS NULL")
        .selectExpr(*contraction_exprs)
    )
    tube_candidates = _find_reachable(
        remaining_edges.select(bidirectional_sql, rows=2 * remaining_edges.rows),
        core_order,
        "forward",
    )
    tubes = (
        tube_candidates.groupBy("id").count().where("count = 2").selectExpr("id", "3")
    )
    tendrils = _find_reachable(
        materialize(follows(remaining_edges.frame.selectExpr(bidirectional_sql))),
        core_order,
        symmetric=True,
    ).selectExpr("id", "4")

    region_names_sql = "array('core', 'in', 'out', 'tube', 'tendril', 'island')"
    candidate_regions = (
        default_regions.union(main_regions.frame).union(tubes).union(tendrils)
    )
    regions = candidate_regions.groupBy("id").agg(
        F.expr(f"{region_names_sql}[min(region)] AS region")
    )
    if contracted.bulk:
        regions = contracted.expand(
            materialize(regions),
            "core" if contracted.stand_in == core_order.first else "island",
        )
    return regions.toDF("user_id", "region")


def _compute_strong_components(contracted: ContractedGraph) -> DataFrame:
    """Compute SCCs, first trimming sources and sinks and merging accounts connected by mutual follows."""
    all_ids = contracted.graph.frame.selectExpr("explode(array(src, dst)) AS id")
    trimmed, _ = _trim_sources_and_sinks(contracted.graph.select("src", "dst"))
    labels = _add_singleton_labels(
        _label_connected_components(find_mutual_edges(trimmed.frame)),
        trimmed.frame.selectExpr("explode(array(src, dst)) AS id"),
    )
    labeled_edges = attach(
        trimmed,
        labels.select("id AS src", "label AS tail"),
        labels.select("id AS dst", "label AS head"),
    )
    if scc_tables := _find_nontrivial_sccs(
        materialize(follows(labeled_edges.selectExpr("tail AS src", "head AS dst")))
    ):
        merged = attach(
            labels,
            union_materialized(scc_tables).select("id AS label", "group"),
            how="left",
        )
        labels = labels.view(merged.selectExpr("id", "coalesce(group, label) AS label"))
    components = _with_component_id_and_size(
        _add_singleton_labels(labels, all_ids)
    ).toDF("id", "name", "size")
    if contracted.bulk:
        table = materialize(
            components, core=f"max(IF(id = {contracted.stand_in}L, name, NULL))"
        )
        extra_members = contracted.bulk.rows - 1
        size = F.col("size") + F.when(
            F.col("name") == F.lit(table.metrics["core"]), extra_members
        ).otherwise(0)
        components = contracted.expand(
            table.view(table.frame.withColumn("size", size)),
            contracted.stand_in,
            contracted.bulk.rows,
        )
    return components.toDF("user_id", "component_id", "component_size")


def _find_reachable(
    graph: MaterializedTable,
    order: _HashOrder,
    *layer_cols: str,
    symmetric: bool = False,
) -> DataFrame:
    """Return each `id` reachable from the pivot `order.first`, including the pivot itself."""
    return _propagate_min_labels(
        graph, order, *layer_cols, symmetric=symmetric
    ).frame.where(f"label = {order.first}L")


def _expand_reachable(
    layered_graph: MaterializedTable,
    order: _HashOrder,
    known_reachable: MaterializedTable,
) -> DataFrame:
    """Run `_find_reachable` per `forward` layer, skipping the `known_reachable` nodes, which include the pivot."""
    unexplored_edges = materialize(
        attach(
            layered_graph, known_reachable.select("forward", "id AS dst"), how="anti"
        )
    )
    edges_with_pivot = attach(
        unexplored_edges,
        known_reachable.select("forward", "id AS src", f"{order.first}L AS first"),
        how="left",
    )
    contracted_edges = advance(
        unexplored_edges,
        edges_with_pivot.selectExpr(
            "forward", "coalesce(first, src) AS src", "dst"
        ).distinct(),
    )
    return (
        _find_reachable(contracted_edges, order, "forward")
        .select("forward", "id")
        .union(known_reachable.frame)
        .distinct()
    )


def _label_connected_components(undirected_edges: DataFrame) -> MaterializedTable:
    """Assign one `label` per connected component to the endpoints of undirected edges (lo, hi)."""
    graph = symmetrize_edges(materialize(undirected_edges))
    pivot = (
        graph.frame.groupBy("src")
        .count()
        .selectExpr("coalesce(max_by(src, count), 0)")
        .first()[0]
    )
    return _propagate_min_labels(graph, _HashOrder(seed=0, first=pivot), symmetric=True)


def _find_nontrivial_sccs(graph: MaterializedTable) -> list[MaterializedTable]:
    """Return (id, group) tables that together cover every SCC with more than one node.

    Each node is labeled with the first node it reaches and the first node that reaches it. If the two
    match, it belongs to that node's SCC. Members of an SCC share both labels, so edges between
    different label pairs are dropped and the remaining graph is processed again with a new seed.
    """
    scc_tables: list[MaterializedTable] = []
    for seed in itertools.count():
        graph, pivot = _trim_sources_and_sinks(graph)
        if not graph.rows:
            break
        bidirectional_sql = explode_rows_sql(
            "forward, src, dst", "true, dst, src", "false, src, dst"
        )
        labels = _propagate_min_labels(
            graph.select(bidirectional_sql, rows=2 * graph.rows),
            _HashOrder(seed, pivot),
            "forward",
        )
        label_aggs = (
            F.expr("max(IF(forward, label, NULL)) AS ahead"),
            F.expr("max(IF(forward, NULL, label)) AS behind"),
        )
        label_pairs = materialize(
            labels.frame.groupBy("id").agg(*label_aggs),
            open="count_if(ahead <> behind)",
        )
        scc_tables.append(
            materialize(
                label_pairs.frame.where("ahead = behind").selectExpr(
                    "id", "ahead AS group"
                )
            )
        )
        unresolved = label_pairs.where(
            "ahead <> behind", rows=label_pairs.metrics["open"]
        )
        previous_graph = graph
        graph = _filter_intra_class_edges(
            graph, unresolved.select("id", "struct(ahead, behind) AS class")
        )
        previous_graph.discard()
        label_pairs.discard()
    return scc_tables


def _propagate_min_labels(
    graph: MaterializedTable,
    order: _HashOrder,
    *layer_cols: str,
    symmetric: bool = False,
) -> MaterializedTable:
    """Assign each `id` the `label` of the first node in `order` that has a path to it.

    Besides its in-neighbours' labels, a node considers its label's own label (pointer jumping), so a
    directed chain converges in a logarithmic number of iterations. In a `symmetric` graph a node also
    sends a new label to its previous one, which does the same for undirected chains. Nodes with the
    pivot's label have converged and leave the loop. `layer_cols` identify independent graphs.
    """
    keys = [*layer_cols, "id"]
    is_converged = f"label = {order.first}L"
    metric_exprs = {
        "changed": "count_if(label <> previous)",
        "done": f"count_if({is_converged})",
    }

    def select_min_labels(candidates: DataFrame) -> MaterializedTable:
        min_label = F.expr(f"min_by(label, {order.place('label')}) AS label")
        aggregated = candidates.groupBy(*keys).agg(
            min_label, F.expr("max(previous) AS previous")
        )
        return materialize(aggregated.where("previous IS NOT NULL"), **metric_exprs)

    initial_labels_sql = explode_rows_sql(
        "id, label, previous", "src, src, src", "dst, dst, dst", "dst, src, dst"
    )
    labels = select_min_labels(graph.frame.selectExpr(*layer_cols, initial_labels_sql))
    retained_tables = []
    num_nodes = labels.rows
    with PartitionedEdges(graph, *layer_cols) as partitioned_edges:
        while labels.metrics["changed"] and (
            num_active := labels.rows - labels.metrics["done"]
        ):
            changed = labels.where("label <> previous", rows=labels.metrics["changed"])
            active = labels.where(f"NOT {is_converged}", rows=num_active).select(
                *keys, "label"
            )
            jumped = attach(
                active,
                active.select(*layer_cols, "label AS jump", "id AS label"),
                how="left",
            )
            candidates = jumped.selectExpr(
                *keys, f"coalesce(jump, {order.first}L) AS label", "label AS previous"
            )
            candidates = candidates.union(
                partitioned_edges.send(changed.select(*keys, "label")).selectExpr(
                    *layer_cols, "dst", "label", "NULL"
                )
            )
            if symmetric:
                candidates = candidates.union(
                    changed.frame.selectExpr(*layer_cols, "previous", "label", "NULL")
                )
            previous_labels, labels = labels, select_min_labels(candidates)
            if previous_labels.metrics["done"]:
                retained_tables.append(previous_labels)
            else:
                previous_labels.discard()
    converged = union_materialized([*retained_tables, labels]).frame.where(is_converged)
    return MaterializedTable(
        converged.union(labels.frame.where(f"NOT {is_converged}")).drop("previous"),
        num_nodes,
    )


def _find_internal_nodes(graph: MaterializedTable) -> MaterializedTable:
    """Return nodes with both in- and out-edges. The `busiest` node is almost certainly in the largest component."""
    internal_nodes = compute_degrees(graph.frame).where(
        "in_degree > 0 AND out_degree > 0"
    )
    return materialize(
        internal_nodes,
        busiest="coalesce(max_by(id, double(in_degree) * out_degree), 0)",
    )


def _trim_sources_and_sinks(graph: MaterializedTable) -> tuple[MaterializedTable, int]:
    """Drop the edges of source and sink nodes, repeating while each pass halves the graph. Releases `graph`."""
    while graph.rows:
        internal_nodes = _find_internal_nodes(graph)
        rows_before = graph.rows
        graph = advance(
            graph,
            attach(
                graph,
                internal_nodes.select("id AS src"),
                internal_nodes.select("id AS dst"),
                how="semi",
            ),
        )
        internal_nodes.discard()
        if graph.rows > rows_before // 2:
            return graph, internal_nodes.metrics["busiest"]
    return graph, 0


def _filter_intra_class_edges(
    graph: MaterializedTable, classes: MaterializedTable
) -> MaterializedTable:
    """Keep the edges whose endpoints have the same `class`."""
    labeled_edges = attach(
        graph,
        classes.select("id AS src", "class AS tail"),
        classes.select("id AS dst", "class AS head"),
    )
    return materialize(labeled_edges.where("tail = head").select("src", "dst"))


def _add_singleton_labels(
    labels: MaterializedTable, all_ids: DataFrame
) -> MaterializedTable:
    """Add the unlabeled ids in `all_ids`, using each id as its own label."""
    combined = labels.frame.unionByName(all_ids, allowMissingColumns=True)
    return materialize(
        combined.groupBy("id").agg(F.expr("coalesce(max(label), id) AS label"))
    )


def _with_component_id_and_size(members: MaterializedTable) -> DataFrame:
    """Return each `id` with the minimum id and the size of its `label` group."""
    component_stats = members.frame.groupBy("label").agg(
        F.expr("min(id) AS name"), F.expr("count(1) AS size")
    )
    joined = attach(members, materialize(component_stats.where("size > 1")), how="left")
    return joined.selectExpr("id", "coalesce(name, id)", "coalesce(size, 1)")
