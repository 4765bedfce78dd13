"""Brute-force reference implementations of the graph metrics, following their definitions directly."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Pair = tuple[int, int]

# Directed edges of each triad type over the nodes a, b and c.
TRIAD_PATTERNS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}


def ends(edges: Iterable[Pair]) -> set[int]:
    return {node for edge in edges for node in edge}


def successors(edges: Iterable[Pair]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def predecessors(edges: Iterable[Pair]) -> dict[int, set[int]]:
    return successors((dst, src) for src, dst in edges)


def neighbours(edges: set[Pair]) -> dict[int, set[int]]:
    return successors(edges | {(dst, src) for src, dst in edges})


def shortest_paths(
    adjacency: dict[int, set[int]], source: int
) -> dict[int, tuple[int, int]]:
    """Return the distance and shortest-path count for every node reachable from `source`."""
    visited, frontier = {}, Counter({source: 1})
    for hops in itertools.count():
        if not frontier:
            return visited
        visited.update(
            {node: (hops, path_count) for node, path_count in frontier.items()}
        )
        next_frontier = Counter()
        for node, path_count in frontier.items():
            for neighbour in adjacency.get(node, ()):
                if neighbour not in visited:
                    next_frontier[neighbour] += path_count
        frontier = next_frontier


def components(nodes: Iterable[int], forward: dict, backward: dict) -> list[set[int]]:
    """Return the strongly connected components, given forward and backward adjacency lists."""
    sccs, assigned = [], set()
    for node in nodes:
        if node not in assigned:
            sccs.append(
                shortest_paths(forward, node).keys()
                & shortest_paths(backward, node).keys()
            )
            assigned |= sccs[-1]
    return sccs


def label_components(groups: Iterable[set[int]]) -> list[tuple[int, int, int]]:
    """Return (node, smallest id in its component, component size) for every node."""
    return [
        row
        for group in groups
        for row in itertools.product(group, [min(group)], [len(group)])
    ]


def triad_census(edges: set[Pair]) -> dict[str, int]:
    index_pairs = list(itertools.permutations(range(3), 2))
    triad_types = {
        tuple(labels[x] + labels[y] in pattern.split() for x, y in index_pairs): name
        for name, pattern in TRIAD_PATTERNS.items()
        for labels in itertools.permutations("abc")
    }
    adjacency = neighbours(edges)
    triples = {
        tuple(sorted((node, *pair)))
        for node in adjacency
        for pair in itertools.combinations(adjacency[node], 2)
    }
    counts = Counter(
        triad_types[tuple((triple[x], triple[y]) in edges for x, y in index_pairs)]
        for triple in triples
    )
    return {name: counts[name] for name in TRIAD_PATTERNS}


def betweenness(edges: set[Pair], targets: set[int]) -> dict[int, float]:
    nodes = sorted(ends(edges))
    forward = successors(edges)
    index = {node: i for i, node in enumerate(nodes)}
    hops = np.full((len(nodes), len(nodes)), np.nan)
    path_counts = np.ones((len(nodes), len(nodes)))
    for node in nodes:
        for other, path_stats in shortest_paths(forward, node).items():
            if other != node:
                (
                    hops[index[node], index[other]],
                    path_counts[index[node], index[other]],
                ) = path_stats
    scores = np.zeros(len(nodes))
    for target in (index[node] for node in targets & index.keys()):
        on_shortest_path = hops + hops[:, target] == hops[:, [target]]
        scores += (
            on_shortest_path
            * path_counts
            * path_counts[:, target]
            / path_counts[:, [target]]
        ).sum(axis=0)
    return dict(zip(nodes, scores.tolist()))


def core_numbers(edges: set[Pair]) -> dict[int, int]:
    adjacency, cores = neighbours(edges), {}
    remaining = set(adjacency)
    for k in itertools.count(1):
        while low_degree_nodes := {
            node for node in remaining if len(adjacency[node] & remaining) < k
        }:
            remaining -= low_degree_nodes
        if not remaining:
            return cores
        cores.update(dict.fromkeys(remaining, k))


def truss(edges: set[Pair], min_support: int) -> list[tuple[int, int, int]]:
    undirected_edges = {(min(edge), max(edge)) for edge in edges}
    while True:
        adjacency = neighbours(undirected_edges)
        support = {
            (lo, hi): len(adjacency[lo] & adjacency[hi]) for lo, hi in undirected_edges
        }
        supported_edges = {
            edge for edge in undirected_edges if support[edge] >= min_support
        }
        if supported_edges == undirected_edges:
            return [(*edge, count) for edge, count in support.items()]
        undirected_edges = supported_edges


def find_chain_end(targets: dict[int, int], page: int) -> tuple:
    visited, current = [], page
    while current in targets and current not in visited:
        visited.append(current)
        current = targets[current]
    return (
        (page, "loop", None, None)
        if current in targets
        else (page, "missing" if current else "dummy", len(visited), visited[-1])
    )


def solve_pagerank(links: list[Pair]) -> dict[int, float]:
    """Compute PageRank by solving the linear system directly."""
    pages = sorted(ends(links) - {0})
    index = {page: i for i, page in enumerate(pages)}
    out_degrees = Counter(src for src, _ in links)
    transitions = np.zeros((len(pages), len(pages)))
    for src, dst in links:
        if dst:
            transitions[index[dst], index[src]] += 1 / out_degrees[src]
    uniform = np.ones(len(pages)) / max(len(pages), 1)
    transitions += np.outer(uniform, 1 - transitions.sum(axis=0))
    return dict(
        zip(
            pages,
            np.linalg.solve(
                np.eye(len(pages)) - 0.85 * transitions, 0.15 * uniform
            ).tolist(),
        )
    )


def modularity(edges: set[Pair], community: dict[int, int]) -> float:
    undirected_edges = {(min(edge), max(edge)) for edge in edges}
    volumes = Counter(community[node] for edge in undirected_edges for node in edge)
    num_internal = sum(community[lo] == community[hi] for lo, hi in undirected_edges)
    return num_internal / len(undirected_edges) - sum(
        (volume / (2 * len(undirected_edges))) ** 2 for volume in volumes.values()
    )


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as 0.5."""
    positives = list(positives)
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


def bow_tie(edges: set[Pair]) -> dict[int, str]:
    forward = successors(edges)
    backward = predecessors(edges)
    sccs = components(ends(edges), forward, backward)
    core = max(sccs, key=lambda scc: (len(scc), -min(scc)), default=set())

    def find_reachable(adjacency: dict[int, set[int]], sources: set[int]) -> set[int]:
        return shortest_paths({**adjacency, None: sources}, None).keys() - {None}

    in_nodes = find_reachable(backward, core) - core
    out_nodes = find_reachable(forward, core) - core
    regions = {
        "core": core,
        "in": in_nodes,
        "out": out_nodes,
        "tube": find_reachable(forward, in_nodes) & find_reachable(backward, out_nodes),
        "tendril": find_reachable(neighbours(edges), core),
        "island": ends(edges),
    }
    return {
        node: next(name for name, members in regions.items() if node in members)
        for node in ends(edges)
    }


def greedy_cover(edges: set[Pair], max_picks: int) -> list[tuple]:
    followers, covered, rows = predecessors(edges), set(), []
    while len(rows) < max_picks and any(
        follower_ids - covered for follower_ids in followers.values()
    ):
        best = max(
            followers, key=lambda account: (len(followers[account] - covered), -account)
        )
        gain = len(followers[best] - covered)
        covered |= followers[best]
        rows.append((len(rows) + 1, best, len(followers[best]), gain, len(covered)))
    return rows
