"""Brute-force reference implementations of the graph algorithms."""

from collections import defaultdict

import numpy as np


def bfs_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component:
                component[node] = start
                stack.extend(neighbours[node])
    return component


def solve_page_rank(edges, damping):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))
