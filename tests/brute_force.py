"""Brute-force reference implementations for testing the distributed algorithms."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def build_audiences(item_viewer_pairs) -> dict[object, set]:
    """Group (item, viewer) pairs into a set of viewers per item."""
    audiences = defaultdict(set)
    for item, viewer in item_viewer_pairs:
        audiences[item].add(viewer)
    return audiences


def compute_overlaps(item_viewer_pairs) -> list[tuple]:
    """Return both items, their audience sizes and the shared viewer count per overlapping pair."""
    audiences = build_audiences(item_viewer_pairs)
    return [
        (a, b, len(audiences[a]), len(audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
        if audiences[a] & audiences[b]
    ]


def page_rank(nodes: list, edges: list[tuple]) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transition = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition[node_index[target], node_index[source]] += weight
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def greedy_reach(item_viewer_pairs, max_steps: int) -> list[tuple]:
    """Build a greedy maximum coverage plan, recomputing each show's marginal reach at every step."""
    audiences, reached, plan = build_audiences(item_viewer_pairs), set(), []
    for step in range(1, max_steps + 1):
        show = min(
            audiences,
            key=lambda candidate: (-len(audiences[candidate] - reached), candidate),
        )
        new_viewers = audiences[show] - reached
        if new_viewers:
            reached |= new_viewers
            plan.append(
                (step, *show, len(audiences[show]), len(new_viewers), len(reached))
            )
    return plan


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return float(np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
