"""Brute-force reference implementations of the operators in plain Python."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def group(pairs) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return dict(values_by_key)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _transition_matrix(nodes: list, edges) -> np.ndarray:
    """Build the transition probability matrix, with a final column for edges targeting None."""
    index = {node: i for i, node in enumerate([*nodes, None])}
    weights = np.zeros((len(nodes), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)


def page_rank(nodes: list, edges, damping: float = 0.85) -> dict:
    """Compute PageRank as the stationary distribution of the damped random walk."""
    size = len(nodes)
    transitions = _transition_matrix(nodes, edges)[:, :-1]
    transitions[transitions.sum(axis=1) == 0] = 1 / size
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores.tolist()))


def reach_probability(edges, target) -> dict:
    """Approximate each node's probability of reaching `target` by fixed-point iteration."""
    nodes = sorted({source for source, _, _ in edges})
    transitions = _transition_matrix(nodes, edges)[:, :-1]
    is_target = np.array([node == target for node in nodes])
    probabilities = is_target.astype(float)
    for _ in range(20_000):
        probabilities = np.where(is_target, 1.0, transitions @ probabilities)
    return dict(zip(nodes, probabilities.tolist()))


def pairwise_overlaps(sets: dict) -> list[tuple]:
    """Return (a, b, intersection size, Jaccard similarity) for overlapping sets, with a < b."""
    return [
        (a, b, n_shared, n_shared / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if (n_shared := len(sets[a] & sets[b]))
    ]


def top_overlaps(sets: dict, count: int) -> list[tuple]:
    """Return each set's top `count` matches as (name, rank, other, n_shared, jaccard)."""
    matches = defaultdict(list)
    for a, b, n_shared, jaccard in pairwise_overlaps(sets):
        matches[a].append((-jaccard, -n_shared, b))
        matches[b].append((-jaccard, -n_shared, a))
    return [
        (name, rank, other, -neg_shared, -neg_jaccard)
        for name, candidates in matches.items()
        for rank, (neg_jaccard, neg_shared, other) in enumerate(
            sorted(candidates)[:count], 1
        )
    ]


def frequent_itemsets(
    baskets_by_item: dict, min_support: int, prefix: tuple = ()
) -> dict:
    """Return the support count of every itemset found in at least `min_support` baskets."""
    frequent_items = sorted(
        item for item, baskets in baskets_by_item.items() if len(baskets) >= min_support
    )
    support_counts = {}
    for i, item in enumerate(frequent_items):
        support_counts[(*prefix, item)] = len(baskets_by_item[item])
        conditional_baskets = {
            other: baskets_by_item[other] & baskets_by_item[item]
            for other in frequent_items[i + 1 :]
        }
        support_counts |= frequent_itemsets(
            conditional_baskets, min_support, (*prefix, item)
        )
    return support_counts


def area_under_curve(labels_and_scores) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    positive_scores = np.array([[score] for label, score in labels_and_scores if label])
    negative_scores = np.array(
        [score for label, score in labels_and_scores if not label]
    )
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    )
