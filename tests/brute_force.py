"""In-memory reference implementations of the iterative algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_page_rank(edges, damping: float = 0.85) -> dict:
    """Compute PageRank from ``(source, target, probability)`` edges by solving the linear system."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    n = len(node_index)
    transitions = np.zeros((n, n))
    for source, target, probability in edges:
        transitions[node_index[target], node_index[source]] = probability
    transitions[:, transitions.sum(axis=0) == 0] = 1 / n
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(n) - damping * transitions, np.full(n, (1 - damping) / n)
            ),
            strict=True,
        )
    )


def reference_two_way_effects(cells, logistic: bool, penalty: float) -> dict:
    """Jointly fit learner and item effects to ``(learner, item, trials, outcome)`` cells using Newton's method."""
    learners, items, trials, outcome = zip(*cells, strict=True)
    index = {name: i for i, name in enumerate(dict.fromkeys(learners + items))}
    factor_indices = [
        np.array([index[name] for name in factor]) for factor in (learners, items)
    ]
    trials = np.array(trials, float)
    effects = np.zeros(len(index))
    while True:
        linear_predictor = effects[factor_indices[0]] + effects[factor_indices[1]]
        mean = 1 / (1 + np.exp(-linear_predictor)) if logistic else linear_predictor
        gradient = -penalty * effects
        neg_hessian = penalty * np.eye(len(index))
        for row_indices in factor_indices:
            np.add.at(gradient, row_indices, outcome - trials * mean)
            for col_indices in factor_indices:
                np.add.at(
                    neg_hessian,
                    (row_indices, col_indices),
                    trials * mean * (1 - mean) if logistic else trials,
                )
        step = np.linalg.solve(neg_hessian, gradient)
        effects += step
        if np.abs(step).max() < max(1e-10, 1e-15 * trials.max()):
            return dict(zip(index, effects, strict=True))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
