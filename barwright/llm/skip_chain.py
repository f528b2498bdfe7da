"""A NumPy skip-chain conditional random field (Sutton and McCallum, 2004).

Label arrays have shape ``(n_labels, n_nodes)`` or ``(n_labels, n_edges)``.
"""

from typing import NamedTuple

import numpy as np

PROPAGATION_ITERATIONS = 6
TRAINING_STEPS, STEP_SIZE, PENALTY = 60, 1.0, 0.05


class Graph(NamedTuple):
    """Node feature ids (one row per feature template) and endpoint indices for each edge type."""

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


class Weights(NamedTuple):
    """Log potentials: unary by label and feature, pairwise by edge type and endpoint labels."""

    features: np.ndarray
    edges: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal label probabilities for each node."""
    return _propagate_beliefs(graph, weights)[0]


def fit_weights(
    graph: Graph, labels: np.ndarray, n_labels: int, n_features: int
) -> Weights:
    """Maximise the L2-regularised log-likelihood of ``labels`` with AdaGrad.

    Expected counts come from belief propagation. Edge weights may only penalise differing labels:
    rewarding equal ones would let frequently repeated tokens reinforce a label without any evidence.
    """
    weights = Weights(
        np.zeros((n_labels, n_features)),
        np.zeros((len(graph.edges), n_labels, n_labels)),
    )
    one_hot = np.eye(n_labels)[:, labels]
    observed_pairs = np.array([one_hot[:, a] @ one_hot[:, b].T for a, b in graph.edges])
    grad_sq_sums = [np.full_like(param, 1e-8) for param in weights]
    for _ in range(TRAINING_STEPS):
        beliefs, cavities = _propagate_beliefs(graph, weights)
        expected_pairs = [
            potential
            * (
                (cavity_a / (cavity_a * (potential @ cavity_b)).sum(axis=0))
                @ cavity_b.T
            )
            for potential, (cavity_a, cavity_b) in zip(
                np.exp(weights.edges), cavities, strict=True
            )
        ]
        grads = (
            sum(
                _sum_by(feature_ids, one_hot - beliefs, n_features)
                for feature_ids in graph.features
            ),
            observed_pairs - expected_pairs,
        )
        for param, grad, grad_sq_sum in zip(weights, grads, grad_sq_sums, strict=True):
            grad = grad - PENALTY * param
            grad_sq_sum += grad**2
            param += STEP_SIZE * grad / np.sqrt(grad_sq_sum)
        weights.edges[:] = np.minimum(weights.edges, 0) * (1 - np.eye(n_labels))
    return weights


def _propagate_beliefs(graph: Graph, weights: Weights) -> tuple[np.ndarray, list]:
    """Run loopy sum-product belief propagation, updating all edges synchronously.

    Returns the node beliefs and, for each edge type, the cavity distributions: the beliefs at both
    endpoints excluding the edge's own message.
    """
    unary_scores = sum(
        weights.features.take(feature_ids, axis=1) for feature_ids in graph.features
    )
    messages = [(0.0, 0.0)] * len(graph.edges)
    logits = unary_scores
    for _ in range(PROPAGATION_ITERATIONS):
        cavities = [
            (
                _softmax(logits.take(a, axis=1) - to_a),
                _softmax(logits.take(b, axis=1) - to_b),
            )
            for (a, b), (to_a, to_b) in zip(graph.edges, messages, strict=True)
        ]
        messages = [
            (np.log(potential @ cavity_b), np.log(potential.T @ cavity_a))
            for potential, (cavity_a, cavity_b) in zip(
                np.exp(weights.edges), cavities, strict=True
            )
        ]
        logits = unary_scores.copy()
        for endpoints, incoming in zip(graph.edges, messages, strict=True):
            for nodes, message in zip(endpoints, incoming, strict=True):
                logits += _sum_by(nodes, message, unary_scores.shape[1])
    return _softmax(logits), cavities


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in values])
