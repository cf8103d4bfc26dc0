"""Conditional random fields (CRFs) over forests, with exact sum-product inference.

A page is a tree of elements. A document is a linear chain of lines, the special case in which the
upward and downward passes reduce to the forward-backward algorithm. All trees in a batch are
processed together, one depth level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from estatehub.llm.optimize import minimize


class Forest:
    """A forest defined by each node's `parent` index and `depth`. Roots have depth 0."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.children = np.flatnonzero(depth)
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depth))[:-1]
        )

    @classmethod
    def of_chains(cls, is_chain_start: np.ndarray) -> Forest:
        """Build linear chains: each node's parent is the previous node, unless it starts a chain."""
        node = np.arange(len(is_chain_start))
        chain_start = np.maximum.accumulate(np.where(is_chain_start, node, 0))
        return cls(np.where(is_chain_start, node, node - 1), node - chain_start)

    def gathered(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values` over each node's subtree, including the node itself."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each node and its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = np.maximum(values[level], values[self.parent[level]])
        return values


class Posterior(NamedTuple):
    marginals: np.ndarray
    expected_transitions: np.ndarray
    log_partition: float


def sum_product(forest: Forest, unary: np.ndarray, pairwise: np.ndarray) -> Posterior:
    """Compute the posterior from log-potentials using belief propagation.

    `unary` is indexed by (node, state) and `pairwise` by (parent state, child state).
    """
    belief = unary.astype(float)
    message = np.zeros(unary.shape)
    for level in reversed(forest.levels):
        message[level] = np.logaddexp.reduce(pairwise + belief[level, None, :], axis=2)
        np.add.at(belief, forest.parent[level], message[level])

    log_partitions = np.logaddexp.reduce(belief[forest.roots], axis=1, keepdims=True)
    marginals = np.empty(unary.shape)
    transitions = np.zeros(pairwise.shape)
    marginals[forest.roots] = np.exp(belief[forest.roots] - log_partitions)
    for level in forest.levels:
        conditional = np.exp(
            pairwise + belief[level, None, :] - message[level, :, None]
        )
        joint = marginals[forest.parent[level], :, None] * conditional
        marginals[level] = joint.sum(axis=1)
        transitions += joint.sum(axis=0)
    return Posterior(marginals, transitions, log_partitions.sum())


@dataclass(frozen=True)
class RandomField:
    """A CRF with `weights` per (feature, state) and `transitions` per (parent, child) state pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return sum_product(forest, features @ self.weights, self.transitions).marginals

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        states: int,
        penalty: float,
    ) -> RandomField:
        """Fit `labels` by penalized maximum likelihood. An empty forest gives a uniform model."""
        one_hot = np.eye(states)[labels]
        parents = one_hot[forest.parent[forest.children]]
        children = one_hot[forest.children]
        observed_counts = np.vstack(
            [features.T @ one_hot, parents.T @ children]
        ).ravel()

        def unpack(params: np.ndarray) -> RandomField:
            matrix = params.reshape(-1, states)
            return cls(matrix[:-states], matrix[-states:])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            posterior = sum_product(forest, features @ model.weights, model.transitions)
            expected = np.vstack(
                [features.T @ posterior.marginals, posterior.expected_transitions]
            )
            return (
                posterior.log_partition - params @ observed_counts,
                expected.ravel() - observed_counts,
            )

        return unpack(minimize(objective, len(observed_counts), penalty))
