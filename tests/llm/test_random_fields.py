"""Tests for random field training and inference (against enumeration) on trees and chains."""

import itertools

import numpy as np
import pytest

from estatehub.llm.optimize import minimize
from estatehub.llm.random_fields import Forest, RandomField, sum_product

FORESTS = {
    "chains": Forest.of_chains(
        np.array([True, False, False, False, True, True, False])
    ),
    "trees": Forest(np.array([0, 0, 1, 1, 0, 5, 5]), np.array([0, 1, 2, 2, 1, 0, 1])),
}


@pytest.mark.parametrize("forest", FORESTS.values(), ids=FORESTS)
@pytest.mark.parametrize("states", [2, 3])
def test_sum_product_matches_enumeration(forest, states):
    rng = np.random.default_rng(1)
    nodes = np.arange(len(forest.parent))
    unary = rng.normal(size=(len(nodes), states))
    pairwise = rng.normal(size=(states, states))
    marginals = np.zeros(unary.shape)
    transitions = np.zeros(pairwise.shape)
    total_weight = 0
    for labels in map(np.array, itertools.product(range(states), repeat=len(nodes))):
        edge_labels = labels[forest.parent[forest.children]], labels[forest.children]
        weight = np.exp(unary[nodes, labels].sum() + pairwise[edge_labels].sum())
        marginals[nodes, labels] += weight
        np.add.at(transitions, edge_labels, weight)
        total_weight += weight
    result = sum_product(forest, unary, pairwise)
    assert result.marginals == pytest.approx(marginals / total_weight)
    assert result.expected_transitions == pytest.approx(transitions / total_weight)
    assert result.log_partition == pytest.approx(np.log(total_weight))


def test_sum_product_is_numerically_stable_on_long_chain_with_extreme_potentials():
    chain = Forest.of_chains(np.arange(5000) == 0)
    result = sum_product(chain, np.tile([800.0, -800.0], (5000, 1)), np.eye(2))
    assert result.marginals[:, 0] == pytest.approx(1)


def test_transitions_propagate_labels_to_nodes_without_evidence():
    is_start = np.arange(400) % 4 == 0
    labels = np.repeat(np.arange(100) % 2, 4)
    chains = Forest.of_chains(is_start)
    features = (is_start * (2.0 * labels - 1))[:, None]
    model = RandomField.fit(chains, features, labels, states=2, penalty=0.1)
    assert model.marginals(chains, features)[:, 1] == pytest.approx(labels, abs=0.02)


def test_optimizer_solves_ridge_regression():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 6))
    y = rng.normal(size=50)

    def loss_and_gradient(weights):
        return ((x @ weights - y) ** 2).sum() / 2, (x @ weights - y) @ x

    expected = np.linalg.solve(x.T @ x + np.eye(6), x.T @ y)
    assert minimize(loss_and_gradient, 6, penalty=1, tolerance=0) == pytest.approx(
        expected, abs=1e-5
    )
