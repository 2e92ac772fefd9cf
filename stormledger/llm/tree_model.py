"""Tree-structured conditional random field (CRF): training and exact inference by sum-product message passing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stormledger.llm.arrays import prefix_sums, find_run_starts

TREES_PER_BATCH = 32
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class Forest:
    """Nodes in document order, each with a parent index (arbitrary for roots), a depth and a row of feature ids."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def joined(cls, forests: Sequence[Forest]) -> Forest:
        offsets = prefix_sums(np.array([len(forest.parents) for forest in forests]))
        return cls(
            np.concatenate(
                [forest.parents + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.depths for forest in forests]),
            np.concatenate([forest.features for forest in forests]),
        )

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by increasing depth, excluding roots. Siblings are contiguous."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_run_starts(self.depths[order]))[2:]


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials, indexed as `node_weights[feature, state]` and `edge_weights[parent_state, child_state]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each pair of states.

        Message passing is vectorised over all nodes at the same depth, across all trees.
        """
        levels = forest.levels()
        potentials = np.exp(self.edge_weights - self.edge_weights.max())
        logits = sum(
            self.node_weights.take(column, axis=0) for column in forest.features.T
        )
        upward = np.empty_like(logits)
        for nodes in reversed(levels):
            upward[nodes] = _softmax(logits[nodes]) @ potentials.T
            sibling_starts = find_run_starts(forest.parents[nodes])
            logits[forest.parents[nodes[sibling_starts]]] += np.add.reduceat(
                np.log(upward[nodes]), sibling_starts
            )

        beliefs = _softmax(logits)
        edge_counts = np.zeros_like(potentials)
        for nodes in levels:
            downward = beliefs[forest.parents[nodes]] / upward[nodes]
            edge_counts += downward.T @ beliefs[nodes] * potentials
            beliefs[nodes] *= downward @ potentials
        return beliefs, edge_counts


def train(
    examples: Sequence[tuple[Forest, np.ndarray]],
    num_features: int,
    states: int,
    epochs: int,
    seed: int = 0,
) -> TreeModel:
    """Fit a model to labelled trees by maximising the L2-regularised likelihood with mini-batch AdaGrad."""
    model = TreeModel(np.zeros((num_features, states)), np.zeros((states, states)))
    node_accumulator = np.ones_like(model.node_weights)
    edge_accumulator = np.ones_like(model.edge_weights)
    batch_starts = range(0, len(examples), TREES_PER_BATCH)
    batches = [
        _Batch(examples[start : start + TREES_PER_BATCH], states)
        for start in batch_starts
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            batch = batches[batch_idx]
            node_gradient, edge_gradient = batch.gradients(model)
            _apply_adagrad_step(
                model.node_weights, node_accumulator, batch.used, node_gradient
            )
            _apply_adagrad_step(
                model.edge_weights, edge_accumulator, np.arange(states), edge_gradient
            )
    return model


class _Batch:
    def __init__(
        self, examples: Sequence[tuple[Forest, np.ndarray]], states: int
    ) -> None:
        self._forest = Forest.joined([forest for forest, _ in examples])
        self._truth = np.eye(states)[np.concatenate([labels for _, labels in examples])]
        children = np.flatnonzero(self._forest.depths)
        self._edges = (
            self._truth[self._forest.parents[children]].T @ self._truth[children]
        )
        self.used, self._uses = np.unique(
            self._forest.features.ravel(), return_inverse=True
        )

    def gradients(self, model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for the `used` features and for the edges."""
        beliefs, edge_counts = model.marginals(self._forest)
        features_per_node = self._forest.features.shape[1]
        by_state = [
            np.bincount(self._uses, np.repeat(errors, features_per_node))
            for errors in (self._truth - beliefs).T
        ]
        return np.stack(by_state, axis=1), self._edges - edge_counts


def _apply_adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, gradient: np.ndarray
) -> None:
    gradient = gradient - WEIGHT_DECAY * weights[rows]
    accumulator[rows] += gradient**2
    weights[rows] += LEARNING_RATE * gradient / np.sqrt(accumulator[rows])


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
