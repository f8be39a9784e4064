"""A tree-structured conditional random field, with exact marginals from sum-product message passing.

Each node is boilerplate, a frame around the article, or article content. Each edge has a potential
over the parent and child states, which a small neural network computes from the child's features. As
a result, a short line among paragraphs is kept, a long line in a sidebar is dropped, and a wrapper with
a misleading name is still classified as a frame if it contains an article.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle
from typing import NamedTuple

import numpy as np

from plantspark.llm.arrays import lengths_to_offsets, find_runs, segment_sums
from plantspark.llm.optimize import minimize

BOILERPLATE, FRAME, CONTENT = range(3)
_NUM_STATES = 3

# Log-potentials that mask invalid transitions from a parent state (row) to a child state (column):
# boilerplate can only contain boilerplate, and content cannot contain a frame.
_TRANSITION_MASK = np.array([[0, -np.inf, -np.inf], [0, 0, 0], [0, -np.inf, 0]])

_HIDDEN_UNITS = 48


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent index and depth. A root (depth 0) has an arbitrary parent."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_runs(self.depths[order])[0][1:])


class NodeFeatures(NamedTuple):
    """Per-node inputs: numeric features (`measures`), fraction of the tree (`shares`) and token ids.

    `offsets` delimits each node's slice of `tokens`.
    """

    forest: Forest
    measures: np.ndarray
    shares: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def _softmax_with_log_norm(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and its log normalizer (log-sum-exp) along the last axis."""
    max_logits = np.maximum(np.maximum(logits[..., 0], logits[..., 1]), logits[..., 2])
    weights = np.exp(logits - max_logits[..., None])
    totals = weights[..., 0] + weights[..., 1] + weights[..., 2]
    return weights / totals[..., None], max_logits + np.log(totals)


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginals and the joint marginals of its parent's state (row) and its own (column).

    `unary` and `pairwise` are per-node log-potentials. Message passing is vectorized over nodes of equal depth.
    """
    roots, *levels = forest.levels
    subtree_scores = unary.copy()
    joint = np.zeros_like(pairwise)
    for nodes in reversed(levels):
        joint[nodes], upward_messages = _softmax_with_log_norm(
            pairwise[nodes] + subtree_scores[nodes, None, :]
        )
        np.add.at(subtree_scores, forest.parents[nodes], upward_messages)

    marginals = np.zeros_like(unary)
    marginals[roots], _ = _softmax_with_log_norm(subtree_scores[roots])
    for nodes in levels:
        joint[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = joint[nodes].sum(axis=1)
    return marginals, joint


class TreeModel(NamedTuple):
    """A network with one hidden layer that maps a node's features to the potentials of the edge to its parent.

    For each parent state, the network outputs a logit per child state and a parent-child compatibility
    score. Compatibility is weighted by the child's fraction of the tree, so that small nodes cannot
    outweigh a large one by count alone. A root is treated as the child of a frame.
    """

    of_measures: np.ndarray
    of_tokens: np.ndarray
    bias: np.ndarray
    outputs: np.ndarray

    def marginals(self, features: NodeFeatures) -> np.ndarray:
        return self._infer(features)[0]

    def gradient(self, features: NodeFeatures, states: np.ndarray) -> TreeModel:
        """Return the gradient of the negative log-likelihood of the true `states`."""
        _, residuals, transition_probs, hidden = self._infer(features)
        forest = features.forest
        residuals[
            np.arange(len(states)),
            np.where(forest.depths, states[forest.parents], FRAME),
            states,
        ] -= 1
        parent_residuals = residuals.sum(axis=2, keepdims=True)
        output_grad = np.dstack(
            [
                residuals - transition_probs * parent_residuals,
                parent_residuals * features.shares[:, None, None],
            ]
        )
        output_grad = output_grad.reshape(len(states), -1).astype(hidden.dtype)
        hidden_grad = output_grad @ self.outputs.T * (hidden > 0)
        token_mask = np.zeros((len(self.of_tokens), len(states)), hidden.dtype)
        token_mask[
            features.tokens,
            np.repeat(np.arange(len(states)), np.diff(features.offsets)),
        ] = 1
        return TreeModel(
            features.measures.T @ hidden_grad,
            token_mask @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad,
        )

    def _infer(self, features: NodeFeatures) -> tuple[np.ndarray, ...]:
        embedding_sums = segment_sums(
            self.of_tokens[features.tokens], features.offsets, self.of_tokens.dtype
        )
        hidden = np.maximum(
            features.measures @ self.of_measures + embedding_sums + self.bias, 0
        )
        outputs = (hidden @ self.outputs).reshape(-1, _NUM_STATES, _NUM_STATES + 1)
        logits = outputs[..., :-1] + _TRANSITION_MASK
        compatibility = outputs[..., -1] * features.shares[:, None]
        forest = features.forest
        roots = features.forest.levels[0]
        is_leaf = (
            np.bincount(forest.parents[forest.depths > 0], minlength=len(logits)) == 0
        )
        logits[is_leaf, :, FRAME] = -np.inf
        transition_probs, log_norms = _softmax_with_log_norm(logits)
        pairwise = logits + (compatibility - log_norms)[..., None]
        unary = np.zeros((len(logits), _NUM_STATES))
        unary[roots] = pairwise[roots, FRAME]
        marginals, joint = sum_product(forest, unary, pairwise)
        joint[roots, FRAME] = marginals[roots]
        return marginals, joint, transition_probs, hidden


def fit(
    batches: Sequence[tuple[NodeFeatures, np.ndarray]],
    token_count: int,
    steps: int,
    ridge: float = 0.05,
) -> TreeModel:
    """Maximize the likelihood of the true node states with a ridge (L2) penalty, using one batch per step."""
    param_sizes = (
        batches[0][0].measures.shape[1],
        token_count,
        1,
        _NUM_STATES * (_NUM_STATES + 1),
    )
    init_scales = np.repeat([0.3, 0.0, 0.0, 0.2], param_sizes)[:, None]
    batch_iter = cycle(batches)

    def unpack_model(params: np.ndarray) -> TreeModel:
        *input_weights, output_weights = np.split(
            params.astype(np.float32), lengths_to_offsets(param_sizes)[1:-1]
        )
        return TreeModel(*input_weights, output_weights.T)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        *input_grads, output_grad = unpack_model(params).gradient(*next(batch_iter))
        return np.vstack([*input_grads, output_grad.T]) + ridge * params

    initial_params = init_scales * np.random.default_rng(0).normal(
        size=(sum(param_sizes), _HIDDEN_UNITS)
    )
    return unpack_model(minimize(compute_gradient, initial_params, steps, rate=0.02))
