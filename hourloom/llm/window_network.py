"""A small neural network that predicts the class of a masked word from its left and right context.

The context embeddings feed one tanh layer. A two-level hierarchical softmax then predicts one of NUM_BRANCHES groups
and one of NUM_BRANCHES classes within it, using only 2 * sqrt(NUM_CLASSES) logits. Activations have one column per word.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CONTEXT_RADIUS = 2
NUM_INPUTS = 8192
NUM_BRANCHES = 16
NUM_CLASSES = NUM_BRANCHES**2

_EMBEDDING, _HIDDEN = 8, 16
_LEARNING_RATE = 0.15
_LAYER_SHAPES = (
    (NUM_INPUTS, _EMBEDDING),
    (_HIDDEN, 2 * CONTEXT_RADIUS * _EMBEDDING),
    (NUM_BRANCHES, _HIDDEN + 1),
    (NUM_BRANCHES, NUM_BRANCHES, _HIDDEN + 1),
)
_LAYER_OFFSETS = np.cumsum([math.prod(shape) for shape in _LAYER_SHAPES])


class _Layers(NamedTuple):
    """Per-layer views of a flat parameter vector. The last column of each output layer is its bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> _Layers:
        return cls(
            *[
                part.reshape(shape)
                for part, shape in zip(
                    np.split(vector, _LAYER_OFFSETS[:-1]), _LAYER_SHAPES
                )
            ]
        )


class _ForwardPass:
    """A forward pass. Words are sorted by group so that each group's output layer needs one matrix multiplication."""

    def __init__(
        self, layers: _Layers, context_ids: np.ndarray, classes: np.ndarray
    ) -> None:
        batch_size = len(classes)
        self.order = np.argsort(classes, kind="stable")
        self.neighbours = context_ids.take(self.order, axis=0).astype(np.intp).ravel()
        groups, members = np.divmod(classes[self.order].astype(np.intp), NUM_BRANCHES)
        self.runs = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(groups, np.arange(NUM_BRANCHES + 1)).tolist()
            )
        ]
        self.truths = np.stack(
            [groups, NUM_BRANCHES + members]
        ) * batch_size + np.arange(batch_size)

        self.inputs = layers.embeddings.take(self.neighbours, axis=0).reshape(
            batch_size, -1
        )
        self.hidden = np.ones((_HIDDEN + 1, batch_size), np.float32)
        np.tanh(layers.hidden @ self.inputs.T, out=self.hidden[:-1])
        logits = np.empty((2, NUM_BRANCHES, batch_size), np.float32)
        np.matmul(layers.groups, self.hidden, out=logits[0])
        for layer, group_slice in zip(layers.members, self.runs):
            logits[1, :, group_slice] = layer @ self.hidden[:, group_slice]
        logits -= logits.max(axis=1, keepdims=True)
        self.chances = np.exp(logits, out=logits)
        self.chances *= 1 / self.chances.sum(axis=1, keepdims=True)


class WindowNetwork:
    """`state` holds the weights and Adagrad's squared-gradient sums as two rows that can be averaged across tasks."""

    def __init__(self, state: np.ndarray) -> None:
        self.state = state.astype(np.float32).reshape(2, -1)
        self._layers = _Layers.of(self.state[0])

    @classmethod
    def untrained(cls, class_counts: np.ndarray) -> WindowNetwork:
        """Create a network that ignores the context and predicts the class priors given by `class_counts`."""
        weights = np.random.default_rng(0).normal(0, 0.2, _LAYER_OFFSETS[-1])
        layers = _Layers.of(weights)
        counts = class_counts.reshape(NUM_BRANCHES, NUM_BRANCHES)
        layers.groups[:] = layers.members[:] = 0
        layers.groups[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return cls(np.stack([weights, np.ones_like(weights)]))

    def log_chances(self, context_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word's class, given its row of 2 * CONTEXT_RADIUS input ids."""
        forward = _ForwardPass(self._layers, context_ids, classes)
        log_probs = np.empty(len(classes))
        target_probs = np.maximum(
            forward.chances.ravel()[forward.truths], np.finfo(np.float32).tiny
        )
        log_probs[forward.order] = np.log(target_probs).sum(axis=0)
        return log_probs

    def gradient(self, context_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood (the negated sum of `log_chances`)."""
        layers = self._layers
        flat_grad = np.empty_like(self.state[0])
        forward = _ForwardPass(layers, context_ids, classes)
        layer_grads = _Layers.of(flat_grad)
        logit_grad = forward.chances
        logit_grad.ravel()[forward.truths] -= 1
        layer_grads.groups[:] = logit_grad[0] @ forward.hidden.T
        hidden_grad = layers.groups.T @ logit_grad[0]
        for group, group_slice in enumerate(forward.runs):
            layer_grads.members[group] = (
                logit_grad[1, :, group_slice] @ forward.hidden[:, group_slice].T
            )
            hidden_grad[:, group_slice] += (
                layers.members[group].T @ logit_grad[1, :, group_slice]
            )
        hidden_grad = hidden_grad[:-1] * (1 - forward.hidden[:-1] ** 2)
        layer_grads.hidden[:] = hidden_grad @ forward.inputs
        embedding_grad = (hidden_grad.T @ layers.hidden).reshape(-1, _EMBEDDING)
        for dimension in range(_EMBEDDING):
            layer_grads.embeddings[:, dimension] = np.bincount(
                forward.neighbours, embedding_grad[:, dimension], NUM_INPUTS
            )
        return flat_grad

    def learn(self, context_ids: np.ndarray, classes: np.ndarray) -> None:
        """Take one Adagrad step."""
        gradient, (weights, squared_grad_sums) = (
            self.gradient(context_ids, classes),
            self.state,
        )
        squared_grad_sums += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
