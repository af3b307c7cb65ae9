"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]
"""Feature numbers, their values, and the number of the class."""


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature and class, and the temperature that calibrates the probabilities."""

    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[features] / self.temperature

    def probabilities(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(self.logits(features, values))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(examples: list[Example], features: int, classes: int, *, epochs: int = 4, rate: float = 0.5,
        l1: float = 0.5, l2: float = 0.1, seed: int = 5) -> LinearModel:
    """Trains on four fifths of the examples and calibrates the temperature on the rest.

    ``l1`` and ``l2`` are the elastic net: the first keeps weak features at
    exactly zero, the second keeps the others small. With few examples all of
    them serve both ends; with none, every class is equally likely.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0) / ((1 + np.sqrt(n[rows])) / rate + l2)

    order = np.random.default_rng(seed).permutation(len(examples))
    cut = len(order) // 5 if len(order) >= 50 else 0
    held, used = order[:cut] if cut else order, order[cut:]
    for _ in range(epochs):
        for i in used:
            rows, values, label = examples[i]
            w = weights(rows)
            error = softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            grown = n[rows] + g * g
            z[rows] += g - (np.sqrt(grown) - np.sqrt(n[rows])) / rate * w
            n[rows] = grown
    final = weights(slice(None))
    if not len(held):
        return LinearModel(final)
    logits = np.array([examples[i][1] @ final[examples[i][0]] for i in held])
    labels = np.array([examples[i][2] for i in held])
    temperatures = np.exp(np.linspace(-2, 3, 101))
    losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in temperatures]
    return LinearModel(final, float(temperatures[int(np.argmin(losses))]))
