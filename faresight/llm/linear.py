"""Sparse logistic regression on hashed features of words, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SLOTS = 1 << 18


def fit_logistic(
    rows: list[np.ndarray], target: np.ndarray, weight: np.ndarray, shrink: float = 2e-4, rounds: int = 300, slots: int = SLOTS
) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given by the slots of their features.

    ``target`` may lie anywhere from 0 to 1. ``shrink`` is the L1 penalty, which sets the
    weights of features without use to zero (accelerated proximal gradient).
    """
    sizes = np.array([len(r) for r in rows])
    flat = np.concatenate(rows) if len(rows) else np.empty(0, np.int64)
    used, flat = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), sizes)
    weight = weight / weight.sum()
    step = 4.0 / (1.1 * largest_curvature(flat, owner, weight, len(used)) + 1e-9)
    w = np.zeros(len(used))
    ahead, bias, bias_ahead, t = w.copy(), 0.0, 0.0, 1.0
    for _ in range(rounds):
        margin = np.bincount(owner, ahead[flat], len(rows)) + bias_ahead
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target)
        moved = ahead - step * np.bincount(flat, error[owner], len(used))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
        moved_bias = bias_ahead - step * error.sum()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, bias_ahead = moved + (before - 1) / t * (moved - w), moved_bias + (before - 1) / t * (moved_bias - bias)
        w, bias = moved, moved_bias
    full = np.zeros(slots, np.float32)
    full[used] = w
    return full, float(bias)


def largest_curvature(flat: np.ndarray, owner: np.ndarray, weight: np.ndarray, width: int) -> float:
    """Largest eigenvalue of the weighted feature products, intercept included (power iteration)."""
    w, bias, size = np.ones(width), 1.0, 1.0
    for _ in range(30):
        size = np.sqrt(w @ w + bias * bias)
        w, bias = w / size, bias / size
        margin = weight * (np.bincount(owner, w[flat], len(weight)) + bias)
        w, bias = np.bincount(flat, margin[owner], width), margin.sum()
    return float(np.sqrt(w @ w + bias * bias))


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class WordScores(dict):
    """Sum of the weights of each word's features, remembered for words of usual length."""

    def __init__(self, features: Callable[[str], list[int]], weights: np.ndarray, most_words: int = 200_000):
        super().__init__()
        self.features, self.weights, self.most_words = features, weights, most_words

    def __missing__(self, word: str) -> float:
        found = float(self.weights[self.features(word)].sum())
        if len(word) <= 50:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = found
        return found
