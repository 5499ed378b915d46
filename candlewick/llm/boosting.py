"""Small gradient-boosted trees for yes-or-no decisions on whole-number features."""

from __future__ import annotations

import numpy as np

BINS = 32
DEPTH = 3
ROUNDS = 60
RATE = 0.3
SMOOTHING = 1.0


class BoostedTrees:
    """Logistic boosting; each tree is an array of splits and leaf values in breadth-first order.

    Feature values are whole numbers from 0; values of ``BINS`` - 1 and above count alike.
    """

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        rows = np.clip(rows, 0, BINS - 1)
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        total = np.full(len(rows), self.start)
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(rows, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            total += self._values(tree, rows)

    @staticmethod
    def _grow(rows: np.ndarray, slope: np.ndarray,
              curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**DEPTH - 1
        feature, cut = np.zeros(inner, int), np.full(inner, BINS)
        node = np.zeros(len(rows), int)
        for place in range(inner):
            here = node == place
            best = 1e-6
            down, mass = slope[here], curve[here]
            whole = down.sum() ** 2 / (mass.sum() + SMOOTHING)
            for column in range(rows.shape[1]):
                values = rows[here, column]
                g = np.cumsum(np.bincount(values, down, BINS))[:-1]
                h = np.cumsum(np.bincount(values, mass, BINS))[:-1]
                gain = (g**2 / (h + SMOOTHING)
                        + (down.sum() - g)**2 / (mass.sum() - h + SMOOTHING) - whole)
                if gain.max() > best:
                    best = gain.max()
                    feature[place], cut[place] = column, gain.argmax() + 1
            right = rows[here, feature[place]] >= cut[place]
            node[here] = 2 * place + 1 + right
        leaf = node - inner
        value = RATE * (np.bincount(leaf, slope, inner + 1)
                        / (np.bincount(leaf, curve, inner + 1) + SMOOTHING))
        return feature, cut, value

    @staticmethod
    def _values(tree: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(rows), int)
        every = np.arange(len(rows))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[every, feature[node]] >= cut[node])
        return value[node - len(cut)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of yes for every row."""
        rows = np.clip(rows, 0, BINS - 1)
        total = np.full(len(rows), self.start)
        for tree in self.trees:
            total += self._values(tree, rows)
        return 1 / (1 + np.exp(-total))
