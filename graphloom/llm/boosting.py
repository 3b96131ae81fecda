"""Small gradient-boosted trees for a few dozen features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Regression trees fitted in turn to the errors of a logistic score."""

    def __init__(self, rounds: int = 40, depth: int = 3, pace: float = 0.3, least_weight: float = 2.0):
        self.rounds, self.depth, self.pace, self.least_weight = rounds, depth, pace, least_weight
        self.trees: list[list[tuple[int, float, float]]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> BoostedTrees:
        """Learn from rows that each stand for ``counts`` examples; a feature should have few different values."""
        mean = np.clip(np.average(labels, weights=counts), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        score = np.full(len(rows), self.start)
        cuts = [np.unique(column)[:-1] for column in rows.T]
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            tree = self.grow(rows, counts * (labels - chance), counts * (chance * (1 - chance) + 1e-6), cuts)
            self.trees.append(tree)
            score += self.predicted(tree, rows)
        return self

    def grow(self, rows: np.ndarray, error: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray]) -> list[tuple[int, float, float]]:
        """Nodes in heap order: feature, cut and value; leaves have the feature -1."""
        nodes, held = [(-1, 0.0, 0.0)] * (2 ** (self.depth + 1) - 1), {0: np.arange(len(rows))}
        for node in range(len(nodes)):
            if node not in held:
                continue
            some = held.pop(node)
            e, w = error[some], weight[some]
            best, choice = e.sum() ** 2 / (w.sum() + 1) + 1e-6, None
            for feature, places in enumerate(cuts) if node < 2**self.depth - 1 else ():
                left = rows[some, feature][:, None] <= places[None, :]
                eu, wu = e @ left, w @ left
                gain = eu**2 / (wu + 1) + (e.sum() - eu) ** 2 / (w.sum() - wu + 1)
                gain[(wu < self.least_weight / 10) | (w.sum() - wu < self.least_weight / 10)] = 0
                if gain.max(initial=0) > best:
                    best, choice = gain.max(), (feature, places[gain.argmax()])
            if choice is None:
                nodes[node] = (-1, 0.0, float(self.pace * e.sum() / (w.sum() + 1)))
            else:
                nodes[node] = (choice[0], float(choice[1]), 0.0)
                left = rows[some, choice[0]] <= choice[1]
                held[2 * node + 1], held[2 * node + 2] = some[left], some[~left]
        return nodes

    def predicted(self, tree: list[tuple[int, float, float]], rows: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(column) for column in zip(*tree))
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            inner = feature[node] >= 0
            right = rows[np.arange(len(rows)), feature[node]] > cut[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        return value[node]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        return 1 / (1 + np.exp(-self.start - sum((self.predicted(tree, rows) for tree in self.trees), np.zeros(len(rows)))))
