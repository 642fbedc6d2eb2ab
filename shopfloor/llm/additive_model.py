"""A generalised additive model with pairwise terms, fitted by cyclic boosting.

Every feature is cut into bins. In each round shallow trees are fitted to the
features one after the other, each a step towards the labels from where the
others stand, and are added to the feature's lookup table. The pairs of features
whose joint bins explain most of what is left get tables too. A score is the sum
of one entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

ROUNDS = 150
PAIR_ROUNDS = 50
RATE = 0.1
BINS = 32
PAIR_BINS = 8
PAIRS = 5
LEAVES = 3
#: Added to each leaf's weight, so that rare bins stay near zero.
SHRINKAGE = 1.0


@dataclass
class AdditiveModel:
    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_cuts: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.intercept)
        for table, bins in zip(self.tables, _binned(features, self.cuts)):
            total += table[bins]
        coarse = _binned(features, self.pair_cuts)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """A model of labels 0 and 1; without labels of both kinds it scores the share of label 1, or 0.5."""
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), _cuts(features, BINS), [], [], _cuts(features, PAIR_BINS), [])
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    if len(np.unique(labels)) < 2:
        return model
    bins, total = _binned(features, model.cuts), np.full(len(labels), model.intercept)
    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            step = RATE * _tree(*_sums(own, len(table), labels, total))
            table += step
            total += step[own]
    coarse = _binned(features, model.pair_cuts)
    joint = {(i, j): (coarse[i] * PAIR_BINS + coarse[j]) for i, j in combinations(range(width), 2)}
    gain = {pair: _gain(*_sums(own, PAIR_BINS**2, labels, total)) for pair, own in joint.items()}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * _quadrants(*(x.reshape(PAIR_BINS, PAIR_BINS) for x in _sums(joint[pair], PAIR_BINS**2, labels, total)))
            table += step
            total += step.ravel()[joint[pair]]
    return model


def _cuts(features: np.ndarray, bins: int) -> list[np.ndarray]:
    if not len(features):
        return [np.empty(0) for _ in range(features.shape[1])]
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in features.T]


def _binned(features: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(c, column, "left") for c, column in zip(cuts, features.T)]


def _sums(bins: np.ndarray, count: int, labels: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bin, the loss's slope and curvature."""
    chance = 1 / (1 + np.exp(-total))
    return np.bincount(bins, labels - chance, count), np.bincount(bins, chance * (1 - chance), count)


def _gain(slope: np.ndarray, curve: np.ndarray) -> float:
    return float((slope**2 / (curve + SHRINKAGE)).sum())


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Leaf values per bin of a tree that splits the ordered bins, the best split first."""
    slopes, curves = (np.concatenate([[0.0], np.cumsum(x)]) for x in (slope, curve))
    worth = lambda a, b: (slopes[b] - slopes[a]) ** 2 / (curves[b] - curves[a] + SHRINKAGE)
    edges = [0, len(slope)]
    for _ in range(LEAVES - 1):
        splits = []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                between = np.arange(a + 1, b)
                gains = worth(a, between) + worth(between, b) - worth(a, b)
                splits.append((gains.max(), int(between[gains.argmax()])))
        if not splits or max(splits)[0] <= 0:
            break
        edges = sorted([*edges, max(splits)[1]])
    return np.concatenate([np.full(b - a, (slopes[b] - slopes[a]) / (curves[b] - curves[a] + SHRINKAGE)) for a, b in zip(edges, edges[1:])])


def _quadrants(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Leaf values of the tree that splits both features once, at the best point."""
    best, step = -1.0, np.zeros_like(slope)
    for i in range(1, len(slope)):
        for j in range(1, len(slope)):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = np.array([slope[p].sum() for p in parts]), np.array([curve[p].sum() for p in parts])
            if (gain := _gain(*sums)) > best:
                best, step = gain, np.zeros_like(slope)
                for part, s, c in zip(parts, *sums):
                    step[part] = s / (c + SHRINKAGE)
    return step
