"""A generalised additive model with pairwise interactions, learned by cyclic boosting.

Each feature is cut into bins at its quantiles. Rounds visit the features in
turn; each visit fits a shallow tree of one feature to what is left to explain
and adds its leaves to that feature's lookup table. The pairs that explain most
of the rest get tables of their own in the same way. A score is a sum of table
entries, passed through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

#: Added to a leaf's weight, so that leaves of few rows stay near zero.
SHRINK = 5.0


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    coarse: int

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        if not len(features):
            return np.zeros(0)
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, b in zip(self.tables, bins.T):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i] // self.coarse, bins[:, j] // self.coarse]
        return 1 / (1 + np.exp(-total))


def _leaf(grad: np.ndarray, weight: np.ndarray) -> float:
    return grad.sum() / (weight.sum() + SHRINK)


def _best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w = np.cumsum(grad), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + SHRINK) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SHRINK)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, len(grad))


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of every bin of a tree that cuts one feature."""
    if depth and len(grad) > 1:
        _, cut = _best_cut(grad, weight)
        return np.concatenate([_tree(grad[:cut], weight[:cut], depth - 1), _tree(grad[cut:], weight[cut:], depth - 1)])
    return np.full(len(grad), _leaf(grad, weight))


def _pair_tree(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts the first feature once and each side by the second."""
    best, values = -1.0, np.zeros_like(grad)
    for cut in range(1, len(grad)):
        sides = [(s, *_best_cut(grad[s].sum(0), weight[s].sum(0))) for s in (slice(0, cut), slice(cut, None))]
        if (gain := sum(s[1] for s in sides)) > best:
            best, values = gain, np.zeros_like(grad)
            for s, _, at in sides:
                values[s, :at] = _leaf(grad[s, :at], weight[s, :at])
                values[s, at:] = _leaf(grad[s, at:], weight[s, at:])
    return best, values


def fit(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6
) -> AdditiveModel:
    """Learn from rows of features and labels 0 or 1.

    Without rows every score is 0.5; with one label only, scores follow its share.
    """
    coarse = 4
    size, width = features.shape
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) if size else np.zeros(0) for f in features.T]
    share = (labels.sum() + 1) / (size + 2)
    model = AdditiveModel(
        float(np.log(share / (1 - share))), edges, np.zeros((width, bins)), [], np.zeros((0, bins // coarse, bins // coarse)), coarse
    )
    if not size:
        return model
    binned = model.bins(features)
    total = np.full(size, model.intercept)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, binned.T):
            grad, weight = rest()
            step = rate * _tree(np.bincount(b, grad, bins), np.bincount(b, weight, bins), depth=2)
            table += step
            total += step[b]

    side = bins // coarse
    cells = {(i, j): binned[:, i] // coarse * side + binned[:, j] // coarse for i, j in combinations(range(width), 2)}

    def pair_tree(cell: np.ndarray, grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        return _pair_tree(*(np.bincount(cell, x, side * side).reshape(side, side) for x in (grad, weight)))

    grad, weight = rest()
    gains = {pair: pair_tree(cell, grad, weight)[0] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), side, side))
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * pair_tree(cells[pair], *rest())[1]
            table += step
            total += step.reshape(-1)[cells[pair]]
    return model
