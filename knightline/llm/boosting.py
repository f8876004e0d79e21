"""Small gradient-boosted tree models, held as flat node arrays and scored in whole batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -40, 40)))


@dataclass(frozen=True)
class Forest:
    """Trees as parallel arrays over all nodes; a leaf points to itself on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return logistic(self.margin(rows))


class _Growing:
    def __init__(self) -> None:
        self.nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def leaf(self, value: float) -> int:
        self.nodes.append([0, 0.0, len(self.nodes), len(self.nodes), value])
        return len(self.nodes) - 1


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    direction: Sequence[int] = (),
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
    bins: int = 64,
    leaf_weight: float = 1.0,
) -> Forest:
    """Fit trees to 0/1 labels by the logistic loss.

    ``direction`` holds one sign per feature: 1 where the score may only rise
    with the feature, -1 where it may only fall, 0 where it is free. Splits that
    break a sign are refused, and both sides of an accepted one stay on their own
    side of the midpoint, so the whole forest keeps the direction. Without rows
    the forest gives every row the odds 1:1.
    """
    count, width = rows.shape
    signs = np.asarray(direction or [0] * width)
    grown, roots = _Growing(), []
    share = (labels.sum() + 1.0) / (count + 2.0)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if count else np.zeros(1) for f in range(width)]
    binned = np.column_stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)])
    margin = np.full(count, base)

    def split(members: np.ndarray, slope: np.ndarray, curve: np.ndarray, low: float, high: float, levels: int) -> int:
        total, weight = slope[members].sum(), curve[members].sum()
        value = float(np.clip(-total / (weight + leaf_weight), low, high))
        best = (1e-6, -1, 0, 0.0, 0.0)
        if levels:
            for f in range(width):
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[members, f], slope[members], size))[:-1]
                h = np.cumsum(np.bincount(binned[members, f], curve[members], size))[:-1]
                below = np.clip(-g / (h + leaf_weight), low, high)
                above = np.clip(-(total - g) / (weight - h + leaf_weight), low, high)
                gain = g * g / (h + leaf_weight) + (total - g) ** 2 / (weight - h + leaf_weight)
                gain -= total * total / (weight + leaf_weight)
                gain[(signs[f] * (above - below) < 0) | (h < 1e-3) | (weight - h < 1e-3)] = 0
                cut = int(np.argmax(gain))
                if gain[cut] > best[0]:
                    best = (float(gain[cut]), f, cut, float(below[cut]), float(above[cut]))
        if best[1] < 0:
            margin[members] += rate * value
            return grown.leaf(rate * value)
        _, f, cut, below_value, above_value = best
        middle = (below_value + above_value) / 2
        bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[int(signs[f])]
        node = grown.leaf(0.0)
        is_below = binned[members, f] <= cut
        left = split(members[is_below], slope, curve, bounds[0], bounds[1], levels - 1)
        right = split(members[~is_below], slope, curve, bounds[2], bounds[3], levels - 1)
        grown.nodes[node] = [f, float(cuts[f][cut]), left, right, 0.0]
        return node

    for _ in range(trees if count else 0):
        chance = logistic(margin)
        roots.append(split(np.arange(count), chance - labels, chance * (1 - chance), -np.inf, np.inf, depth))
    nodes = np.array(grown.nodes or [[0, 0.0, 0, 0, 0.0]])
    return Forest(
        nodes[:, 0].astype(np.int64), nodes[:, 1], nodes[:, 2].astype(np.int64), nodes[:, 3].astype(np.int64),
        nodes[:, 4], np.array(roots, np.int64), depth, base,
    )
