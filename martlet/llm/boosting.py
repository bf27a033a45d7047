"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Every tree is a full binary tree of the same depth. Node k has the children 2k + 1 and 2k + 2, so
a batch of rows walks all trees by array indexing. Training rows are held in memory; equal ones can be
given once, with their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Forest:
    """``feature`` and ``split``: one row per tree and one column per inner node; ``leaf``: log-odds."""

    base: float
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        odds, inner = np.full(len(rows), self.base), self.feature.shape[1]
        each = np.arange(len(rows))
        for feature, split, leaf in zip(self.feature, self.split, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > split[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))

    def probability_column(self, features: list[Column]) -> Column:
        """The same probability as a Spark expression over one column per feature."""
        odds = F.lit(float(self.base))
        for tree in range(len(self.feature)):
            odds = odds + self._branch(tree, 0, features)
        return 1 / (1 + F.exp(-odds))

    def _branch(self, tree: int, node: int, features: list[Column]) -> Column:
        inner = self.feature.shape[1]
        if node >= inner:
            return F.lit(float(self.leaf[tree, node - inner]))
        if np.isinf(self.split[tree, node]):
            return self._branch(tree, 2 * node + 1, features)
        low = features[self.feature[tree, node]] <= float(self.split[tree, node])
        return F.when(low, self._branch(tree, 2 * node + 1, features)).otherwise(
            self._branch(tree, 2 * node + 2, features))


def _at_places(values: np.ndarray, times: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at these places of the sorted column in which each value stands as often as ``times`` says."""
    order = np.argsort(values, kind="stable")
    return values[order][np.searchsorted(np.cumsum(times[order]), places, "right")]


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, least_weight: float = 2.0, shrink: float = 1.0, times: np.ndarray | None = None) -> Forest:
    """Boosted trees with logistic loss. Without both classes the forest has no trees and returns the
    share of ones, kept off 0 and 1 by half a count. A row counts as often as ``times`` says, or once."""
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    times = np.ones(len(rows), np.int64) if times is None else np.asarray(times, np.int64)
    share = ((times * labels).sum() + 0.5) / (times.sum() + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if not 0 < labels.sum() < len(labels):
        return Forest(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    width = rows.shape[1]
    places = np.floor(np.linspace(0, 1, bins)[:-1] * (times.sum() - 1))
    cuts = [np.unique(_at_places(column, times, places)) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], 1)
    odds, grown = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight = times * (labels - chance), times * chance * (1 - chance)
        feature, split = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(place, np.repeat(value, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(2) for value in (slope, weight)]
            (left, left_weight), (total, total_weight) = sums, [s[:, :, -1:] for s in sums]
            right, right_weight = total - left, total_weight - left_weight
            gain = (left ** 2 / (left_weight + shrink) + right ** 2 / (right_weight + shrink)
                    - total ** 2 / (total_weight + shrink))
            gain[(left_weight < least_weight) | (right_weight < least_weight)] = 0
            for k, best in enumerate(gain.reshape(count, -1).argmax(1)):
                column, cut = divmod(int(best), bins)
                if gain[k, column, cut] > 1e-6 and cut < len(cuts[column]):
                    feature[first + k], split[first + k] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > split[node])
        leaf = rate * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + shrink)
        odds += leaf[node - inner]
        grown.append((feature, split, leaf))
    return Forest(base, *(np.array(part) for part in zip(*grown)))
