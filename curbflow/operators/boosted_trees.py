"""Boosted trees on binned features, with Poisson or logistic loss.

A fit is small enough for one task (the caller bounds its rows), so Spark runs many fits side by
side. Each tree splits the leaf that gains most until it has ``num_leaves`` leaves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.session import ship_package

BINS = 64
POISSON_DAMPING = math.exp(0.7)  # overstates the curvature, which keeps early steps small


@dataclass
class Tree:
    """Nodes as parallel lists; a row goes left if its bin is at most ``cut``. Leaves have feature -1."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        for column, entry in ((self.feature, -1), (self.cut, 0), (self.left, 0), (self.right, 0), (self.value, value), (self.gain, 0.0)):
            column.append(entry)
        return len(self.value) - 1

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Value of each row's leaf; ``bins`` has a row for each feature.

        Leaves are numbered from left to right, one bit each. A row that goes right at a node rules out the leaves to
        the left of it; the first leaf left over is the row's own. What each bin of a feature rules out is looked up.
        """
        leaves, masks = [], {}

        def visit(node: int) -> int:
            if self.feature[node] < 0:
                leaves.append(self.value[node])
                return 1 << (len(leaves) - 1)
            left = visit(self.left[node])
            masks.setdefault(self.feature[node], []).append((self.cut[node], left))
            return left | visit(self.right[node])

        visit(0)
        values, out = np.array(leaves), np.zeros(bins.shape[1])
        found = np.zeros(bins.shape[1], bool)
        for word in range(0, len(leaves), 64):
            open_leaves = np.full(bins.shape[1], (1 << min(64, len(leaves) - word)) - 1, np.uint64)
            for feature, cuts in masks.items():
                kept = np.full(BINS, 2 ** 64 - 1, np.uint64)
                for cut, left in cuts:
                    kept[cut + 1:] &= np.uint64(~(left >> word) & (2 ** 64 - 1))
                open_leaves &= kept.take(bins[feature], mode="clip")
            first = open_leaves & (~open_leaves + np.uint64(1))
            here = (first > 0) & ~found
            place = np.frexp(first.astype(float))[1] - 1 + word
            out = np.where(here, values.take(place, mode="clip"), out)
            found |= here
        return out


@dataclass
class BoostedTrees:
    """Start margin, bin edges per feature and trees whose values already hold the learning rate."""

    loss: str
    start: float
    edges: list[np.ndarray]
    trees: list[Tree] = field(default_factory=list)

    def respond(self, values: np.ndarray) -> np.ndarray:
        """Expected count, or probability of the positive class."""
        bins = binned(values, self.edges) if self.trees else values
        return _response(self.loss, sum((t.predict(bins) for t in self.trees), np.full(len(values), self.start)))

    def predict(self, df: DataFrame, out: str = "prediction", vector: str = "features") -> DataFrame:
        ship_package(df.sparkSession)

        @F.pandas_udf("double")
        def respond(rows: pd.Series) -> pd.Series:
            return pd.Series(self.respond(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

        return df.withColumn(out, respond(vector_to_array(F.col(vector))))

    def importances(self) -> np.ndarray:
        """Each feature's share of the gain of all splits."""
        total = np.zeros(len(self.edges))
        for tree in self.trees:
            split = np.array(tree.feature) >= 0
            np.add.at(total, np.array(tree.feature)[split], np.array(tree.gain)[split])
        return total / (total.sum() or 1.0)


def bin_edges(values: np.ndarray) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower")) for column in np.nan_to_num(values).T]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value as one byte, with a row for each feature; trees read bins in no order, so they should fit the cache."""
    values = np.nan_to_num(values)
    return np.stack([np.searchsorted(e, values[:, i]).astype(np.uint8) for i, e in enumerate(edges)])


def _response(loss: str, margin: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(margin, 30.0)) if loss == "poisson" else 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _mean_loss(loss: str, y: np.ndarray, weight: np.ndarray, margin: np.ndarray) -> float:
    each = _response(loss, margin) - y * margin if loss == "poisson" else np.logaddexp(0, margin) - y * margin
    return float((weight * each).sum() / weight.sum())


def _grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, settings: dict, rng: np.random.Generator) -> Tree:
    width = len(bins)
    l1, l2, least = settings["l1"], settings["l2"], settings["min_rows"]
    usable = rng.permutation(width) < max(1, round(settings["feature_fraction"] * width))

    def shrunk(g):
        return np.sign(g) * np.maximum(np.abs(g) - l1, 0)

    def worth(g, h):
        return shrunk(g) ** 2 / (h + l2 + 1e-9)

    counted_features = np.flatnonzero(usable | (np.arange(width) == 0))  # the first also gives a node's own sums

    def totals(rows: np.ndarray) -> np.ndarray:
        sums, slopes, curves = np.zeros((3, width, BINS)), slope[rows], curve[rows]
        for feature in counted_features:
            cells = bins[feature].take(rows, mode="clip")
            sums[0, feature] = np.bincount(cells, slopes, BINS)
            sums[1, feature] = np.bincount(cells, curves, BINS)
            sums[2, feature] = np.bincount(cells, minlength=BINS)
        return sums

    tree, leaves = Tree(), {}

    def add(rows: np.ndarray, sums: np.ndarray, depth: int) -> int:
        whole = sums[:, 0].sum(axis=1)
        node = tree.add_leaf(float(-settings["learning_rate"] * shrunk(whole[0]) / (whole[1] + l2 + 1e-9)))
        if depth < settings["max_depth"] and whole[2] >= 2 * least:
            left = sums.cumsum(axis=2)[:, :, :-1]
            right = whole[:, None, None] - left
            gain = worth(left[0], left[1]) + worth(right[0], right[1]) - worth(whole[0], whole[1])
            gain[(left[2] < least) | (right[2] < least) | ~usable[:, None]] = 0
            best = int(gain.argmax())
            if gain.flat[best] > 1e-9:
                leaves[node] = (float(gain.flat[best]), *divmod(best, BINS - 1), rows, sums, depth)
        return node

    everything = np.flatnonzero(rng.random(len(slope)) < settings["row_fraction"])
    add(everything, totals(everything), 0)
    for _ in range(int(settings["num_leaves"]) - 1):
        if not leaves:
            break
        node = max(leaves, key=lambda n: leaves[n][0])
        gain, feature, cut, rows, sums, depth = leaves.pop(node)
        goes_left = bins[feature].take(rows, mode="clip") <= cut
        parts = rows[goes_left], rows[~goes_left]
        small = int(len(parts[1]) < len(parts[0]))
        counted = totals(parts[small])
        both = (counted, sums - counted) if small == 0 else (sums - counted, counted)
        tree.feature[node], tree.cut[node], tree.gain[node] = feature, cut, gain
        tree.left[node], tree.right[node] = (add(part, part_sums, depth + 1) for part, part_sums in zip(parts, both, strict=True))
    return tree


def fit(values: np.ndarray, y: np.ndarray, weight: np.ndarray, valid: np.ndarray, loss: str, settings: dict,
        rounds: int, patience: int, seed: int = 42) -> BoostedTrees:
    """Add trees until the loss on the ``valid`` rows has not improved for ``patience`` rounds; keep the best count.

    Without valid rows, exactly ``rounds`` trees are fitted.
    """
    rng = np.random.default_rng(seed)
    learn = ~valid
    edges = bin_edges(values[learn])
    bins = binned(values, edges)
    learned_bins = np.ascontiguousarray(bins[:, learn])
    mean = float(np.average(y[learn], weights=weight[learn]))
    start = math.log(max(mean, 1e-6)) if loss == "poisson" else math.log(max(mean, 1e-6) / max(1 - mean, 1e-6))
    model = BoostedTrees(loss, start, edges)
    margin = np.full(len(y), start)
    best, best_rounds = math.inf, 0
    for done in range(1, rounds + 1):
        response = _response(loss, margin[learn])
        curve = response * POISSON_DAMPING if loss == "poisson" else response * (1 - response)
        tree = _grow(learned_bins, weight[learn] * (response - y[learn]), weight[learn] * curve, settings, rng)
        model.trees.append(tree)
        margin += tree.predict(bins)
        if valid.any():
            error = _mean_loss(loss, y[valid], weight[valid], margin[valid])
            if error < best:
                best, best_rounds = error, done
            elif done - best_rounds >= patience:
                break
    if valid.any():
        model.trees = model.trees[:best_rounds]
    return model
