"""Gradient-boosted regression trees for several training sets at once.

Hundreds of small trees follow one another, so spreading one fit over tasks costs a job for every
level of every tree and gains nothing: monthly tables are small. Here one task makes one fit,
and fits of different training sets, such as the months of a backtest, run side by side as the
groups of one Spark job. A group holds about ``MOST_ROWS`` rows at most; a larger training set is
thinned to that by a hash of its rows.

Each round fits a tree to what the rounds before leave unexplained and adds ``rate`` times its
output; the first round starts from the mean. A tree splits every node where the squared error
falls most, between at most ``BINS`` ranges of each feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that a model is fitted on at most; a chain of 10,000 outlets has fewer in four years.
MOST_ROWS = 500_000
BINS = 64
MODEL_SCHEMA = "fit string, base double, tree int, feature array<int>, cut array<double>, value array<double>"


def _cuts(values: np.ndarray) -> np.ndarray:
    """Where a feature may be split: between its values, or between equal shares of its rows."""
    distinct = np.unique(values)
    if distinct.size > BINS:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, BINS), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def fit_tree(bins: np.ndarray, target: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bin and value of each node of one tree, and each row's leaf.

    ``bins`` holds the rows' bin numbers. The children of node k are 2k + 1 (bins up to the
    node's) and 2k + 2; a node that is not split has feature -1.
    """
    rows, features = bins.shape
    size = 2 ** (depth + 1) - 1
    feature, cut, value = np.full(size, -1), np.zeros(size, int), np.zeros(size)
    node, first = np.zeros(rows, int), 0
    value[0] = target.mean()
    for level in range(depth):
        count = 2**level
        open_ = np.flatnonzero(node >= first)
        slots = ((node[open_] - first)[:, None] * features + np.arange(features)) * BINS + bins[open_]
        shape = (count, features, BINS)
        number = np.bincount(slots.ravel(), minlength=count * features * BINS).reshape(shape).cumsum(axis=2)
        total = np.bincount(slots.ravel(), np.repeat(target[open_], features), count * features * BINS).reshape(shape).cumsum(axis=2)
        all_number, all_total = number[:, :, -1:], total[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = total**2 / number + (all_total - total) ** 2 / (all_number - number) - all_total**2 / all_number
        gain = np.where((number > 0) & (number < all_number), gain, 0.0).reshape(count, -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(count), best] > 1e-9 * max(1.0, float(np.abs(target).max())) ** 2)
        chosen, at = np.divmod(best[split], BINS)
        feature[first + split], cut[first + split] = chosen, at
        for side, (n, t) in enumerate([(number, total), (all_number - number, all_total - total)]):
            place = at if n.shape[2] > 1 else 0
            value[2 * (first + split) + 1 + side] = t[split, chosen, place] / n[split, chosen, place]
        moves = open_[feature[node[open_]] >= 0]
        here = node[moves]
        node[moves] = 2 * here + 1 + (bins[moves, feature[here]] > cut[here])
        first += count
    return feature, cut, value, node


def fit_rounds(x: np.ndarray, y: np.ndarray, rounds: int, depth: int, rate: float) -> tuple[float, list[tuple]]:
    """Mean of ``y`` and, for each round, the tree's features, cut values and scaled outputs."""
    order = np.lexsort([*x.T, y])  # sums do not depend on the order of arrival
    x, y = x[order], y[order]
    cuts = [_cuts(column) for column in x.T]
    bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    base, trees = float(y.mean()), []
    rest = y - base
    for _ in range(rounds):
        feature, at, value, leaf = fit_tree(bins, rest, depth)
        rest = rest - rate * value[leaf]
        limits = [cuts[f][k] if f >= 0 else 0.0 for f, k in zip(feature, at)]
        trees.append((feature.tolist(), limits, (rate * value).tolist()))
    return base, trees


@dataclass
class BoostedTrees:
    """A fitted model: the features in order, the base value and one row of arrays per tree."""

    features: list[str]
    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Prediction for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                right = x[rows, feature[node]] > cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return total

    def predict(self, features: Column) -> Column:
        """Prediction from an array of all features; null where one is missing."""

        @F.arrow_udf("double")
        def boosted(rows: pa.Array) -> pa.Array:
            x = np.asarray(rows.flatten(), float).reshape(len(rows), len(self.features))
            return pa.array(self.scores(x), mask=np.isnan(x).any(axis=1))

        return boosted(F.transform(features, lambda x: F.coalesce(x, F.lit(float("nan")))))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``."""
        return rows.withColumn("prediction", self.predict(F.array(*[F.col(f).cast("double") for f in self.features])))


def fit_boosting(
    rows: DataFrame, fit: str, features: Sequence[str], label: str, rounds: int = 300, depth: int = 5, rate: float = 0.05
) -> DataFrame:
    """One model for each value of the text column ``fit``, as a table that :func:`read_models` reads."""

    def trees(key: tuple, group: pa.Table) -> pa.Table:
        x = np.asarray(group["x"].combine_chunks().flatten()).reshape(group.num_rows, -1)
        base, found = fit_rounds(x, np.asarray(group["y"]), rounds, depth, rate)
        ints, doubles = pa.list_(pa.int32()), pa.list_(pa.float64())
        columns = [[key[0].as_py()] * rounds, [base] * rounds, [*range(rounds)], *zip(*found)]
        kinds = [pa.string(), pa.float64(), pa.int32(), ints, doubles, doubles]
        names = ["fit", "base", "tree", "feature", "cut", "value"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    values = F.array(*[F.col(f).cast("double") for f in features])
    wanted = rows.select(F.col(fit).alias("fit"), values.alias("x"), F.col(label).cast("double").alias("y"))
    shares = wanted.groupBy("fit").agg((F.lit(MOST_ROWS) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("x", "y"), F.lit(1_000_000)) / 1_000_000
    bounded = wanted.join(shares, "fit").where(drawn < F.col("share")).drop("share")
    return bounded.groupBy("fit").applyInArrow(trees, MODEL_SCHEMA)


def read_models(spark: SparkSession, path: str, features: Sequence[str]) -> dict[str, BoostedTrees]:
    """The models of a table written from :func:`fit_boosting`, by ``fit``."""
    found: dict[str, list] = {}
    for row in spark.read.schema(MODEL_SCHEMA).parquet(path).collect():
        found.setdefault(row["fit"], []).append(row)
    models = {}
    for name, trees in found.items():
        trees.sort(key=lambda row: row["tree"])
        arrays = [np.array([row[column] for row in trees]) for column in ("feature", "cut", "value")]
        models[name] = BoostedTrees(list(features), trees[0]["base"], *arrays)
    return models
