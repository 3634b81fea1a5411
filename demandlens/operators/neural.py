"""Data-parallel training of the lifetime-value network on Spark.

Network: dense 256, ReLU, batch norm, dense 256, ReLU, dropout 0.3, dense 64, ReLU,
dense 1; mean squared error; Adam (rate 0.001); batches of 64.

MLlib has no such regressor. Guests are dealt to batches of about 64 by a hash of their id, and the
batches of an epoch to updates. An update is one Spark job: tasks stream over their rows, one batch
at a time, and add up its gradients and batch-norm statistics; the sums of all tasks are reduced on
the cluster over fixed-size chunks, and one Adam step follows. There is one network, a task holds
one Arrow batch whatever the table's size, and the result does not depend on how rows lie in
partitions. An epoch of a table with at most ``UPDATES`` batches is plain mini-batch training. A
larger table first makes the updates larger; from ``FULL_UPDATE`` batches an update on it makes more
of them, up to ``MOST_UPDATES``. The network then learns more from each pass over the table, and
early stopping ends the training after fewer passes.

Evaluation streams in the same way in evaluation mode (stored batch-norm statistics, no dropout).
Tasks compute in single precision and add up in double precision; so does Adam.

The label is standardised internally (train mean and std) so that Adam's fixed step
size suits any currency scale; predictions and reported losses are in label units.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = (256, 256, 64)
DROPOUT = 0.3
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
ADAM = (0.9, 0.999, 1e-8)
CHUNK = 8192
#: Rows of a batch, and updates of an epoch.
BATCH, UPDATES = 64, 4
#: Batches that keep a cluster busy for longer than it takes to start an update, and most updates of
#: an epoch.
FULL_UPDATE, MOST_UPDATES = 2048, 32
#: Fewest and most batches of a partition: fewer would cost more than they save, and more would not
#: fit a task's share of the cache.
PARTITION_BATCHES = (32, 4096)

# Tasks receive this module's functions by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Layout:
    """Shapes of the flat state vector: trainable parameters, then batch-norm running
    statistics, then Adam's first and second moments of the trainable parameters."""

    n_in: int
    shapes: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)

    def __post_init__(self):
        h1, h2, h3 = HIDDEN
        self.shapes = [
            ("w1", (self.n_in, h1)), ("b1", (h1,)), ("gamma", (h1,)), ("beta", (h1,)),
            ("w2", (h1, h2)), ("b2", (h2,)), ("w3", (h2, h3)), ("b3", (h3,)),
            ("w4", (h3, 1)), ("b4", (1,)),
        ]
        self.n_params = sum(int(np.prod(s)) for _, s in self.shapes)
        self.n_bn = 2 * h1
        self.size = self.n_params * 3 + self.n_bn

    def unpack(self, vec: np.ndarray) -> tuple[dict, dict, np.ndarray, np.ndarray]:
        """(params, bn_stats, adam_m, adam_v) views of a flat state vector."""
        params, off = {}, 0
        for name, shape in self.shapes:
            n = int(np.prod(shape))
            params[name] = vec[off:off + n].reshape(shape)
            off += n
        h1 = HIDDEN[0]
        bn = {"mean": vec[off:off + h1], "var": vec[off + h1:off + 2 * h1]}
        off += self.n_bn
        m = vec[off:off + self.n_params]
        v = vec[off + self.n_params:off + 2 * self.n_params]
        return params, bn, m, v

    def init(self, seed: int = 42) -> np.ndarray:
        """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, gamma 1, beta 0,
        running mean 0 and variance 1, zero Adam moments."""
        rng = np.random.default_rng(seed)
        vec = np.zeros(self.size)
        params, bn, _, _ = self.unpack(vec)
        fan = {"w1": self.n_in, "b1": self.n_in, "w2": HIDDEN[0], "b2": HIDDEN[0],
               "w3": HIDDEN[1], "b3": HIDDEN[1], "w4": HIDDEN[2], "b4": HIDDEN[2]}
        for name, arr in params.items():
            if name in fan:
                bound = 1.0 / math.sqrt(fan[name])
                arr[...] = rng.uniform(-bound, bound, arr.shape)
        params["gamma"][...] = 1.0
        bn["var"][...] = 1.0
        return vec


def forward(p: dict, bn: dict, x: np.ndarray) -> np.ndarray:
    """Evaluation-mode output (stored batch-norm statistics, no dropout)."""
    a1 = np.maximum(x @ p["w1"] + p["b1"], 0.0)
    h = p["gamma"] * (a1 - bn["mean"]) / np.sqrt(bn["var"] + BN_EPS) + p["beta"]
    a2 = np.maximum(h @ p["w2"] + p["b2"], 0.0)
    a3 = np.maximum(a2 @ p["w3"] + p["b3"], 0.0)
    return (a3 @ p["w4"] + p["b4"])[:, 0]


def train_step(p: dict, bn: dict, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple[float, dict]:
    """One training-mode forward and backward pass in the precision of its inputs; returns
    (batch MSE, gradients) and updates the running batch-norm statistics in place."""
    m = x.shape[0]
    a1 = np.maximum(x @ p["w1"] + p["b1"], 0.0)
    mu = a1.mean(0)
    xhat = a1 - mu
    var = (xhat * xhat).mean(0)
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat *= inv
    h = p["gamma"] * xhat + p["beta"]
    a2 = np.maximum(h @ p["w2"] + p["b2"], 0.0)
    mask = (rng.random(a2.shape) >= DROPOUT) * a2.dtype.type(1.0 / (1.0 - DROPOUT))
    d2 = a2 * mask
    a3 = np.maximum(d2 @ p["w3"] + p["b3"], 0.0)
    out = (a3 @ p["w4"] + p["b4"])[:, 0]
    err = out - y
    loss = float(np.mean(err * err))

    g = {}
    dout = (2.0 / m) * err[:, None]
    g["w4"] = a3.T @ dout
    g["b4"] = dout.sum(0)
    dz3 = (dout @ p["w4"].T) * (a3 > 0)
    g["w3"] = d2.T @ dz3
    g["b3"] = dz3.sum(0)
    dz2 = (dz3 @ p["w3"].T) * mask * (a2 > 0)
    g["w2"] = h.T @ dz2
    g["b2"] = dz2.sum(0)
    dh = dz2 @ p["w2"].T
    g["gamma"] = (dh * xhat).sum(0)
    g["beta"] = dh.sum(0)
    dxhat = dh * p["gamma"]
    da1 = inv / m * (m * dxhat - dxhat.sum(0) - xhat * (dxhat * xhat).sum(0))
    dz1 = da1 * (a1 > 0)
    g["w1"] = x.T @ dz1
    g["b1"] = dz1.sum(0)

    unbiased = var * m / max(m - 1, 1)
    bn["mean"][...] = (1 - BN_MOMENTUM) * bn["mean"] + BN_MOMENTUM * mu
    bn["var"][...] = (1 - BN_MOMENTUM) * bn["var"] + BN_MOMENTUM * unbiased
    return loss, g


def adam_step(layout: Layout, state: np.ndarray, sums: np.ndarray, step: int, rate: float = 1e-3) -> np.ndarray:
    """``state`` after one update with a mean gradient, followed in ``sums`` by the new
    batch-norm statistics. ``step`` counts updates from 1."""
    vec, n = state.copy(), layout.n_params
    _, _, m, v = layout.unpack(vec)
    b1, b2, eps = ADAM
    m[...] = b1 * m + (1 - b1) * sums[:n]
    v[...] = b2 * v + (1 - b2) * sums[:n] ** 2
    vec[:n] -= rate * (m / (1 - b1 ** step)) / (np.sqrt(v / (1 - b2 ** step)) + eps)
    vec[n:n + layout.n_bn] = sums[n:]
    return vec


# --------------------------------------------------------------------------- Spark jobs


@dataclass
class Model:
    """A trained network: feature order, label scaling and the flat state vector."""

    features: list[str]
    label_mean: float
    label_std: float
    state: np.ndarray

    @property
    def layout(self) -> Layout:
        return Layout(len(self.features))

    @property
    def weights(self) -> np.ndarray:
        """What training tasks need of the state: parameters and batch-norm statistics."""
        return self.state[:self.layout.n_params + self.layout.n_bn].astype(np.float32)


def updates_of(batches: int) -> int:
    """Updates of an epoch over so many batches."""
    return min(batches, max(UPDATES, min(batches // FULL_UPDATE, MOST_UPDATES)))


def dealt_rows(rows: DataFrame, features: Sequence[str], key: str = "guest_id", label: str = "label") -> tuple[DataFrame, int]:
    """Rows in batches and turns, cached, with the number of turns (updates of an epoch).

    Columns: ``turn``, ``batch``, ``y`` and ``x`` (the features).
    """
    batches = max(1, round(rows.count() / BATCH))
    turns = updates_of(batches)
    batch = F.pmod(F.xxhash64(key, F.lit("batch")), F.lit(batches))
    dealt = rows.select(
        (batch % turns).cast("int").alias("turn"), batch.alias("batch"), F.col(key).alias("key"),
        F.col(label).cast("double").alias("y"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
    )
    fewest, most = PARTITION_BATCHES
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    partitions = min(-(-batches // fewest), tasks * -(-batches // (tasks * most)))
    laid = dealt.repartition(partitions, "batch").sortWithinPartitions("turn", "batch", "key").drop("key")
    return laid.persist(StorageLevel.MEMORY_AND_DISK), turns


def _by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, features and labels of each batch of a sorted stream of rows."""
    rest = None
    for part in batches:
        if not part.num_rows:
            continue
        x = np.asarray(part["x"].flatten()).reshape(part.num_rows, -1)
        met = [np.asarray(part["batch"]), x.astype(np.float32), np.asarray(part["y"])]
        if rest:
            met = [np.concatenate(pair) for pair in zip(rest, met)]
        cuts = [0, *(np.flatnonzero(np.diff(met[0])) + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield int(met[0][start]), met[1][start:end], met[2][start:end]
        rest = [values[cuts[-1]:] for values in met]
    if rest:
        yield int(rest[0][0]), rest[1], rest[2]


def update_job(rows: DataFrame, model: Model, step: int, epoch: int, seed: int = 42) -> tuple[np.ndarray, float, int]:
    """One update from all ``rows``; returns the new state, the sum of the batches' mean squared
    errors in label units, and the number of batches."""
    layout, mu, sd = model.layout, model.label_mean, model.label_std
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)

    def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, stored, _, _ = layout.unpack(shared.value)
        total, count, errors, met = np.zeros(layout.n_params + layout.n_bn), 0, 0.0, 0
        for number, x, y in _by_batch(batches):
            bn = {name: values.copy() for name, values in stored.items()}
            loss, g = train_step(p, bn, x, ((y - mu) / sd).astype(np.float32), np.random.default_rng([seed, epoch, number]))
            parts = [*(g[name].ravel() for name, _ in layout.shapes), bn["mean"], bn["var"]]
            total += len(y) * np.concatenate(parts)
            count, errors, met = count + len(y), errors + loss * sd * sd, met + 1
        if met:
            chunks = [total[i:i + CHUNK] for i in range(0, total.size, CHUNK)]
            columns = [[*range(len(chunks))], chunks, *([value] * len(chunks) for value in (count, errors, met))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["chunk", "sums", "n", "errors", "batches"])

    out = rows.mapInArrow(gradients, "chunk long, sums array<double>, n long, errors double, batches long")
    # One task per chunk: the session's number of shuffle partitions suits tables, not a few rows.
    summed = out.repartition(-(-(layout.n_params + layout.n_bn) // CHUNK), "chunk").groupBy("chunk").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"),
        *[F.sum(c).alias(c) for c in ("n", "errors", "batches")],
    )
    found = sorted(summed.collect(), key=lambda r: r["chunk"])
    shared.unpersist()
    if not found:
        return model.state, 0.0, 0
    mean = np.concatenate([r["sums"] for r in found]) / found[0]["n"]
    return adam_step(layout, model.state, mean, step), found[0]["errors"], found[0]["batches"]


def train_epoch(rows: DataFrame, turns: int, model: Model, epoch: int, seed: int = 42) -> tuple[Model, float | None]:
    """The model after one more epoch (counted from 1) over ``rows`` of :func:`dealt_rows`, and the
    mean of its batches' squared errors in label units."""
    errors, batches = 0.0, 0
    for turn in range(turns):
        state, more, met = update_job(rows.where(F.col("turn") == turn), model, (epoch - 1) * turns + turn + 1, epoch, seed)
        model = Model(model.features, model.label_mean, model.label_std, state)
        errors, batches = errors + more, batches + met
    return model, errors / batches if batches else None


def evaluate_job(rows: DataFrame, model: Model) -> dict:
    """Evaluation-mode loss (unweighted mean of per-batch MSEs, in label units), MAE,
    RMSE and R-squared over ``rows`` of :func:`dealt_rows`."""
    layout, mu, sd = model.layout, model.label_mean, model.label_std
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, bn, _, _ = layout.unpack(shared.value)
        total = np.zeros(7)
        for _, x, y in _by_batch(batches):
            y = (y - mu) / sd
            e = forward(p, bn, x) - y
            total += [len(y), 1, np.mean(e * e), np.abs(e).sum(), (e * e).sum(), y.sum(), (y * y).sum()]
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in total], names)

    names = ["n", "batches", "batch_mse", "abs_err", "sq_err", "sum_y", "sum_y2"]
    found = rows.mapInArrow(errors, ", ".join(f"{name} double" for name in names)).agg(*[F.sum(c).alias(c) for c in names])
    r = found.first()
    shared.unpersist()
    n = r["n"] or 0
    if n == 0:
        return {"loss": None, "mae": None, "rmse": None, "r2": None}
    sst = r["sum_y2"] - r["sum_y"] ** 2 / n
    r2 = (1.0 if r["sq_err"] == 0 else 0.0) if sst <= 0 else 1.0 - r["sq_err"] / sst
    return {
        "loss": r["batch_mse"] / r["batches"] * sd * sd,
        "mae": r["abs_err"] / n * sd,
        "rmse": math.sqrt(r["sq_err"] / n) * sd,
        "r2": r2,
    }


def predict(data: DataFrame, model: Model, keep: Sequence[str], name: str = "prediction") -> DataFrame:
    """Score rows in evaluation mode; a missing feature counts as the
    training mean, which is 0 on standardised features."""
    layout = model.layout
    shared = data.sparkSession.sparkContext.broadcast(model.state)
    features, mu, sd = list(model.features), model.label_mean, model.label_std
    keep = list(keep)

    def part(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p, bn, _, _ = layout.unpack(shared.value)
        for pdf in it:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            out = pdf[keep].copy()
            out[name] = forward(p, bn, np.nan_to_num(x)) * sd + mu if len(pdf) else []
            yield out

    fields = [f for f in data.schema.fields if f.name in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{name}` double"
    scored = data.select(*keep, *[F.col(c).cast("double").alias(c) for c in features if c not in keep]).mapInPandas(part, schema)
    return scored.withColumn(name, F.when(F.isnan(name), None).otherwise(F.col(name)))


def early_stop(losses: Sequence[float], patience: int = 10) -> tuple[int | None, int | None]:
    """(stop_epoch, best_epoch), epochs counted from 1: an epoch improves only with a loss
    strictly below all earlier ones; training stops at the first epoch ``patience``
    epochs after the last improvement (``None`` if it never does)."""
    best, best_epoch = math.inf, None
    for i, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_epoch = loss, i
        elif best_epoch is not None and i - best_epoch >= patience:
            return i, best_epoch
    return None, best_epoch
