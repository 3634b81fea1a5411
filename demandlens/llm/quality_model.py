"""Learned quality score from random-indexing word vectors and a small network.

Random indexing (Kanerva et al., 2000) gives every word a sparse random index vector and
adds up the index vectors of its neighbours over the whole corpus; words used alike end up
with like vectors. Words share ``BUCKETS`` hashed rows, so the vectors have one size however
large the vocabulary grows. A document is the mean and spread of its words' vectors, scored
by a two-layer network in numpy whose probabilities are calibrated with a temperature.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
DIMENSIONS = 32
#: Non-zero entries of an index vector.
NONZERO = 4
#: Neighbours on each side that make up a word's context.
REACH = 2
#: Words whose contexts are added up at once.
CHUNK = 1 << 18
_TOKENS = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\x00-\x20]+")


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's index vector."""
    draw = np.random.default_rng(20)
    places = draw.random((BUCKETS, DIMENSIONS)).argsort(axis=1)[:, :NONZERO]
    return places, draw.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def word_buckets(text: str | None) -> np.ndarray:
    """Hashed words and punctuation runs of a whole text, in order."""
    tokens = _TOKENS.findall((text or "").encode())
    return np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens)) % BUCKETS


class ContextSums:
    """Sums of neighbours' index vectors and word counts, per bucket."""

    def __init__(self):
        self.places, self.signs = _index_vectors()
        self.sums, self.counts = np.zeros(BUCKETS * DIMENSIONS), np.zeros(BUCKETS, np.int64)

    def add(self, texts: list[np.ndarray]) -> None:
        words = np.concatenate(texts).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), [t.size for t in texts])
        self.counts += np.bincount(words, minlength=BUCKETS)
        for away in range(1, REACH + 1):
            near = owner[away:] == owner[:-away]
            left, right = words[:-away][near], words[away:][near]
            for word, context in ((left, right), (right, left)):
                for k in range(NONZERO):
                    cell = word * DIMENSIONS + self.places[context, k]
                    self.sums += np.bincount(cell, self.signs[context, k], self.sums.size)


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors (buckets, dimensions) from the contexts of every word of every text.

    Tasks send one row per bucket they saw; the driver gets the finished table, whose size
    is fixed.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = ContextSums(), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(word_buckets(text.as_py()))
                size += waiting[-1].size
                if size >= CHUNK:
                    total.add(waiting)
                    waiting, size = [], 0
        if waiting:
            total.add(waiting)
        seen = np.flatnonzero(total.counts)
        sums = total.sums.reshape(BUCKETS, DIMENSIONS)[seen].astype(np.int64)
        columns = [pa.array(seen), pa.array(total.counts[seen]), *map(pa.array, sums.T)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "uses", *sides])

    sides = [f"d{k}" for k in range(DIMENSIONS)]
    partial = documents.select("text").mapInArrow(contexts, ", ".join(f"{c} long" for c in ["bucket", "uses", *sides]))
    rows = partial.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ["uses", *sides]]).collect()
    vectors, uses = np.zeros((BUCKETS, DIMENSIONS)), np.zeros(BUCKETS)
    for row in rows:
        uses[row["bucket"]], vectors[row["bucket"]] = row["uses"], row[2:]
    vectors /= np.maximum(uses, 1)[:, None]
    vectors -= uses @ vectors / max(1.0, uses.sum())  # what every word shares tells nothing
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors; zeros for a text without words."""
    own = vectors[word_buckets(text)]
    if not len(own):
        return np.zeros(2 * vectors.shape[1], np.float32)
    return np.concatenate([own.mean(axis=0), own.std(axis=0)])


@dataclass
class QualityNetwork:
    """Two-layer network with standardised inputs and a calibration temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        layer = np.maximum(_with_bias((rows - self.centre) / self.scale) @ self.hidden, 0)
        return (_with_bias(layer) @ self.out)[:, 0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(rows) / self.temperature)


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_network(rows: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 60) -> QualityNetwork:
    """Train with Adam on four fifths of the rows and set the temperature on the rest.

    Without rows of both labels the score is the share of label 1 (one half without rows).
    """
    draw = np.random.default_rng(7)
    width = rows.shape[1]
    if len(np.unique(labels)) < 2:
        constant = np.full((units + 1, 1), 0.0)
        constant[-1] = 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)
        return QualityNetwork(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), constant)
    order = draw.permutation(len(rows))
    rows, labels = rows[order].astype(np.float64), labels[order].astype(np.float64)
    tuned = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    own, wanted = rows[~tuned], labels[~tuned]
    model = QualityNetwork(
        own.mean(axis=0), own.std(axis=0) + 1e-6,
        draw.normal(0, np.sqrt(2 / width), (width + 1, units)), draw.normal(0, np.sqrt(1 / units), (units + 1, 1)),
    )
    inputs = _with_bias((own - model.centre) / model.scale)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.hidden, model.out)]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(own)), max(1, len(own) // 128)):
            step += 1
            layer = np.maximum(inputs[batch] @ model.hidden, 0)
            error = (_sigmoid((_with_bias(layer) @ model.out)[:, 0]) - wanted[batch])[:, None] / len(batch)
            back = (error @ model.out[:-1].T) * (layer > 0)
            for weights, gradient, (mean, square) in zip(
                (model.hidden, model.out), (inputs[batch].T @ back, _with_bias(layer).T @ error), moments
            ):
                gradient += 1e-4 * weights
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weights -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if tuned.any():
        logits, signs = model.logits(rows[tuned]), 2 * labels[tuned] - 1
        loss = lambda t: np.logaddexp(0, -signs * logits / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 16, 61), key=loss))
    return model


def pooled_vectors(text: Column, vectors: np.ndarray) -> Column:
    """Pooled word vectors of a text column as an array of floats."""

    @F.arrow_udf("array<float>")
    def pool(texts: pa.Array) -> pa.Array:
        return pa.array([pooled(t.as_py(), vectors) for t in texts], pa.list_(pa.float32()))

    return pool(text)


def score_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are left out). The network
    is fitted on at most ``max_labelled`` of its rows, those with the smallest hashed ids;
    the word vectors come from all documents. Null and empty texts get a score as well,
    and repeated rows get equal ones.
    """
    vectors = fit_word_vectors(documents)
    drawn = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by max_labelled
    known = sample.select("doc_id", "quality", pooled_vectors(F.col("text"), vectors).alias("pooled")).collect()
    known.sort(key=lambda r: (r["doc_id"], r["quality"]))
    model = fit_network(
        np.array([r["pooled"] for r in known], np.float32).reshape(-1, 2 * DIMENSIONS),
        np.array([r["quality"] for r in known], np.int64),
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([pooled(t.as_py(), vectors) for t in texts], np.float32).reshape(-1, 2 * DIMENSIONS)
        return pa.array(model.score(rows))

    return documents.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
