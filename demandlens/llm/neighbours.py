"""Nearest neighbours by inner product over balanced posting lists.

In the manner of SPANN (Chen et al., 2021): k-means centroids name posting lists, a vector
near the border of two lists stands in both, and a query reads only the lists whose
centroids are within a ratio of the nearest one's distance, and where these hold too few
vectors the next nearest lists as well. Centroids are searched over a
neighbour graph held in memory. Lists are packed into bins of at most ``BIN_ROWS`` vectors;
a list with more, such as one of many copies, is spread over several bins. A task holds one
bin and lets its queries stream past, so neither side has to fit in memory.

Largest inner product becomes nearest point by one added coordinate that gives every vector
the length of the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.sources.storage import ensure_checkpoint_dir

BIN_ROWS = 20_000
#: Links of each centroid in the search graph.
DEGREE = 16
QUERY_BATCH = 512


@dataclass(frozen=True)
class ListLimits:
    """How the index is built and read."""

    #: Vectors that the centroids are fitted on, those with the smallest hashed ids.
    sample_rows: int = 10_000
    #: Most posting lists; below it there are as many as the square root of the rows.
    max_lists: int = 2_048
    #: Lists that a vector may stand in, and how much farther the later ones may be.
    replicas: int = 2
    replica_ratio: float = 1.15
    #: How much farther than the nearest centroid a list may be and still be read.
    search_ratio: float = 1.18
    #: How many times the wanted neighbours the lists that a query reads hold at least.
    least_choice: int = 4


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from a few entries."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 8):
        draw = np.random.default_rng(3)
        sample = np.unique(sample, axis=0)
        self.centres = sample[draw.permutation(len(sample))[:lists]].copy()
        for _ in range(rounds):
            nearest = _distances(sample, self.centres).argmin(axis=1)
            for k in np.unique(nearest):
                self.centres[k] = sample[nearest == k].mean(axis=0)
        #: Usual distance to the nearest centroid; a point that is one itself would see no other.
        self.spread = _distances(sample, self.centres).min(axis=1).mean()
        count = len(self.centres)
        nearest = np.argsort(_distances(self.centres, self.centres), axis=1)[:, 1 : DEGREE + 1]
        ring = (np.arange(count)[:, None] + 1) % count
        self.links = np.hstack([nearest, ring])
        self.entries = np.unique(np.linspace(0, count - 1, 8).astype(int))

    def within(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances (points, lists) of the lists found within ``ratio`` of the nearest.

        Others are infinite, and a nearest one closer than usual counts as usual. Each round opens every found centroid that is near enough and
        measures the ones linked to it.
        """
        rows, count = len(points), len(self.centres)
        found, opened = np.full((rows, count), np.inf), np.zeros((rows, count), bool)
        found[:, self.entries] = _distances(points, self.centres[self.entries])
        opening = np.arange(rows), self.entries[found[:, self.entries].argmin(axis=1)]
        limit = lambda: ratio * np.maximum(self.spread, found.min(axis=1, keepdims=True))
        while opening[0].size:
            opened[opening] = True
            seen = np.zeros((rows, count), bool)
            seen[opening[0][:, None], self.links[opening[1]]] = True
            row, centre = np.nonzero(seen & np.isinf(found))
            found[row, centre] = np.linalg.norm(points[row] - self.centres[centre], axis=1)
            opening = np.nonzero((found <= limit()) & ~opened)
        return np.where(found <= limit(), found, np.inf)

    def holding(self, points: np.ndarray, ratio: float, sizes: np.ndarray, least: int) -> np.ndarray:
        """Whether each point reads each list: those ``within`` the ratio, and the next nearest
        until they hold ``least`` vectors or no list is left."""
        read = np.isfinite(self.within(points, ratio))
        short = np.flatnonzero(read @ sizes < least)
        if short.size:
            order = np.argsort(_distances(points[short], self.centres), axis=1)
            held = np.cumsum(sizes[order], axis=1) - sizes[order]  # by the nearer lists alone
            row, place = np.nonzero(held < least)
            read[short[row], order[row, place]] = True
        return read


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that gives them all the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))[:, None]])


def _pack(sizes: dict[int, int]) -> dict[int, list[int]]:
    """Bins of each list: whole lists share bins, larger ones are spread over several."""
    bins, filled, current = {}, BIN_ROWS, -1
    for name, size in sorted(sizes.items()):
        pieces = -(-size // BIN_ROWS)
        if pieces > 1 or filled + size > BIN_ROWS:
            current, filled = current + 1, 0
        bins[name] = list(range(current, current + pieces))
        current += pieces - 1
        filled += size if pieces == 1 else BIN_ROWS
    return bins


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest of each row; of equal ones the first.

    No score is above 1, so the rounding suits vectors of any length.
    """
    scores = np.round(scores, 12)  # copies of a vector may differ in the last bit
    if scores.shape[1] <= count:
        return np.nonzero(np.isfinite(scores))
    border = np.partition(scores, -count, axis=1)[:, -count][:, None]
    above, equal = scores > border, scores == border
    return np.nonzero((above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True))) & np.isfinite(scores))


def _search_bin(held: dict, queries: list[dict], count: int, longest: float) -> pa.RecordBatch:
    """The nearest vectors of one bin for each query, from the lists that it reads."""
    own, matrix = np.array([q["vec_id"] for q in queries]), np.array([q["vector"] for q in queries], np.float64)
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    wanted: dict[int, list[int]] = {}
    for k, query in enumerate(queries):
        for name in query["lists"]:
            wanted.setdefault(name, []).append(k)
    pairs = [np.empty((2, 0), np.int64)]
    for name, rows in wanted.items():
        at = held["lists"].get(name)
        if at is not None:
            scores = matrix[rows] @ held["matrix"][at].T / lengths[rows] / longest
            scores[own[rows][:, None] == held["ids"][at]] = -np.inf
            row, column = _best(scores, count)
            pairs.append(np.stack([np.array(rows)[row], at[column]]))
    row, column = np.unique(np.concatenate(pairs, axis=1), axis=1)  # a vector may stand in two lists
    scores = (matrix[row] * held["matrix"][column]).sum(axis=1)
    order = np.lexsort([held["ids"][column], -scores, row])
    row, column, scores = row[order], column[order], scores[order]
    kept = np.arange(row.size) - np.searchsorted(row, row) < count
    return pa.RecordBatch.from_arrays(
        [pa.array(own[row[kept]]), pa.array(held["ids"][column[kept]]), pa.array(scores[kept])], ["query_id", "vec_id", "score"]
    )


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, count: int = 20, limits: ListLimits = ListLimits()
) -> DataFrame:
    """The ``count`` nearest other vectors of each query row, by inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` marks the query rows.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the double-precision
    inner product. Ties go to the smaller id. Rows without id and vectors that are null,
    zero or not finite take no part. Rows that repeat an id count once; vectors must have
    one length. No usable rows give no results.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    results = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], results)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limits.sample_rows).select("vector").collect()
    sample = _levelled(np.array([r["vector"] for r in drawn], np.float64), longest)
    graph = CentroidGraph(sample, min(limits.max_lists, max(1, math.isqrt(total))))

    @F.arrow_udf("array<int>")
    def lists_of(vectors: pa.Array) -> pa.Array:
        matrix, home = _matrix(vectors), []
        for start in range(0, len(matrix), QUERY_BATCH):
            near = graph.within(_levelled(matrix[start : start + QUERY_BATCH], longest), limits.replica_ratio)
            closest = np.argsort(near, axis=1)[:, : limits.replicas]
            home += [c[np.isfinite(n[c])].astype(np.int32) for c, n in zip(closest, near)]
        return pa.array(home, pa.list_(pa.int32()))

    listed = rows.withColumn("home", lists_of("vector")).checkpoint()
    in_list = listed.select("vec_id", F.explode("home").alias("list")).groupBy("list")
    counted = in_list.agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")).collect()
    bins, sizes = _pack({r["list"]: r["rows"] for r in counted}), np.zeros(len(graph.centres), np.int64)
    sizes[[r["list"] for r in counted]] = [r["ids"] for r in counted]
    # The query itself is no neighbour, and a vector may be counted in each of its lists.
    least = limits.replicas * (limits.least_choice * count + 1)

    placement = "array<struct<bin: int, asks: boolean, lists: array<int>>>"

    @F.arrow_udf(placement)
    def place(ids: pa.Array, homes: pa.Array, queries: pa.Array) -> pa.Array:
        """Bins of each vector, and those that it reads where it is a query."""
        reads, asked = [None] * len(ids), np.flatnonzero(queries.is_valid().to_numpy(zero_copy_only=False))
        for start in range(0, len(asked), QUERY_BATCH):
            at = asked[start : start + QUERY_BATCH]
            own = _matrix(queries.take(pa.array(at)))
            level = np.hstack([own * (longest / np.linalg.norm(own, axis=1, keepdims=True)), np.zeros((len(own), 1))])
            for k, read in zip(at, graph.holding(level, limits.search_ratio, sizes, least)):
                reads[k] = np.flatnonzero(read).tolist()
        placed = []
        for vec_id, home, read in zip(ids.to_pylist(), homes.to_pylist(), reads):
            found: dict[tuple[int, bool], list[int]] = {}
            for name in home:
                found.setdefault((bins[name][vec_id % len(bins[name])], False), []).append(name)
            for name in read or []:
                for where in bins.get(name, []):
                    found.setdefault((where, True), []).append(name)
            placed.append([{"bin": b, "asks": q, "lists": names} for (b, q), names in found.items()])
        kind = pa.struct([("bin", pa.int32()), ("asks", pa.bool_()), ("lists", pa.list_(pa.int32()))])
        return pa.array(placed, pa.list_(kind))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by bin, the vectors of a bin before its queries."""
        stream = (row for batch in batches for row in batch.to_pylist())
        for _, of_bin in groupby(stream, key=lambda r: r["bin"]):
            held, waiting = {"rows": []}, []
            for row in of_bin:
                if not row["asks"]:
                    held["rows"].append(row)
                    continue
                if "matrix" not in held:
                    _settle(held)
                waiting.append(row)
                if len(waiting) == QUERY_BATCH:
                    yield _search_bin(held, waiting, count, longest)
                    waiting = []
            if waiting:
                yield _search_bin(held, waiting, count, longest)

    query = F.when(F.col("asks"), F.col("vector"))
    dealt = listed.select("vec_id", "vector", F.explode(place("vec_id", "home", query)).alias("to"))
    found = (
        dealt.select("to.bin", "to.asks", "to.lists", "vec_id", "vector")
        .repartition("bin")
        .sortWithinPartitions("bin", "asks", "vec_id")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _settle(held: dict) -> None:
    """Turn a bin's rows, which come in order of id, into a matrix and the places of each list."""
    rows = held.pop("rows")
    held["ids"] = np.array([r["vec_id"] for r in rows], np.int64)
    held["matrix"] = np.array([r["vector"] for r in rows], np.float64)
    places: dict[int, list[int]] = {}
    for k, row in enumerate(rows):
        for name in row["lists"]:
            places.setdefault(name, []).append(k)
    held["lists"] = {name: np.array(at) for name, at in places.items()}
