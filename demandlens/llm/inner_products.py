"""The rows with the largest inner products with given queries, found exactly.

Vectors are processed by descending length. A product is at most the product of the lengths
(Cauchy-Schwarz), so a query that already has enough products of some size needs no vector
shorter than that size divided by its own length. Vectors that remain are rotated by the
singular vectors of all rows: their first coordinates then hold most of a product, and the
lengths of the remaining parts bound the rest. Only pairs that can still reach a query's best
are multiplied in full, in whole numbers.

Every query first meets the longest vectors of all, a fixed number, which gives it a limit that
its result cannot fall below. Queries and vectors are then cut into blocks of bounded size, and a
task searches one block of vectors for one block of queries. Pairs of blocks that the lengths
rule out are never formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.numbering import number_rows

#: Longest vectors that give every query its first limit.
FIRST_ROWS = 2_048
#: Vectors and queries that meet in one task, and the vectors compared at once.
VECTOR_ROWS, QUERY_ROWS, CHUNK = 8_192, 8_192, 512
#: Share of all squared lengths that the leading rotated coordinates hold.
LEADING_SHARE = 0.8
#: Rounding error of a product in double precision, relative to the lengths.
ROUNDING = 1e-9
LOWEST = np.iinfo(np.int64).min


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; short ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = np.diff(np.asarray(column.offsets)), np.asarray(column.flatten())
    found = np.zeros((len(column), width), flat.dtype)
    found[np.arange(width) < sizes[:, None]] = flat
    return found


def _rotation(points: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Singular vectors of all rows, the strongest first, and how many of them lead."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["whole"], width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total.tolist())], ["line", "sums"])

    lines = points.select("whole").mapInArrow(squares, "line long, sums array<double>").groupBy("line")
    summed = lines.agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    found = [row["sums"] for row in sorted(summed.collect())]
    turned, strength, _ = np.linalg.svd(np.array(found) if found else np.zeros((width, width)))
    return turned, int(np.searchsorted(np.cumsum(strength), LEADING_SHARE * strength.sum())) + 1


class BestProducts:
    """The ``count`` largest products of each query with the vectors met so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, limits: np.ndarray, count: int, turned: np.ndarray, leading: int):
        self.ids, self.rows, self.limits, self.count = ids, rows, limits.astype(float), count
        self.turned, self.leading = turned, leading
        self.parts = self._parts(rows)
        self.found = np.empty((3, 0), np.int64)  # query, vec_id, product

    def _parts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rotated rows, their lengths and the lengths of what follows the leading coordinates."""
        rotated = rows @ self.turned
        return rotated, np.linalg.norm(rotated, axis=1), np.linalg.norm(rotated[:, self.leading :], axis=1)

    def meet(self, ids: np.ndarray, rows: np.ndarray) -> bool:
        """Compare with further vectors, none longer than those before; false if all are too short."""
        (own, lengths, rests), (other, other_lengths, other_rests) = self.parts, self._parts(rows)
        slack = ROUNDING * lengths * other_lengths.max(initial=0) + 0.5
        open_ = np.flatnonzero(lengths * other_lengths.max(initial=0) + slack >= self.limits)
        if not open_.size:
            return False
        limits, lead = (self.limits - slack)[open_, None], slice(self.leading)
        sums = own[open_, lead] @ other[:, lead].T
        near = sums + np.outer(rests[open_], other_rests) >= limits
        some, close = near.any(axis=1), near.any(axis=0)
        open_, limits = open_[some], limits[some]
        sums = sums[some][:, close] + own[open_, self.leading :] @ other[close, self.leading :].T
        query, vector = np.nonzero(near[some][:, close] & (sums >= limits))
        query, vector = open_[query], np.flatnonzero(close)[vector]
        others = self.ids[query] != ids[vector]
        self._keep(query[others], ids[vector[others]], rows, vector[others])
        return True

    def _keep(self, query: np.ndarray, vec_ids: np.ndarray, rows: np.ndarray, vector: np.ndarray) -> None:
        products = np.empty(query.size, np.int64)
        for start in range(0, query.size, 1 << 16):
            part = slice(start, start + (1 << 16))
            products[part] = np.einsum("ij,ij->i", self.rows[query[part]], rows[vector[part]])
        met = np.hstack([self.found, np.stack([query, vec_ids, products])])
        met = met[:, np.lexsort([met[1], -met[2], met[0]])]
        first = np.searchsorted(met[0], met[0])
        place = np.arange(met.shape[1]) - first
        self.found = met[:, place < self.count]
        last = met[:, place == self.count - 1]
        self.limits[last[0]] = np.maximum(self.limits[last[0]], last[2])


def _limits(queries: DataFrame, first: list, count: int, width: int) -> DataFrame:
    """``queries`` with ``least``, the smallest product that their results can hold."""
    ids = np.array([row["id"] for row in first], np.int64)
    rows = np.array([row["whole"] + [0] * (width - len(row["whole"])) for row in first], np.int64).reshape(-1, width)

    @F.arrow_udf("long")
    def least(own: pa.Array, vectors: pa.Array) -> pa.Array:
        best = BestProducts(np.asarray(own), _matrix(vectors, width), np.full(len(own), float(LOWEST)), count, np.eye(width), width)
        for start in range(0, len(ids), CHUNK):
            best.meet(ids[start : start + CHUNK], rows[start : start + CHUNK])
        query, products = best.found[0], best.found[2]
        last = np.flatnonzero(np.arange(query.size) - np.searchsorted(query, query) == count - 1)
        found = np.full(len(own), LOWEST)
        found[query[last]] = products[last]
        return pa.array(found)

    return queries.withColumn("least", least("id", "whole"))


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    count: int,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``count`` rows with the largest inner products with each query.

    Components count in steps of ``1 / scale``, rounded down, so that products are whole numbers
    and the result is exact. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal products rank by smaller id. A query finds all rows but those of its own id; where
    there are fewer than ``count``, all of them. Rows without an id, and vectors that are null or
    hold null or non-finite components, take no part. Missing components at the end count as
    zero. Repeated rows count as often as they stand. Raises ``ValueError`` if a product could
    exceed a long.
    """
    whole = whole_components(F.col(vector_column), scale)
    points = vectors.select(F.col(id_column).cast("long").alias("id"), whole.alias("whole"), is_query.alias("asks"))
    points = points.where("id is not null and whole is not null").withColumns(
        {"length": F.sqrt(F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") * x)), "all": F.lit(0)}
    )
    laid = number_rows(points, "all", [F.desc("length"), F.col("id")]).checkpoint()
    longest, width = laid.agg(F.max("length"), F.max(F.size("whole"))).first()
    width = max(width or 0, 1)
    if longest and longest**2 >= 2.0**63:
        raise ValueError("inner products of these vectors exceed a long; use a smaller scale")
    turned, leading = _rotation(laid, width)
    first = laid.where(F.col("place") < FIRST_ROWS).select("id", "whole").collect()
    asking = _limits(laid.where("asks").select("id", "whole", "length", "place", "all"), first, count, width)
    needed = F.when((F.col("least") > 0) & (F.col("length") > 0), (1 - ROUNDING) * F.col("least") / F.col("length"))
    asking = asking.withColumnRenamed("place", "query").withColumn("needed", F.coalesce(needed, F.lit(0.0)))
    asking = number_rows(asking, "all", [F.col("needed")]).withColumn("query_block", F.floor(F.col("place") / QUERY_ROWS))
    asking = asking.select(
        "query_block", "query", F.col("id").alias("query_id"), F.col("whole").alias("asked"), "least", "needed"
    ).checkpoint()
    laid = laid.select("id", "whole", "length", "place", F.floor(F.col("place") / VECTOR_ROWS).alias("vector_block"))

    lengths = sorted((row[0] for row in laid.groupBy("vector_block").agg(F.max("length")).select("max(length)").collect()), reverse=True)
    needs = asking.groupBy("query_block").agg(F.min("needed").alias("needed")).collect()
    reach = [(row["query_block"], sum(length >= row["needed"] for length in lengths)) for row in needs]
    reached = vectors.sparkSession.createDataFrame(reach, "query_block long, blocks long").where("blocks > 0")
    pairs = reached.select("query_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("vector_block"))

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        block, ids = block.sort_by("place"), np.asarray(questions["query_id"])
        vec_ids, rows = np.asarray(block["id"]), _matrix(block["whole"], width)
        best = BestProducts(ids, _matrix(questions["asked"], width), np.asarray(questions["least"]), count, turned, leading)
        for start in range(0, len(rows), CHUNK):
            if not best.meet(vec_ids[start : start + CHUNK], rows[start : start + CHUNK]):
                break
        query, found, products = best.found
        columns = [np.asarray(questions["query"])[query], ids[query], found, products]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

    keys = ["query_block", "vector_block"]
    met = laid.join(pairs, "vector_block").groupBy(*keys).cogroup(asking.join(pairs, "query_block").groupBy(*keys))
    found = met.applyInArrow(search, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
