"""Largest inner products against a comparison of all pairs. All vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import inner_products

SCHEMA = "vec_id long, embedding array<float>, whole string, id string, place string"


def found(spark, rows, count=10, every=10):
    table = spark.createDataFrame([(*row, "w", "i", "p") for row in rows], SCHEMA)
    products = inner_products.largest_products(table, F.col("vec_id") % every == 0, count)
    return sorted(map(tuple, products.collect()))


def expected(rows, count=10, every=10):
    points = []
    for number, vector in rows:
        if number is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            points.append((number, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    result = []
    for own, query in points:
        if own % every == 0:
            products = [(-sum(a * b for a, b in zip(query, x)), number) for number, x in points if number != own]
            result += [(own, rank, number, -score) for rank, (score, number) in enumerate(sorted(products)[:count], 1)]
    return sorted(result)


def random_rows(count, width, spread, seed=1):
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(count, width)) * draw.lognormal(0, spread, (count, 1)) * np.linspace(2, 0.1, width)
    return [(k, x.tolist()) for k, x in enumerate(vectors)]


@pytest.mark.parametrize("count, width, spread", [(5, 3, 0), (700, 8, 0), (3_000, 16, 1.0)])
def test_products_equal_a_comparison_of_all_pairs(spark, count, width, spread):
    rows = random_rows(count, width, spread)
    assert found(spark, rows, every=50) == expected(rows, every=50)


def test_several_blocks_and_many_copies(spark):
    rows = random_rows(9_000, 4, 0.5)
    rows += [(k, rows[3][1]) for k in range(9_000, 18_000)]
    assert found(spark, rows, every=3_000) == expected(rows, every=3_000)


def test_odd_vectors(spark):
    rows = [
        (0, [0.0, 0.0]), (10, None), (20, [1.0, None]), (30, [float("nan"), 1.0]), (40, [float("inf"), 1.0]), (None, [9.0, 9.0]),
        (50, [1.0]), (60, []), (70, [-1.0, -1.0]), (80, [-1.0, -1.0]), *[(k, [0.5, 0.25]) for k in range(1, 30, 2)],
    ]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError):
        found(spark, [(0, [1e30]), (1, [1.0])])
