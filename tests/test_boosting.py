"""Boosted trees against values worked out by hand. All rows are made up for the test."""

import numpy as np
import pytest

from demandlens.operators import boosting
from demandlens.sources.storage import fresh_path


def fitted(spark, rows, **settings):
    path = fresh_path(spark, "test")
    boosting.fit_boosting(rows, "fit", ["a", "b"], "y", **settings).write.parquet(path)
    return boosting.read_models(spark, path, ["a", "b"])


def test_two_rounds_by_hand(spark):
    # Mean 25. Round 1 splits at a = 2.5 into -15 and 15; half of it leaves -2.5 -7.5 and 7.5 2.5
    # around the new means; round 2 halves what is left again.
    rows = [("all", 1.0, 7.0, 10.0), ("all", 2.0, 7.0, 10.0), ("all", 3.0, 7.0, 40.0), ("all", 4.0, 7.0, 40.0)]
    table = spark.createDataFrame(rows, "fit string, a double, b double, y double")
    one = fitted(spark, table, rounds=1, depth=1, rate=0.5)["all"]
    two = fitted(spark, table, rounds=2, depth=1, rate=0.5)["all"]
    assert [round(r["prediction"], 9) for r in one.transform(table.orderBy("a")).collect()] == [17.5, 17.5, 32.5, 32.5]
    assert [round(r["prediction"], 9) for r in two.transform(table.orderBy("a")).collect()] == [13.75, 13.75, 36.25, 36.25]


def test_missing_feature_gives_no_prediction(spark):
    table = spark.createDataFrame([("m", 1.0, 2.0, 3.0), ("m", 2.0, 2.0, 5.0)], "fit string, a double, b double, y double")
    model = fitted(spark, table, rounds=1, depth=1)["m"]
    odd = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (1.0, 1.0)], "a double, b double")
    assert [r["prediction"] is None for r in model.transform(odd).collect()] == [True, True, False]


@pytest.fixture(scope="module")
def curve():
    draw = np.random.default_rng(5)
    x = draw.uniform(-1, 1, (600, 2))
    return x, np.sin(3 * x[:, 0]) * 10 + np.where(x[:, 1] > 0.2, 5, 0)


def test_fits_stand_side_by_side_and_ignore_row_order(spark, curve):
    x, y = curve
    rows = [(str(k % 2), *map(float, x[k]), float(y[k]) * (1 + k % 2)) for k in range(len(y))]
    make = lambda r: spark.createDataFrame(r, "fit string, a double, b double, y double")
    first = fitted(spark, make(rows), rounds=60, depth=3, rate=0.1)
    again = fitted(spark, make(rows[::-1]).repartition(5), rounds=60, depth=3, rate=0.1)
    for name, model in first.items():
        mine = np.arange(int(name), len(y), 2)
        truth = y[mine] * (1 + int(name))
        np.testing.assert_array_equal(model.scores(x[mine]), again[name].scores(x[mine]))
        assert np.abs(model.scores(x[mine]) - truth).mean() < 0.1 * np.abs(truth - truth.mean()).mean()


def test_best_split_equals_trying_every_split(curve):
    x, y = curve
    x, y = x[:40], y[:40]
    _, ((feature, cut, value),) = boosting.fit_rounds(x, y, 1, 1, 1.0)
    errors = {}
    for f in range(2):
        for at in np.sort(x[:, f])[:-1]:
            sides = y[x[:, f] <= at], y[x[:, f] > at]
            errors[f, at] = sum(((side - side.mean()) ** 2).sum() for side in sides)
    best = min(errors, key=errors.get)
    assert feature[0] == best[0] and (x[:, best[0]] <= cut[0]).sum() == (x[:, best[0]] <= best[1]).sum()
