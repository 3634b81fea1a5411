"""Ranges, confidence, importance and own models against values worked out by hand.

All forecasts are made up for the tests.
"""

import datetime as dt
import itertools
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.plans import demand, forecast_trust, modeling
from demandlens.plans.demand import FEATURES, LABEL
from demandlens.sources.tables import SCHEMAS, read_table


def month(k):
    return dt.date(2024, k, 1)


def test_margin_comes_from_earlier_months_only(spark):
    past = [(k, month(1), 100 + 10 * k, 100) for k in range(1, 5)]  # ratios 0.1, 0.2, 0.3, 0.4
    rows = [*past, (1, month(2), 150, 100), (2, month(2), 300, 200), (3, month(3), None, 50), (4, month(3), None, 0)]
    table = spark.createDataFrame(rows, "outlet_id long, date date, actual long, forecast_orders long")
    found = {(r["outlet_id"], r["date"].month): r for r in forecast_trust.forecast_ranges(table).collect()}
    assert found[1, 1]["margin"] is None and found[1, 1]["held"] is None
    assert found[1, 2]["margin"] == pytest.approx(0.4)
    assert (found[1, 2]["low_orders"], found[1, 2]["high_orders"]) == (pytest.approx(60), pytest.approx(140))
    assert not found[1, 2]["held"] and not found[2, 2]["held"]
    assert found[3, 3]["margin"] == pytest.approx(0.5)  # the sixth of 0.1, 0.2, 0.3, 0.4, 0.5, 0.5
    assert found[3, 3]["held"] is None and found[4, 3]["low_orders"] is None


def test_ranges_cover_the_stated_share(spark):
    draw = np.random.default_rng(8)
    rows = [(o, month(m), int(1000 * draw.lognormal(0, 0.2)), 1000) for o in range(150) for m in range(1, 9)]
    table = spark.createDataFrame(rows, "outlet_id long, date date, actual long, forecast_orders long")
    held = forecast_trust.forecast_ranges(table, 0.7).agg(F.avg(F.col("held").cast("int"))).first()[0]
    assert 0.65 < held < 0.75


def test_win_share_weighs_all_resamples(spark):
    errors = {"forest": [1, 9, 30], "boosting": [8, 2, 30], "ridge": [20, 20, 20]}
    rows = [(1, month(k + 1), m, "test", 100, 100.0 + e) for m, es in errors.items() for k, e in enumerate(es)]
    rows += [(2, month(k + 1), m, "test", 100, 100.0 + e) for m, es in errors.items() for k, e in enumerate(es[:2])]
    rows += [(2, month(3), m, "test", 0, 5.0) for m in errors]
    table = spark.createDataFrame(rows, "outlet_id long, date date, model string, split string, actual long, prediction double")
    found = {(r["outlet_id"], r["model"]): r for r in forecast_trust.best_model_confidence(table).collect()}
    wins = dict.fromkeys(errors, 0)
    for drawn in itertools.product(range(3), repeat=3):
        totals = {m: sum(es[k] for k in drawn) for m, es in errors.items()}
        wins[min(totals, key=totals.get)] += 1 / 27
    assert {m: found[1, m]["win_share"] for m in errors} == {m: pytest.approx(w) for m, w in wins.items()}
    assert [found[2, m]["win_share"] for m in errors] == pytest.approx([0.75, 0.25, 0])
    assert [found[2, m]["is_best"] for m in errors] == [True, False, False]
    assert found[2, "ridge"]["mape"] == pytest.approx(20) and found[2, "ridge"]["n_months"] == 2


class TwiceLastMonth:
    """A model that reads one feature."""

    def transform(self, rows):
        return rows.withColumn("prediction", 2.0 * F.col("orders_lag_1m"))


def test_unused_features_have_no_importance(spark):
    rows = [(k, month(1), 2 * k, *[float(k)] * len(FEATURES)) for k in range(40)]
    schema = ", ".join(["outlet_id long", "date date", f"{LABEL} long", *[f"{c} double" for c in FEATURES]])
    table = spark.createDataFrame(rows, schema)
    found = forecast_trust.holdout_importance({"plain": TwiceLastMonth()}, table).collect()
    again = forecast_trust.holdout_importance({"plain": TwiceLastMonth()}, table.orderBy(F.desc("outlet_id"))).collect()
    assert sorted(found) == sorted(again) and len(found) == len(FEATURES)
    by_feature = {r["feature"]: r for r in found}
    assert by_feature["orders_lag_1m"]["rank"] == 1 and 20 < by_feature["orders_lag_1m"]["importance"] < 34
    assert all(r["importance"] == 0 and r["base_mae"] == 0 for r in found if r["feature"] != "orders_lag_1m")


def test_own_model_matches_the_closed_form_of_its_outlet(spark):
    draw = np.random.default_rng(3)
    rows = []
    for outlet, months in ((1, 40), (2, 25)):
        x = draw.normal(size=(months, len(FEATURES)))
        x[:, 4] = 3.0
        rows += [
            (outlet, dt.date(2020 + k // 12, k % 12 + 1, 1), "train" if k < months - 6 else "test", int(50 + 9 * x[k, 0]), *map(float, x[k]))
            for k in range(months)
        ]
    schema = ", ".join(["outlet_id long", "date date", "split string", f"{LABEL} long", *[f"{c} double" for c in FEATURES]])
    found = {(r["outlet_id"], r["date"]): r["prediction"] for r in forecast_trust.own_predictions(spark.createDataFrame(rows, schema)).collect()}
    for outlet in (1, 2):
        mine = [r for r in rows if r[0] == outlet]
        x, y, train = np.array([r[4:] for r in mine]), np.array([r[3] for r in mine], float), np.array([r[2] == "train" for r in mine])
        std = x[train].std(0)
        z = (x - x[train].mean(0)) / np.where(std < 1e-9, np.inf, std)
        augmented = np.vstack([z[train], np.sqrt(10.0) * np.eye(len(FEATURES))])
        target = np.concatenate([y[train] - y[train].mean(), np.zeros(len(FEATURES))])
        expected = y[train].mean() + z @ np.linalg.lstsq(augmented, target, rcond=None)[0]
        np.testing.assert_allclose([found[outlet, r[1]] for r in mine], expected)


@pytest.fixture
def small_models(monkeypatch):
    small = {"forest": {"trees": 3, "depth": 2}, "boosting": {"rounds": 3, "depth": 2}, "ridge": {"alpha": 10.0}}
    for name, settings in small.items():
        monkeypatch.setitem(modeling.SETTINGS, name, settings)


def test_later_bills_do_not_change_earlier_forecasts(spark, data_dir, small_models):
    root = f"{data_dir}/sf0.001"
    tables = SimpleNamespace(spark=spark, **{name: read_table(spark, root, name) for name in SCHEMAS})
    before = modeling.backtest(tables, months=2).collect()
    last = max(r["date"] for r in before)
    tables.bills = tables.bills.where(F.col("opened_at") < F.lit(last)).union(
        tables.bills.where((F.col("opened_at") >= F.lit(last)) & (F.xxhash64("bill_id") % 3 != 0))
    )
    after = modeling.backtest(tables, months=2).collect()
    forecasts = lambda rows: {(r["outlet_id"], r["date"], r["model"]): r["forecast_orders"] for r in rows}
    assert len(after) and forecasts(after).items() <= forecasts(before).items()
    assert {r["actual"] for r in before if r["date"] == last} != {r["actual"] for r in after if r["date"] == last}
    for row in before:
        assert row["error"] == (None if row["forecast_orders"] is None else row["actual"] - row["forecast_orders"])
    by_month = {}
    for row in before:
        by_month.setdefault((row["outlet_id"], row["date"]), {})[row["model"]] = row["forecast_orders"]
    for found in by_month.values():
        assert found["ensemble"] == round(sum(found[m] for m in modeling.MODEL_NAMES) / 3)
