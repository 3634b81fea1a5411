"""Jobs without a SQL statement, against values worked out by hand or from other jobs.

Guests, bills and items built here are made up for the tests.
"""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.functions.columns import clip
from demandlens.operators import models
from demandlens.operators.encoding import category_codes, one_hot
from demandlens.plans import demand, items, modeling, profiles, reports
from demandlens.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_clip_keeps_nulls(spark):
    table = spark.createDataFrame([(1,), (5,), (9,), (None,)], "x int")
    assert [r[0] for r in table.select(clip("x", 3, 7)).collect()] == [3, 5, 7, None]
    assert [r[0] for r in table.select(clip("x", upper=7)).collect()] == [1, 5, 7, None]


def test_one_hot_keeps_every_level(spark):
    table = spark.createDataFrame([(" M",), ("other one",), ("m",), (None,)], "g string")
    found, levels = one_hot(table, ["g"])
    assert levels == {"g": ["m", "other_one"]}
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 0), (0, 1), (1, 0), (0, 0)]


def test_quantiles_and_reach_of_a_small_outlet(spark):
    rows = [(1, k % 30 if k else None, dt.date(2024, 3, 1), "PAID", float(k)) for k in range(101)]
    rows += [(1, 99, dt.date(2024, 3, 1), "VOID", 1e6), (2, None, dt.date(2024, 3, 2), "PAID", None)]
    clean = spark.createDataFrame(rows, "outlet_id long, guest_id long, biz_date date, status string, total_amount double")
    (found,) = profiles.approx_bill_quantiles(clean).collect()
    assert [x for x in found] == [1, 2024, 101, 10.0, 50.0, 90.0]
    assert {r["outlet_id"]: r["approx_guests"] for r in profiles.approx_guest_reach(clean).collect()} == {1: 30, 2: 0}


def test_preview_lists_the_first_bills(spark, root):
    t = Tables(spark, root)
    opened = sorted((r["opened_at"], r["bill_id"]) for r in demand.run_clean_bills(spark, root).select("opened_at", "bill_id").collect())
    assert [(r["opened_at"], r["bill_id"]) for r in profiles.run_preview_rows(spark, root).collect()] == opened[:5]
    assert t.bills.count() > 5


def test_next_month_features_equal_the_month_once_it_is_over(spark, root):
    """Calendar and history features for a month to come are those of the table a month later."""
    t = Tables(spark, root)
    rollup = modeling.kept_rollup(t)
    last = rollup.agg(F.max("date")).first()[0]
    ahead = demand.next_month_features(t, rollup.where(F.col("date") < F.lit(last)))
    columns = [
        "month", "quarter", "season_code", "weekend_days", "festival_days", "holiday_days", "delivery_growth",
        "online_delivery_active", "competitor_nearby", "orders_lag_1m", "orders_lag_2m", "orders_lag_3m",
        "orders_lag_12m", "orders_roll3_mean", "orders_roll6_mean",
    ]
    rows = lambda table: {r[0]: [pytest.approx(x) for x in r[1:]] for r in table.select("outlet_id", *columns).collect()}
    later = rows(demand.monthly_history(rollup).where(F.col("date") == F.lit(last)))
    found = {r[0]: [*r[1:]] for r in ahead.where(F.col("date") == F.lit(last)).select("outlet_id", *columns).collect()}
    assert found and all(found[outlet] == later[outlet] for outlet in found)


def test_report_holds_the_series_and_the_forecast(spark, root):
    monthly = {(r["outlet_id"], str(r["date"])): r["total_orders"] for r in demand.run_monthly_feature_table(spark, root).collect()}
    found = [json.loads(r["report"]) for r in reports.run_forecast_report_json(spark, root).collect()]
    series = {(r["outlet_id"], m["date"]): m["orders"] for r in found for m in r.get("series", [])}
    assert series == monthly
    for report in found:
        assert sum(m["split"] == "test" for m in report.get("series", [])) == min(6, len(report.get("series", [])))
        assert {m["date"] for m in report.get("holdout", [])} <= {m["date"] for m in report["series"] if m["split"] == "test"} if report.get("series") else True
        assert len(report["forecast"]["orders"]) == 4


def test_items_are_classified_by_their_figures(spark):
    rows = [(f"I{k}", "tea" if k % 2 else "rice", k % 2 * 1000 + k, float(k % 2 * 9000 + k), 5, 2.0, "Side", True) for k in range(60)]
    table = spark.createDataFrame(
        rows, "item_code string, item_name string, total_quantity long, total_revenue double, total_orders long, avg_price double, category string, is_veg boolean"
    )
    found = items.item_classification(table, category_codes(table, "item_name"), trees=10).collect()
    held_out = {r["item_code"] for r in items.hash_split(table, "item_code").where("split = 'test'").collect()}
    assert {r["item_code"] for r in found} == held_out
    assert all(r["predicted"] == r["actual"] and r["correct"] == 1 for r in found)


def test_forest_does_not_depend_on_row_order(spark):
    draw = np.random.default_rng(6)
    rows = [(*map(float, x), float(x[0] * 5 + x[1])) for x in draw.normal(size=(300, 2))]
    table = spark.createDataFrame(rows, "a double, b double, y double")
    shuffled = spark.createDataFrame(rows[::-1], table.schema).repartition(7)
    first, second = (models.fit_forest(t, ["a", "b"], "y", trees=8, depth=4) for t in (table, shuffled))
    scored = models.predict(second, models.predict(first, table, "one"), "two")
    assert scored.where("one <> two").count() == 0


def test_key_drivers_pass_the_fixed_threshold(spark, root, monkeypatch):
    monkeypatch.setitem(modeling.SETTINGS, "forest", {"trees": 5, "depth": 3})
    found = modeling.run_key_drivers(spark, root, threshold=0.1).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: -r["importance"])] == [*range(1, len(found) + 1)]
    assert all(r["is_key_driver"] == (r["importance"] > 0.1) for r in found) and any(r["is_key_driver"] for r in found)


def test_comparison_covers_every_month_and_model(spark, root, monkeypatch):
    for name, settings in {"forest": {"trees": 2, "depth": 2}, "boosting": {"rounds": 2, "depth": 2}}.items():
        monkeypatch.setitem(modeling.SETTINGS, name, settings)
    found = modeling.run_forecast_model_comparison(spark, root).collect()
    months = {(r["outlet_id"], r["date"]): r["total_orders"] for r in demand.run_monthly_feature_table(spark, root).collect()}
    assert {(r["outlet_id"], r["date"], r["model"]): r["actual"] for r in found} == {
        (*key, model): orders for key, orders in months.items() for model in modeling.MODEL_NAMES
    }
    for outlet in {key[0] for key in months}:
        latest = sorted(date for o, date in months if o == outlet)[-6:]
        assert {r["date"] for r in found if r["outlet_id"] == outlet and r["split"] == "test"} == set(latest)
