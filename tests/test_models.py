"""Forecast models: ridge agrees with its closed form, persistence is exact, forest
importances are a ranked distribution, and comparison rows cover every model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.plans import modeling, reports
from demandlens.plans.demand import FEATURES, LABEL
from demandlens.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ridge_matches_closed_form(spark, root):
    got = modeling.run_ridge_fit(spark, root).toPandas()
    train = (
        modeling.split_monthly_table(Tables(spark, root))
        .where(F.col("split") == "train")
        .select(*FEATURES, LABEL)
        .toPandas()
    )
    x = train[list(FEATURES)].astype(float).values
    y = train[LABEL].astype(float).values
    sd = x.std(0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(0)) / sd
    zc, yc = z - z.mean(0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + 10.0 * np.eye(z.shape[1]), zc.T @ yc)
    b = y.mean() - z.mean(0) @ w
    coef = dict(zip(got.feature, got.coefficient))
    for f, wi in zip(FEATURES, w):
        assert coef[f] == pytest.approx(wi, rel=1e-6, abs=1e-6), f
    assert coef["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_saved_model_predicts_identically(spark, root):
    out = modeling.run_model_save_reload(spark, root)
    assert out.count() > 0
    assert out.where(F.col("prediction_fitted") != F.col("prediction_reloaded")).count() == 0


def test_forest_importances_ranked(spark, root):
    imp = modeling.run_forest_importances(spark, root).orderBy("rank").toPandas()
    assert 0 < len(imp) <= 15
    assert list(imp["rank"]) == list(range(1, len(imp) + 1))
    assert (np.diff(imp["importance"].values) <= 1e-12).all()
    assert imp["importance"].sum() <= 1.0 + 1e-9
    assert set(imp["feature"]) <= set(FEATURES)


def test_quantile_key_drivers_follow_from_top_importances(spark, root):
    got = modeling.run_key_drivers_quantile(spark, root).orderBy("rank").toPandas()
    top = modeling.run_forest_importances(spark, root).orderBy("rank").toPandas()
    assert list(got["feature"]) == list(top["feature"])
    cut = np.percentile(top["importance"].values, 75)
    assert got["importance_cut"].iloc[0] == pytest.approx(cut, rel=1e-9, abs=1e-12)
    assert list(got["is_key_driver"]) == [bool(v > got["importance_cut"].iloc[0]) for v in got["importance"]]


def test_scenario_values_replace_only_what_they_set(spark):
    rows = spark.createDataFrame([(1, 5, 9.5), (2, None, 8.0)], "outlet_id long, promotion_days long, avg_staff double")
    scenarios = spark.createDataFrame(
        [(10, "as is", None, float("nan")), (11, "push", 12, None)],
        "scenario_id long, scenario_name string, promotion_days int, avg_staff double",
    )
    got = modeling.under_scenarios(rows, scenarios)
    assert {tuple(r) for r in got.select("outlet_id", "scenario_id", "promotion_days", "avg_staff").collect()} == {
        (1, 10, 5, 9.5), (2, 10, None, 8.0), (1, 11, 12, 9.5), (2, 11, 12, 8.0),
    }
    assert modeling.under_scenarios(rows, scenarios.limit(0)).count() == 0


def test_missing_feature_gives_no_forecast(spark, root):
    split = modeling.split_monthly_table(Tables(spark, root))
    models = {name: modeling.fitted_model(split, name) for name in ("forest", "ridge")}
    known = modeling.member_forecasts(models, split, ["outlet_id"])
    assert known.where("forecast_orders IS NULL").count() == 0
    unknown = modeling.member_forecasts(models, split.withColumn("avg_staff", F.lit(None).cast("double")), ["outlet_id"])
    assert unknown.count() == known.count()
    assert unknown.where("forecast_orders IS NOT NULL").count() == 0


def test_scorecard_marks_the_first_of_equally_good_models(spark):
    rows = [
        (1, "2024-01-01", model, split, 100, predicted)
        for model, predicted in [("ridge", 90.0), ("forest", 110.0), ("boosting", 50.0)]
        for split in ("train", "test")
    ]
    rows = [r for r in rows if r[2:4] != ("ridge", "train")]
    table = spark.createDataFrame(rows, "outlet_id long, date string, model string, split string, actual long, prediction double")
    got = {r["model"]: r for r in modeling.fitted_scorecard(table).collect()}
    assert {m: r["is_best"] for m, r in got.items()} == {"forest": True, "ridge": False, "boosting": False}
    assert (got["boosting"]["mape"], got["boosting"]["mae"], got["boosting"]["r2"]) == (50.0, 50.0, 0.0)
    assert (got["ridge"]["n_train"], got["ridge"]["train_mae"], got["ridge"]["r2_gap"]) == (0, None, None)


def test_report_scenarios_and_forecast_speak_of_the_same_models(spark, root):
    forecast = {(r["outlet_id"], r["model"]): r for r in modeling.run_demand_forecast_next_month(spark, root).collect()}
    as_is = modeling.run_scenario_forecast(spark, root).where(F.col("scenario_name") == "carry on as now").collect()
    known = {k: r["forecast_orders"] for k, r in forecast.items() if r["forecast_orders"] is not None}
    assert {(r["outlet_id"], r["model"]): r["forecast_orders"] for r in as_is if r["forecast_orders"] is not None} == known
    for report in reports.run_fitted_forecast_report(spark, root).collect():
        outlet = report["outlet_id"]
        assert [(r["model"], r["forecast_orders"]) for r in report["forecasts"]] == [
            (m, forecast[outlet, m]["forecast_orders"]) for m in ("forest", "boosting", "ridge", "ensemble")
        ]
        assert [m["date"] for m in report["months"]] == sorted({p["date"] for p in report["predictions"]})
        assert len(report["weekdays"]) == 7 and len(report["importances"]) == 15
