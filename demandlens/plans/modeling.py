"""Forecast models on the monthly feature table: ridge, random forest and boosted trees
fitted once on all outlets' training months (pooled), their predictions, the next-month
forecast with a rounded ensemble, importances, and model persistence.

Only model parameters and fit statistics reach the Spark driver; predictions are
computed by ``transform`` on the distributed tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import days_in_month
from demandlens.functions.columns import to_whole
from demandlens.operators import evaluation as E
from demandlens.operators import models as M
from demandlens.operators.boosting import BoostedTrees, fit_boosting, read_models
from demandlens.operators.rollup import monthly_rollup
from demandlens.plans.demand import FEATURES, LABEL, complete_months, daily_feature_table, next_month_features
from demandlens.plans.forecasting import ORDER_VALUE, holdout_split
from demandlens.sources.storage import content_mark, fresh_path, keep_table, shared_path
from demandlens.sources.tables import Tables

KEYS = ("outlet_id",)

# Fitted models in declared order; ties in model choice go to the earlier one.
MODEL_NAMES = ("forest", "boosting", "ridge")


#: What each model is fitted with; a saved model of other settings is another model.
SETTINGS = {
    "forest": {"trees": 300, "depth": 8, "min_leaf": 2, "seed": 42},
    "boosting": {"rounds": 300, "depth": 5, "rate": 0.05},
    "ridge": {"alpha": 10.0},
}

ForecastModel = PipelineModel | BoostedTrees


def fit_and_save(train: DataFrame, name: str, path: str) -> None:
    """Fit the model ``name`` on all rows of ``train`` and write it to ``path``."""
    if name == "boosting":
        fit_boosting(train.withColumn("fit", F.lit("all")), "fit", FEATURES, LABEL, **SETTINGS[name]).write.parquet(path)
    else:
        fit = {"forest": M.fit_forest, "ridge": M.fit_ridge}[name]
        fit(train, FEATURES, LABEL, **SETTINGS[name]).write().save(path)


def load_fitted(spark: SparkSession, name: str, path: str) -> ForecastModel:
    return read_models(spark, path, FEATURES)["all"] if name == "boosting" else PipelineModel.load(path)


def fitted_model(split_monthly: DataFrame, name: str) -> ForecastModel:
    """The model ``name`` of the training rows, fitted and saved unless a model of the same rows
    and settings is there already. Every job on the same tables thus speaks of the same model."""
    spark = split_monthly.sparkSession
    train = split_monthly.where(F.col("split") == "train")
    settings = "_".join(f"{key}={value}" for key, value in SETTINGS[name].items())
    place = ("models", name, settings, content_mark(train, [*FEATURES, LABEL]))
    finished = shared_path(spark, *place, "finished")
    try:
        path = spark.read.parquet(finished).agg(F.min("path")).first()[0]
    except AnalysisException:
        path = fresh_path(spark, *place)
        fit_and_save(train, name, path)
        spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(finished)
    return load_fitted(spark, name, path)


def fitted_models(split_monthly: DataFrame) -> dict[str, ForecastModel]:
    """All three models by name, fitted side by side. Each is seeded, so the order in which they
    run does not matter."""
    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:
        return dict(zip(MODEL_NAMES, pool.map(lambda name: fitted_model(split_monthly, name), MODEL_NAMES)))


def member_predictions(models: dict[str, ForecastModel], rows: DataFrame) -> DataFrame:
    """``rows`` with each model's raw output in a column of its name, NULL in all of them where
    a feature is missing (trees would otherwise still return a number)."""
    complete = reduce(and_, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in FEATURES])
    for name, model in models.items():
        rows = M.predict(model, rows, name)
    return rows.withColumns({name: F.when(complete, F.col(name)) for name in models})


def model_predictions(models: dict[str, ForecastModel], split_monthly: DataFrame) -> DataFrame:
    """One row per model, outlet and month: split, actual and the model's raw output."""
    scored = member_predictions(models, split_monthly.withColumn("actual", F.col(LABEL).cast("long")))
    outputs = F.array(*[F.struct(F.lit(n).alias("model"), F.col(n).alias("prediction")) for n in models])
    return scored.select(*KEYS, "date", "split", "actual", F.explode(outputs).alias("m")).select(
        *KEYS, "date", "m.model", "split", "actual", "m.prediction"
    )


def member_forecasts(models: dict[str, ForecastModel], rows: DataFrame, passed: Sequence[str]) -> DataFrame:
    """Per row of ``rows`` the models' rounded forecasts and their rounded mean (``ensemble``):
    the columns ``passed``, ``model`` and ``forecast_orders``."""
    outputs = [F.struct(F.lit(n).alias("model"), to_whole(n).alias("forecast_orders")) for n in models]
    mean = F.struct(F.lit("ensemble").alias("model"), E.ensemble_mean(list(models)).alias("forecast_orders"))
    scored = member_predictions(models, rows)
    return scored.select(*passed, F.explode(F.array(*outputs, mean)).alias("m")).select(*passed, "m.*")


def kept_rollup(t: Tables) -> DataFrame:
    """The monthly roll-up, written so that several steps can read it."""
    return keep_table(monthly_rollup(daily_feature_table(t)), "monthly_rollup")


def split_monthly_table(t: Tables) -> DataFrame:
    return holdout_split(complete_months(kept_rollup(t)))


def next_month_forecast(
    models: dict[str, ForecastModel],
    next_rows: DataFrame,
    predictions: DataFrame,
    order_value: float = ORDER_VALUE,
) -> DataFrame:
    """Per outlet: each model's rounded forecast for the next month, the rounded mean of
    the three (ensemble), orders per day, revenue, and the outlet's best model by test
    MAPE (ties: forest, boosting, ridge)."""
    rows = next_rows.withColumn("forecast_month", F.col("date"))
    long = member_forecasts(models, rows, [*KEYS, "forecast_month"])
    metrics = E.error_metrics(predictions, [*KEYS, "model", "split"])
    best = E.best_model(metrics, KEYS, MODEL_NAMES).select(*KEYS, "best_model")
    f = F.col("forecast_orders").cast("double")
    return long.join(best, list(KEYS), "left").select(
        *KEYS,
        "forecast_month",
        "model",
        "forecast_orders",
        (f / days_in_month("forecast_month")).alias("orders_per_day"),
        (f * F.lit(order_value)).alias("projected_revenue"),
        "best_model",
    )


def under_scenarios(next_rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every feature row once per scenario, with the values that the scenario sets.

    A NULL or NaN in a scenario leaves the outlet's own value. Rows are repeated per scenario
    and then look theirs up by position.
    """
    own = dict(next_rows.dtypes)
    sets = [c for c in scenarios.columns if c in FEATURES]
    numbered = scenarios.select(
        F.row_number().over(Window.orderBy("scenario_id")).alias("position"),
        "scenario_id", "scenario_name", F.struct(*sets).alias("set"),
    )
    positions = F.explode(F.sequence(F.lit(1), F.lit(scenarios.count())))
    given = {c: F.when(~F.isnan(F.col("set")[c].cast("double")), F.col("set")[c]) for c in sets}
    return next_rows.withColumn("position", positions).join(numbered, "position").withColumns(
        {c: F.coalesce(value, F.col(c)).cast(own[c]) for c, value in given.items()}
    ).drop("position", "set")


def scenario_forecast(models: dict[str, ForecastModel], next_rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Next month's orders and revenue per outlet, scenario and model."""
    rows = under_scenarios(next_rows, scenarios).withColumns(
        {"forecast_month": F.col("date"), "order_value": F.col("avg_order_value")}
    )
    passed = [*KEYS, "scenario_id", "scenario_name", "forecast_month", "order_value"]
    return member_forecasts(models, rows, passed).select(
        *KEYS, "scenario_id", "scenario_name", "model", "forecast_month", "order_value", "forecast_orders",
        (F.col("forecast_orders") / days_in_month("forecast_month")).alias("orders_per_day"),
        (F.col("forecast_orders") * F.col("order_value")).alias("projected_revenue"),
    )


def fitted_scorecard(predictions: DataFrame) -> DataFrame:
    """Test and train scores of each outlet's models, the best by test MAPE marked."""
    metrics = E.error_metrics(predictions, [*KEYS, "model", "split"])
    of = lambda split, score: F.max(F.when(F.col("split") == split, F.col(score)))
    scores = metrics.groupBy(*KEYS, "model").agg(
        *[F.coalesce(of(split, "n"), F.lit(0)).alias(f"n_{split}") for split in ("test", "train")],
        *[of("test", score).alias(score) for score in ("mape", "mae", "rmse", "r2")],
        *[of("train", score).alias(f"train_{score}") for score in ("mae", "r2")],
    )
    declared = F.array_position(F.array(*map(F.lit, MODEL_NAMES)), F.col("model"))
    order = F.when(F.col("mape").isNotNull(), F.struct("mape", declared.alias("declared")))
    best = F.min(order).over(Window.partitionBy(*KEYS))
    return scores.withColumns(
        {"r2_gap": F.abs(F.col("train_r2") - F.col("r2")), "is_best": F.coalesce(order == best, F.lit(False))}
    )


def importance_table(spark: SparkSession, forest: PipelineModel, k: int = 15) -> DataFrame:
    """The forest's ``k`` largest importances, ranked (ties by feature name)."""
    rows = M.forest_importances(forest, FEATURES)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("rank", "feature", "importance", F.bround("importance", 4).alias("importance_4dp"))


def backtest(t: Tables, months: int = 6) -> DataFrame:
    """The next-month forecast replayed for each of the last ``months`` months.

    For a test month, all models are fitted on the model-ready months before it, and each
    outlet's features come from the roll-up as it stood when the month before ended. Columns:
    ``outlet_id``, ``date``, ``model`` (members and ensemble), ``actual``, ``forecast_orders`` and
    ``error`` (actual less forecast).
    """
    rollup = kept_rollup(t)
    monthly = keep_table(complete_months(rollup), "monthly_features")
    dates = [row["date"] for row in monthly.select("date").distinct().orderBy(F.desc("date")).limit(months).collect()]

    def replayed(date) -> DataFrame:
        before = monthly.where(F.col("date") < F.lit(date)).withColumn("split", F.lit("train"))
        actual = monthly.where(F.col("date") == F.lit(date)).select(*KEYS, "date", F.col(LABEL).cast("long").alias("actual"))
        known = next_month_features(t, rollup.where(F.col("date") < F.lit(date))).where(F.col("date") == F.lit(date))
        rows = actual.join(known, [*KEYS, "date"], "left")
        if before.isEmpty():  # nothing to learn from
            names = F.explode(F.array(*map(F.lit, [*MODEL_NAMES, "ensemble"]))).alias("model")
            found = actual.select("*", names).withColumn("forecast_orders", F.lit(None).cast("long"))
        else:
            found = member_forecasts(fitted_models(before), rows, [*KEYS, "date", "actual"])
        return keep_table(found.withColumn("error", F.col("actual") - F.col("forecast_orders")), "backtest_months")

    with ThreadPoolExecutor(max_workers=len(dates) or 1) as pool:
        found = [*pool.map(replayed, dates)]
    none = "outlet_id long, date date, model string, actual long, forecast_orders long, error long"
    columns = [column.split()[0] for column in none.split(", ")]
    return reduce(DataFrame.union, [months.select(*columns) for months in found], t.spark.createDataFrame([], none))


# --------------------------------------------------------------------------- jobs


def run_forecast_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every model's predictions on train and test months, written and returned as written."""
    split = split_monthly_table(Tables(spark, root))
    return keep_table(model_predictions(fitted_models(split), split), "forecast_predictions")


def run_fitted_model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the fitted models per outlet."""
    return fitted_scorecard(run_forecast_model_comparison(spark, root))


def run_demand_forecast_next_month(spark: SparkSession, root: str) -> DataFrame:
    """Next-month forecast per outlet from the three models and their ensemble; writes the
    forecast table and the model scorecard beside it."""
    t = Tables(spark, root)
    rollup = kept_rollup(t)
    split = holdout_split(complete_months(rollup))
    models = fitted_models(split)
    predictions = keep_table(model_predictions(models, split), "forecast_predictions")
    keep_table(fitted_scorecard(predictions), "forecast_scorecard")
    return keep_table(next_month_forecast(models, next_month_features(t, rollup), predictions), "demand_forecast")


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The last six months' forecasts as they would have been made before each month."""
    return backtest(Tables(spark, root))


def run_scenario_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's forecast under every planning scenario."""
    t = Tables(spark, root)
    rollup = kept_rollup(t)
    models = fitted_models(holdout_split(complete_months(rollup)))
    return scenario_forecast(models, next_month_features(t, rollup), t.scenarios)


def run_ridge_fit(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients (standardised scale) and intercept from pooled train months."""
    model = fitted_model(split_monthly_table(Tables(spark, root)), "ridge")
    return spark.createDataFrame(M.ridge_coefficients(model, FEATURES), "feature string, coefficient double")


def _forest(spark: SparkSession, root: str) -> PipelineModel:
    return fitted_model(split_monthly_table(Tables(spark, root)), "forest")


def run_forest_importances(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 forest importances, ranked."""
    return importance_table(spark, _forest(spark, root))


def run_key_drivers(spark: SparkSession, root: str, threshold: float = 0.15) -> DataFrame:
    """Top 15 forest features flagged when their importance exceeds ``threshold``."""
    imp = importance_table(spark, _forest(spark, root))
    return imp.select("rank", "feature", "importance", (F.col("importance") > threshold).alias("is_key_driver"))


def run_key_drivers_quantile(spark: SparkSession, root: str, quantile: float = 0.75) -> DataFrame:
    """Top 15 forest features flagged when their importance exceeds the ``quantile``
    (linearly interpolated) of the top 15 importances - the relative rule, beside the
    fixed threshold of :func:`run_key_drivers`. The window spans the 15 ranked rows only."""
    imp = importance_table(spark, _forest(spark, root))
    cut = F.percentile("importance", quantile).over(Window.partitionBy())
    return imp.select("rank", "feature", "importance", cut.alias("importance_cut")).withColumn(
        "is_key_driver", F.col("importance") > F.col("importance_cut")
    )


def run_model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Save the ridge pipeline (standardisation included), load it back and score every
    monthly row with both; the two predictions must be identical."""
    split = split_monthly_table(Tables(spark, root))
    model = M.fit_ridge(split.where(F.col("split") == "train"), FEATURES, LABEL, **SETTINGS["ridge"])
    path = fresh_path(spark, "models", "ridge_reload")
    model.write().save(path)
    scored = M.predict(PipelineModel.load(path), M.predict(model, split, "prediction_fitted"), "prediction_reloaded")
    return keep_table(scored.select(*KEYS, "date", "prediction_fitted", "prediction_reloaded"), "ridge_reload")
