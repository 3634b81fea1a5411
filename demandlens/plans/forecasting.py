"""Forecast evaluation jobs.

The monthly feature table is split per outlet into train months and the last six test
months. Three deterministic stand-in forecasts - last month, the same month last year,
and the trailing three-month mean - exercise every evaluation job without a trained
model, so metrics and reports can be checked exactly. The same evaluation operators
score the fitted models in :mod:`demandlens.plans.modeling`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.calendar import days_in_month
from demandlens.functions.columns import to_whole
from demandlens.operators import evaluation as E
from demandlens.operators.series import history_summary, series_window
from demandlens.plans.demand import LABEL, daily_feature_table, monthly_feature_table
from demandlens.operators.rollup import monthly_rollup
from demandlens.sources.tables import Tables

KEYS = ("outlet_id",)

# Stand-in forecasts in declared order: model name -> monthly column it predicts with.
STANDIN_MODELS = (
    ("lag_1", "orders_lag_1m"),
    ("lag_12", "orders_lag_12m"),
    ("trail_3", "orders_roll3_mean"),
)
STANDIN_NAMES = tuple(m for m, _ in STANDIN_MODELS)

# Default order value used to turn order forecasts into revenue.
ORDER_VALUE = 440.0


def holdout_split(
    monthly: DataFrame, keys: Sequence[str] = KEYS, order: str = "date", holdout: int = 6
) -> DataFrame:
    """Add ``split``: ``test`` for each key's ``holdout`` latest rows, else ``train``."""
    rn = F.row_number().over(series_window(keys, order, descending=True))
    return monthly.withColumn("split", F.when(rn <= holdout, "test").otherwise("train"))


def standin_predictions(split_monthly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key, month and stand-in model: actual and the stand-in prediction."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("prediction"))
                for m, c in STANDIN_MODELS
            ]
        )
    )
    rows = split_monthly.select(*keys, "date", "split", F.col(LABEL).cast("long").alias("actual"), stacked.alias("s"))
    return rows.select(*keys, "date", F.col("s.model").alias("model"), "split", "actual", F.col("s.prediction").alias("prediction"))


def monthly_split(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return holdout_split(monthly_feature_table(daily_feature_table(t)))


def standins(spark: SparkSession, root: str) -> DataFrame:
    return standin_predictions(monthly_split(spark, root))


def next_month_members(monthly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key: ``next_month`` and the three stand-in member forecasts for it."""
    out = history_summary(monthly, keys, "date", LABEL, 1, (3,))
    return out.select(
        *keys,
        "next_month",
        F.col("last_1").cast("double").alias("lag_1"),
        F.col("lag_12_next").cast("double").alias("lag_12"),
        F.col("mean_last_3").cast("double").alias("trail_3"),
    )


def ensemble_forecast(members: DataFrame, keys: Sequence[str] = KEYS, models: Sequence[str] = STANDIN_NAMES) -> DataFrame:
    """Round each member, average the non-NULL ones, round again."""
    return members.select(*keys, "next_month", E.ensemble_mean(models).alias("ensemble_orders"))


def forecast_table(members: DataFrame, keys: Sequence[str] = KEYS, models: Sequence[str] = STANDIN_NAMES) -> DataFrame:
    """Members and ensemble as one long table ``(keys, next_month, model, forecast_orders)``."""
    rows = F.array(
        *[F.struct(F.lit(m).alias("model"), to_whole(m).alias("forecast_orders")) for m in models],
        F.struct(F.lit("ensemble").alias("model"), E.ensemble_mean(models).alias("forecast_orders")),
    )
    out = members.select(*keys, "next_month", F.explode(rows).alias("r"))
    return out.select(*keys, "next_month", "r.model", "r.forecast_orders")


def revenue_projection(
    forecasts: DataFrame, date: str = "next_month", order_value: float = ORDER_VALUE
) -> DataFrame:
    """Orders per day of the forecast month and revenue at a fixed order value."""
    f = F.col("forecast_orders").cast("double")
    return forecasts.withColumns(
        {
            "orders_per_day": f / days_in_month(date),
            "projected_revenue": f * F.lit(order_value),
        }
    )


# --------------------------------------------------------------------------- jobs


def run_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Last six monthly rows per outlet are test, the rest train."""
    return monthly_split(spark, root).select("outlet_id", "date", "split")


def run_standin_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic stand-in forecasts on the monthly train/test split."""
    return standins(spark, root)


def run_forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, R-squared and MAPE per outlet, stand-in model and split."""
    return E.error_metrics(standins(spark, root), [*KEYS, "model", "split"])


def run_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in model with the lowest test MAPE per outlet."""
    metrics = E.error_metrics(standins(spark, root), [*KEYS, "model", "split"])
    return E.best_model(metrics, KEYS, STANDIN_NAMES)


def run_fitted_history(spark: SparkSession, root: str) -> DataFrame:
    """In-sample and holdout predictions rounded to whole orders."""
    return E.with_fitted(standins(spark, root)).select(*KEYS, "date", "model", "split", "actual", "fitted")


def run_forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual minus rounded prediction for every stand-in row."""
    return E.residuals(standins(spark, root)).select(*KEYS, "date", "model", "split", "residual", "abs_residual")


def run_residual_bands(spark: SparkSession, root: str) -> DataFrame:
    """Holdout residuals graded good, warn or bad."""
    res = E.residuals(standins(spark, root)).where(F.col("split") == "test")
    return res.select(*KEYS, "date", "model", "residual", E.error_bands().alias("band"))


def run_overfit_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap between train and test R-squared per outlet and stand-in model."""
    return E.overfit_gap(E.error_metrics(standins(spark, root), [*KEYS, "model", "split"]), KEYS)


def run_model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Rounded test and train metrics per outlet and stand-in model."""
    return E.model_scorecard(E.error_metrics(standins(spark, root), [*KEYS, "model", "split"]), KEYS)


def run_holdout_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Actual, rounded prediction and error per model for each test month."""
    return E.holdout_breakdown(standins(spark, root), KEYS, STANDIN_NAMES)


def run_holdout_footer(spark: SparkSession, root: str) -> DataFrame:
    """Half-up rounded mean absolute residual and test MAPE per outlet and model."""
    return E.holdout_footer(E.residuals(standins(spark, root)), KEYS)


def run_holdout_report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Month labels, thousands-separated actuals and signed errors of the holdout table."""
    res = E.residuals(standins(spark, root)).where(F.col("split") == "test")
    return E.report_labels(res).select(*KEYS, "date", "model", "month_label", "actual_text", "error_text")


def _members(spark: SparkSession, root: str) -> DataFrame:
    return next_month_members(monthly_rollup(daily_feature_table(Tables(spark, root))))


def run_ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight ensemble of the stand-in next-month forecasts per outlet."""
    return ensemble_forecast(_members(spark, root))


def run_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Rounded stand-in forecasts and their ensemble as one long table."""
    return forecast_table(_members(spark, root))


def run_revenue_projection(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day and projected revenue of each forecast row."""
    out = revenue_projection(forecast_table(_members(spark, root)))
    return out.select(*KEYS, "model", "next_month", "orders_per_day", "projected_revenue")
