"""Evaluation of forecasts held in a long table ``(keys..., date, model, split, actual,
prediction)``: error metrics, model choice, residuals and report tables.

All metrics of a group come from one ``groupBy().agg()`` (partial aggregation, no
collect). MLlib's evaluators return one ungrouped number and are not used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.columns import round_even, signed_thousands, thousands, to_whole, month_label


def mape_column(actual: str = "actual", prediction: str = "prediction"):
    """Aggregate: mean absolute percentage error over rows with a non-zero actual."""
    y = F.col(actual).cast("double")
    p = F.col(prediction).cast("double")
    return F.lit(100.0) * F.avg(F.when(y != 0, F.abs(y - p) / F.abs(y)))


def error_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Per group: ``n``, MAE, RMSE, R-squared (about the group's own mean), MAPE and the
    number of zero actuals MAPE skipped. Rows with a NULL prediction are skipped.

    R-squared of a constant actual is 1 when every prediction is exact, else 0; MAPE is
    NULL when every actual is 0. Nothing divides by zero.
    """
    y = F.col(actual).cast("double")
    p = F.col(prediction).cast("double")
    err = y - p
    g = scored.where(F.col(prediction).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("__sst"),
        mape_column(actual, prediction).alias("mape"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("long").alias("n_zero_actual"),
    )
    r2 = (
        F.when(F.col("__sst") == 0, F.when(F.col("__sse") == 0, 1.0).otherwise(0.0))
        .otherwise(F.lit(1.0) - F.col("__sse") / F.col("__sst"))
    )
    return g.select(*keys, "n", "mae", "rmse", r2.cast("double").alias("r2"), "mape", "n_zero_actual")


def best_model(
    metrics: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    by: str = "mape",
    split: str = "test",
) -> DataFrame:
    """Per key: the model with the smallest ``by`` on ``split``; ties go to the model
    declared first in ``models``. Models with a NULL score are never chosen."""
    pos = F.array_position(F.array(*[F.lit(m) for m in models]), F.col("model"))
    rank = F.struct(F.col(by).alias("score"), pos.alias("pos"))
    cand = metrics.where((F.col("split") == split) & F.col(by).isNotNull())
    return cand.groupBy(*keys).agg(
        F.min_by("model", rank).alias("best_model"),
        F.min(F.col(by)).alias(f"best_{by}"),
    )


def with_fitted(scored: DataFrame, prediction: str = "prediction", name: str = "fitted") -> DataFrame:
    """Prediction rounded half to even to a whole number."""
    return scored.withColumn(name, to_whole(prediction))


def residuals(scored: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """``residual = actual - round_even(prediction)`` (positive: under-forecast) and its
    absolute value; NULL where the prediction is NULL."""
    r = F.col(actual).cast("long") - to_whole(prediction)
    return scored.withColumns({"residual": r, "abs_residual": F.abs(r)})


def error_bands(residual: str = "residual", limits: tuple[float, float] = (300, 600)):
    """``good`` below the first limit, ``warn`` below the second, else ``bad``."""
    a = F.abs(F.col(residual))
    return (
        F.when(F.col(residual).isNull(), F.lit(None).cast("string"))
        .when(a < limits[0], "good")
        .when(a < limits[1], "warn")
        .otherwise("bad")
    )


def overfit_gap(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and model with both splits: train and test R-squared and their gap."""
    g = metrics.groupBy(*keys, "model").agg(
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("r2_train"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("r2_test"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("__tr"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("__te"),
    )
    g = g.where((F.col("__tr") > 0) & (F.col("__te") > 0))
    return g.select(
        *keys, "model", "r2_train", "r2_test", F.abs(F.col("r2_train") - F.col("r2_test")).alias("gap")
    )


def model_scorecard(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One report row per key and model with a test row: MAPE to 2 decimals, MAE and RMSE
    as whole numbers, train MAE, and both R-squared values to 4 decimals."""
    test = F.col("split") == "test"
    train = F.col("split") == "train"
    g = metrics.groupBy(*keys, "model").agg(
        F.max(F.when(test, F.col("mape"))).alias("mape"),
        F.max(F.when(test, F.col("mae"))).alias("mae"),
        F.max(F.when(test, F.col("rmse"))).alias("rmse"),
        F.max(F.when(train, F.col("mae"))).alias("train_mae"),
        F.max(F.when(test, F.col("r2"))).alias("r2_test"),
        F.max(F.when(train, F.col("r2"))).alias("r2_train"),
        F.sum(test.cast("int")).alias("__te"),
    )
    return g.where(F.col("__te") > 0).select(
        *keys,
        "model",
        round_even("mape", 2).alias("mape"),
        to_whole("mae").alias("mae"),
        to_whole("rmse").alias("rmse"),
        to_whole("train_mae").alias("train_mae"),
        round_even("r2_test", 4).alias("r2_test"),
        round_even("r2_train", 4).alias("r2_train"),
    )


def holdout_breakdown(
    scored: DataFrame, keys: Sequence[str], models: Sequence[str], date: str = "date"
) -> DataFrame:
    """Per key and test date: the actual beside each model's rounded prediction and
    error (explicit model list, so the pivot needs no extra pass for its values)."""
    test = scored.where(F.col("split") == "test")
    aggs = [F.max("actual").cast("long").alias("actual")]
    for m in models:
        aggs.append(F.max(F.when(F.col("model") == m, to_whole("prediction"))).alias(f"{m}_pred"))
    g = test.groupBy(*keys, date).agg(*aggs)
    cols = [*keys, date, "actual"]
    out = []
    for m in models:
        out += [F.col(f"{m}_pred"), (F.col("actual") - F.col(f"{m}_pred")).alias(f"{m}_error")]
    return g.select(*cols, *out)


def holdout_footer(residual_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and model: mean absolute residual rounded half up, and test MAPE (of the
    unrounded predictions) rounded half to even to 2 decimals - one aggregate over the
    test rows that have a prediction."""
    res = residual_rows.where((F.col("split") == "test") & F.col("prediction").isNotNull())
    return res.groupBy(*keys, "model").agg(
        F.round(F.avg(F.abs(F.col("residual")).cast("double")), 0).cast("long").alias("mae_rounded"),
        round_even(mape_column(), 2).alias("mape"),
    )


def report_labels(residual_rows: DataFrame, date: str = "date") -> DataFrame:
    """Display text: ``Jul 2023`` month labels, ``10,348`` actuals, ``+1,234`` errors."""
    return residual_rows.withColumns(
        {
            "month_label": month_label(date),
            "actual_text": thousands("actual"),
            "error_text": signed_thousands("residual"),
        }
    )


def ensemble_mean(members: Sequence[str]):
    """Half-to-even rounding of the mean of the non-NULL members, each rounded first."""
    rounded = [to_whole(m) for m in members]
    total = None
    count = None
    for r in rounded:
        t = F.coalesce(r.cast("double"), F.lit(0.0))
        c = F.when(r.isNotNull(), 1).otherwise(0)
        total = t if total is None else total + t
        count = c if count is None else count + c
    return F.when(count > 0, to_whole(total / count))
