"""How far the forecasts can be trusted: ranges around them, how sure the choice of a model is,
which features the models rely on, and whether an outlet does better with a model of its own.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import ceil, factorial, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators.evaluation import mape_column
from demandlens.plans.demand import FEATURES, LABEL, complete_months, next_month_features
from demandlens.plans.forecasting import holdout_split
from demandlens.plans.modeling import (
    MODEL_NAMES,
    SETTINGS,
    ForecastModel,
    backtest,
    fitted_model,
    fitted_models,
    kept_rollup,
    member_forecasts,
    member_predictions,
    model_predictions,
    split_monthly_table,
)
from demandlens.sources.storage import keep_table
from demandlens.sources.tables import Tables


def forecast_ranges(forecasts: DataFrame, coverage: float = 0.8) -> DataFrame:
    """A range around each forecast that holds the share ``coverage`` of outcomes.

    ``forecasts`` has ``outlet_id``, ``date``, ``actual`` (null for months to come) and
    ``forecast_orders``. A month's ``margin`` is the relative error that the wanted share of all
    outlets' forecasts for earlier months stayed within (split conformal prediction), so a range
    never uses what happened in its own month or later. It is null while there are too few earlier
    forecasts. ``held`` tells whether the actual lies in the range.
    """
    f = F.col("forecast_orders")
    ratio = F.when((f > 0) & F.col("actual").isNotNull(), F.abs(F.col("actual") - f) / f)
    rated = forecasts.withColumn("ratio", ratio)
    dates = {r["date"]: r["n"] for r in rated.groupBy("date").agg(F.count("ratio").alias("n")).collect()}
    share, margins = Fraction(str(coverage)), []
    for date in dates:
        earlier = sum(n for other, n in dates.items() if other < date)
        wanted = ceil(share * (earlier + 1))
        if 0 < wanted <= earlier:
            rank = (wanted - 0.5) / earlier  # between two ranks, safe from rounding
            known = f"CASE WHEN date < DATE'{date}' THEN ratio END"
            margins.append(F.expr(f"percentile_disc({rank!r}) WITHIN GROUP (ORDER BY {known})").alias(str(date)))
    found = rated.agg(*margins).first().asDict() if margins else {}
    table = [(date, float(found[str(date)])) for date in dates if str(date) in found]
    margin_of = forecasts.sparkSession.createDataFrame(table, "date date, margin double")
    usable = F.when(f > 0, F.col("margin"))
    ranged = forecasts.join(margin_of, "date", "left").withColumns(
        {"low_orders": F.greatest(F.lit(0.0), f * (1 - usable)), "high_orders": f * (1 + usable)}
    )
    ranged = ranged.withColumns({c: F.when(usable.isNotNull(), F.col(c)) for c in ("low_orders", "high_orders")})
    return ranged.select(
        "outlet_id", "date", "actual", "forecast_orders", "margin", "low_orders", "high_orders",
        F.col("actual").between(F.col("low_orders"), F.col("high_orders")).alias("held"),
    )


def resamples(most: int) -> list[tuple[int, list[int], float]]:
    """Every way to draw n of n months with replacement, for n up to ``most``: n, how often each
    month is drawn, and the probability."""
    found = []
    for n in range(1, most + 1):
        for drawn in combinations_with_replacement(range(n), n):
            times = [drawn.count(k) for k in range(n)]
            found.append((n, times, factorial(n) / prod(map(factorial, times)) / n**n))
    return found


def best_model_confidence(predictions: DataFrame, months: int = 6) -> DataFrame:
    """How likely each outlet's models are to score best, had other months been tested.

    The tested months with orders are drawn again with replacement; ``win_share`` is the probability
    that a model then has the lowest MAPE (ties: the first of ``MODEL_NAMES``). With the few months
    of a holdout (``months`` at most) all draws are weighed, so the share is exact.
    """
    off = F.abs(F.col("actual") - F.col("prediction")) / F.abs(F.col("actual"))
    tested = predictions.where((F.col("split") == "test") & (F.col("actual") != 0))
    by_model = tested.groupBy("outlet_id", "model").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("date", off.alias("off")))), lambda m: m.off).alias("errors")
    )
    of = lambda name: F.max(F.when(F.col("model") == name, F.col("errors"))).alias(name)
    outlets = by_model.groupBy("outlet_id").agg(*map(of, MODEL_NAMES)).withColumn("n_months", F.size(MODEL_NAMES[0]))
    draws = predictions.sparkSession.createDataFrame(resamples(months), "n_months int, times array<int>, chance double")

    def winner(times) -> F.Column:
        weighed = [F.aggregate(F.zip_with(name, times, lambda e, t: e * t), F.lit(0.0), lambda a, b: a + b) for name in MODEL_NAMES]
        return F.array_position(F.array(*weighed), F.least(*weighed))

    drawn = outlets.join(draws, "n_months").withColumns({"won": winner("times"), "best": winner(F.transform("times", lambda _: F.lit(1)))})
    shares = drawn.groupBy("outlet_id", "n_months", "best").agg(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("model"),
                    F.first(100 * F.aggregate(name, F.lit(0.0), lambda a, b: a + b) / F.col("n_months")).alias("mape"),
                    (F.first("best") == place).alias("is_best"),
                    F.sum(F.when(F.col("won") == place, F.col("chance")).otherwise(0.0)).alias("win_share"),
                )
                for place, name in enumerate(MODEL_NAMES, 1)
            ]
        ).alias("models")
    )
    return shares.select("outlet_id", F.col("n_months").cast("long"), F.explode("models").alias("m")).select(
        "outlet_id", "m.model", "n_months", "m.mape", "m.is_best", "m.win_share"
    )


def holdout_importance(models: dict[str, ForecastModel], rows: DataFrame, shuffles: int = 10) -> DataFrame:
    """How much worse the fitted models predict ``rows`` when one feature's values are exchanged.

    Each shuffle lays the rows in two orders, by two seeded hashes of outlet and month, and gives
    each row the value of the row at its place in the other order. The error of all models is
    measured with every feature exchanged in turn; nothing is fitted again.
    """
    base = {name: f"base_{name}" for name in models}
    scored = member_predictions(models, rows).withColumnsRenamed(base)
    values = F.struct(*[F.col(c) for c in FEATURES])
    turns = F.explode(F.sequence(F.lit(1), F.lit(shuffles))).alias("shuffle")
    own = scored.select("outlet_id", "date", LABEL, *base.values(), values.alias("own"), turns)
    place = lambda side: F.row_number().over(
        Window.partitionBy("shuffle").orderBy(F.xxhash64("shuffle", F.lit(side), "outlet_id", "date"), "outlet_id", "date")
    )
    given = own.select("shuffle", F.col("own").alias("other"), place("giver").alias("place"))
    met = own.withColumn("place", place("taker")).join(given, ["shuffle", "place"])
    met = met.withColumn("feature", F.explode(F.array(*map(F.lit, FEATURES))))
    exchanged = met.withColumns({c: F.when(F.col("feature") == c, F.col("other")[c]).otherwise(F.col("own")[c]) for c in FEATURES})
    again = member_predictions(models, exchanged.drop("own", "other"))
    error = lambda name: F.abs(F.col(LABEL) - F.col(name))
    compared = F.array(
        *[
            F.struct(F.lit(name).alias("model"), error(old).alias("before"), (error(name) - error(old)).alias("more"))
            for name, old in base.items()
        ]
    )
    means = again.select("feature", F.explode(compared).alias("m")).groupBy("m.model", "feature").agg(
        F.avg("m.before").alias("mean_before"), F.avg("m.more").alias("importance")
    )
    same = Window.partitionBy("model")
    rank = F.row_number().over(same.orderBy(F.desc("importance"), "feature"))
    return means.withColumn("base_mae", F.min("mean_before").over(same)).select(
        "model", "feature", "base_mae", (F.col("base_mae") + F.col("importance")).alias("shuffled_mae"), "importance", rank.alias("rank")
    )


def own_ridge(x: np.ndarray, y: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """Predictions for ``rows`` of a ridge regression on ``x`` and ``y``, standardised by their own
    means and standard deviations; a feature that hardly varies has no effect."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    varies = std >= 1e-9
    scale = np.where(varies, std, 1.0)
    z = np.where(varies, (x - mean) / scale, 0.0)
    weights = np.linalg.solve(z.T @ z + penalty * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return y.mean() + np.where(varies, (rows - mean) / scale, 0.0) @ weights


def own_predictions(rows: DataFrame, penalty: float = SETTINGS["ridge"]["alpha"]) -> DataFrame:
    """Predictions of a ridge model per outlet, fitted on the outlet's rows with split ``train``.

    ``rows`` has ``outlet_id``, ``date``, ``split``, the label and the features. An outlet has one row
    a month, so a task holds a few outlets' months. Without training rows, or where a feature is
    missing, the prediction is null.
    """

    def fit(outlet: pa.Table) -> pa.Table:
        outlet = outlet.sort_by("date")
        x, y = np.asarray(outlet["x"].combine_chunks().flatten(), float).reshape(-1, len(FEATURES)), np.asarray(outlet["actual"], float)
        train, whole = np.asarray(outlet["split"]) == "train", ~np.isnan(x).any(axis=1)
        found = np.full(len(y), np.nan)
        if (train & whole).any():
            found[whole] = own_ridge(x[train & whole], y[train & whole], x[whole], penalty)
        return outlet.drop_columns(["x"]).append_column("prediction", pa.array(found, mask=np.isnan(found)))

    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in FEATURES])
    wanted = rows.select("outlet_id", "date", "split", F.col(LABEL).cast("double").alias("actual"), features.alias("x"))
    return wanted.groupBy("outlet_id").applyInArrow(fit, "outlet_id long, date date, split string, actual double, prediction double")


def compare_own_models(split_monthly: DataFrame, next_rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Per outlet, the error of its own ridge model beside that of the ``shared`` predictions, and
    its own forecast for the next month."""
    following = next_rows.withColumns({"split": F.lit("next"), LABEL: F.lit(None).cast("long")})
    columns = ["outlet_id", "date", "split", LABEL, *FEATURES]
    own = own_predictions(split_monthly.select(*columns).unionByName(following.select(*columns)))
    own = own.withColumn("tested", F.when(F.col("split") == "test", F.col("prediction")))
    mine = own.groupBy("outlet_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") != "next").alias("months"),
        mape_column("actual", "tested").alias("own_mape"),
        F.max(F.when(F.col("split") == "next", F.col("prediction"))).alias("own_forecast"),
    )
    theirs = shared.where("split = 'test'").groupBy("outlet_id").agg(mape_column().alias("shared_mape"))
    better = F.coalesce(F.col("own_mape") < F.col("shared_mape"), F.lit(False)).alias("own_is_better")
    return mine.where("months > 0").join(theirs, "outlet_id", "left").select(
        "outlet_id", "n_train", "own_mape", "shared_mape", better, "own_forecast"
    )


# --------------------------------------------------------------------------- jobs


def run_forecast_ranges(spark: SparkSession, root: str, coverage: float = 0.8) -> DataFrame:
    """Ranges around the ensemble's forecasts: past months as replayed, and the next month."""
    t = Tables(spark, root)
    past = backtest(t).where("model = 'ensemble'").select("outlet_id", "date", "actual", "forecast_orders")
    rollup = kept_rollup(t)
    models = fitted_models(holdout_split(complete_months(rollup)))
    coming = member_forecasts(models, next_month_features(t, rollup), ["outlet_id", "date"]).where("model = 'ensemble'")
    coming = coming.select("outlet_id", "date", F.lit(None).cast("long").alias("actual"), "forecast_orders")
    forecasts = keep_table(past.union(coming), "ensemble_forecasts")
    first = past.agg(F.min("date")).first()[0]
    ranged = forecast_ranges(forecasts, coverage)
    return ranged.where(F.col("date") > F.lit(first)) if first else ranged


def run_best_model_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each fitted model is an outlet's best."""
    split = split_monthly_table(Tables(spark, root))
    return best_model_confidence(model_predictions(fitted_models(split), split))


def run_holdout_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every feature for the fitted models, measured on the test months."""
    split = split_monthly_table(Tables(spark, root))
    return holdout_importance(fitted_models(split), split.where("split = 'test'"))


def run_outlet_own_model(spark: SparkSession, root: str) -> DataFrame:
    """Each outlet's own ridge model beside the shared one."""
    t = Tables(spark, root)
    rollup = kept_rollup(t)
    split = holdout_split(complete_months(rollup))
    shared = model_predictions({"ridge": fitted_model(split, "ridge")}, split)
    return compare_own_models(split, next_month_features(t, rollup), shared)
