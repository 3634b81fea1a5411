"""Per-outlet forecast report documents and the monthly table's CSV round trip.

A report gathers, for one outlet, its monthly order series with the train/test split,
the holdout predictions of every stand-in model, the model scorecard and the next-month
forecast (members and ensemble), serialised as one JSON document. Each part is built as
a DataFrame keyed by outlet and nested with ``collect_list`` per outlet; a group holds
one entry per month and model, so its size is bounded by the length of the series,
never by the number of bills. The daily feature table is computed once, and the monthly
roll-up it feeds is checkpointed so the four parts reuse it instead of recomputing the
daily frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.calendar import season_name
from demandlens.functions.columns import round_even, to_whole
from demandlens.operators import evaluation as E
from demandlens.operators.profiles import seasonal_quartiles, weekday_profile
from demandlens.operators.rollup import monthly_rollup
from demandlens.plans.demand import (
    LABEL,
    MONTHLY_FEATURE_COLUMNS,
    complete_months,
    daily_feature_table,
    monthly_feature_table,
    monthly_history,
    next_month_features,
)
from demandlens.plans.forecasting import (
    KEYS,
    forecast_table,
    holdout_split,
    next_month_members,
    standin_predictions,
)
from demandlens.plans.modeling import (
    MODEL_NAMES,
    fitted_models,
    fitted_scorecard,
    importance_table,
    model_predictions,
    next_month_forecast,
)
from demandlens.sources.files import read_csv, schema_ddl, write_csv, write_json
from demandlens.sources.storage import ensure_checkpoint_dir, fresh_path, keep_table
from demandlens.sources.tables import Tables


SEASONS = ("Summer", "Monsoon", "Post-Monsoon", "Winter")


def forecast_report(rollup: DataFrame) -> DataFrame:
    """One row per outlet: ``outlet_id`` and ``report``, a JSON document with the series,
    holdout predictions, scorecard and next-month forecast."""
    keys = list(KEYS)
    monthly = monthly_history(rollup).select(*MONTHLY_FEATURE_COLUMNS).dropna(how="any")
    split = holdout_split(monthly)
    scored = standin_predictions(split)
    metrics = E.error_metrics(scored, [*keys, "model", "split"])

    series = split.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("date", F.col(LABEL).cast("long").alias("orders"), "split"))
        ).alias("series")
    )
    holdout = (
        E.with_fitted(scored)
        .where(F.col("split") == "test")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("date", "model", "actual", "fitted"))).alias("holdout"))
    )
    card = E.model_scorecard(metrics, keys)
    scorecard = card.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct(*[F.col(c) for c in card.columns if c not in keys]))
        ).alias("scorecard")
    )
    forecast = (
        forecast_table(next_month_members(rollup))
        .groupBy(*keys, "next_month")
        .agg(F.map_from_entries(F.collect_list(F.struct("model", "forecast_orders"))).alias("orders"))
        .select(*keys, F.struct("next_month", "orders").alias("forecast"))
    )
    outlets = rollup.select(*keys).distinct()
    joined = (
        outlets.join(series, keys, "left")
        .join(holdout, keys, "left")
        .join(scorecard, keys, "left")
        .join(forecast, keys, "left")
    )
    return joined.select(
        *keys,
        F.to_json(F.struct(*keys, "series", "holdout", "scorecard", "forecast")).alias("report"),
    )


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder with a header (overwriting) and read it back with
    ``df``'s declared schema, so types survive the text format."""
    ddl = schema_ddl(df)
    write_csv(df, path)
    return read_csv(spark, path, ddl)


def _listed(order: Column, entry: Column) -> Column:
    """Aggregate: a group's entries as an array in the order of ``order``."""
    pairs = F.sort_array(F.collect_list(F.struct(order.alias("order"), entry.alias("entry"))))
    return F.transform(pairs, lambda pair: pair["entry"])


def _place(c: str, names: Sequence[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, names)), F.col(c))


def fitted_report(
    split_monthly: DataFrame, predictions: DataFrame, importances: DataFrame, daily: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """One row per outlet with everything a report on the fitted models shows: its months,
    predictions, scores, leading features, seasonal quartiles, weekday means and forecast."""
    keys, models = list(KEYS), [*MODEL_NAMES, "ensemble"]
    residual = F.when(F.col("split") == "test", F.col("actual") - to_whole("prediction"))
    scores = [round_even("mape", 2).alias("mape"), to_whole("mae").alias("mae"), to_whole("rmse").alias("rmse"),
              round_even("r2", 4).alias("r2"), to_whole("train_mae").alias("train_mae"), round_even("train_r2", 4).alias("train_r2")]
    # At most a few leading features, the same for every outlet.
    leading = [F.struct(F.lit(r["feature"]).alias("feature"), F.lit(r["importance_4dp"]).alias("importance"))
               for r in importances.orderBy("rank").collect()]
    month = F.struct("date", "split", F.col(LABEL).cast("long").alias("actual"), to_whole("orders_roll6_mean").alias("roll6"))
    seasonal = seasonal_quartiles(split_monthly.withColumn("season", season_name("date")), [*keys, "season"], LABEL)
    parts = [
        predictions.groupBy(*keys).agg(_listed(
            F.struct("date", _place("model", models)),
            F.struct("date", "model", to_whole("prediction").alias("prediction"), residual.alias("residual")),
        ).alias("predictions")),
        fitted_scorecard(predictions).groupBy(*keys).agg(
            _listed(_place("model", models), F.struct("model", *scores)).alias("scores")
        ).withColumn("importances", F.array(*leading)),
        seasonal.groupBy(*keys).agg(
            _listed(_place("season", SEASONS), F.struct("season", "low", "q1", "median", "q3", "high")).alias("seasons")
        ),
        weekday_profile(daily, keys, "biz_date", "orders").groupBy(*keys).agg(
            _listed(F.col("day_of_week"), F.col("avg_orders_1dp")).alias("weekdays")
        ),
        forecasts.groupBy(*keys).agg(
            _listed(_place("model", models), F.struct("model", "forecast_orders")).alias("forecasts")
        ),
    ]
    outlets = split_monthly.groupBy(*keys).agg(_listed(F.col("date"), month).alias("months"))
    return reduce(lambda report, part: report.join(part, keys, "left"), parts, outlets)


# --------------------------------------------------------------------------- jobs


def run_forecast_report_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON report document per outlet: series, holdout, scorecard and forecast."""
    ensure_checkpoint_dir(spark)
    rollup = monthly_rollup(daily_feature_table(Tables(spark, root))).checkpoint()
    return forecast_report(rollup)


def run_monthly_table_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the monthly feature table as CSV to the shared folder and read it back."""
    monthly = monthly_feature_table(daily_feature_table(Tables(spark, root)))
    return csv_round_trip(spark, monthly, fresh_path(spark, "exports", "monthly_features"))


def run_daily_table_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the daily feature table as CSV to the shared folder and read it back."""
    daily = daily_feature_table(Tables(spark, root))
    return csv_round_trip(spark, daily, fresh_path(spark, "exports", "daily_features"))


def run_fitted_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """A report per outlet on the fitted models, also written as one JSON document each."""
    t = Tables(spark, root)
    daily = keep_table(daily_feature_table(t), "daily_features")
    rollup = keep_table(monthly_rollup(daily), "monthly_rollup")
    split = holdout_split(complete_months(rollup))
    models = fitted_models(split)
    predictions = keep_table(model_predictions(models, split), "forecast_predictions")
    forecasts = next_month_forecast(models, next_month_features(t, rollup), predictions)
    importances = importance_table(spark, models["forest"])
    report = keep_table(fitted_report(split, predictions, importances, daily, forecasts), "fitted_reports")
    write_json(report, fresh_path(spark, "exports", "fitted_reports"))
    return report
