"""Descriptive profiles of a keyed daily series: summaries, weekday means, seasonal
quartiles and box-plot statistics, and mean comparisons between groups of days.

Exact percentiles (``percentile``) hold a group's values in memory; here a group is one
key's days in one season, bounded by the calendar rather than by transactions, so the
exact form is safe. Approximate sketches live in :mod:`demandlens.plans.reach`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import day_name
from demandlens.functions.columns import round_even, safe_ratio, to_whole


def series_summary(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Per key: days, date range, mean, minimum, maximum and total of ``value``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.avg(value).cast("double").alias("mean_orders"),
        F.min(value).cast("long").alias("min_orders"),
        F.max(value).cast("long").alias("max_orders"),
        F.sum(value).cast("long").alias("total_orders"),
    )


def weekday_profile(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Per key and weekday (Monday = 0): day name and mean ``value`` (also to 1 decimal)."""
    g = df.groupBy(*keys, F.weekday(date).cast("int").alias("day_of_week")).agg(
        F.avg(value).cast("double").alias("avg_orders")
    )
    return g.select(
        *keys,
        "day_of_week",
        day_name("day_of_week").alias("day_name"),
        "avg_orders",
        round_even("avg_orders", 1).alias("avg_orders_1dp"),
    )


def quartile_stats(df: DataFrame, group: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Per group: interpolated q1, median, q3, min, max and the fences ``q -/+ k * iqr``."""
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75])
    g = df.groupBy(*group).agg(
        q.alias("__q"), F.min(value).alias("mn"), F.max(value).alias("mx")
    )
    g = g.select(
        *group,
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "mn",
        "mx",
    )
    iqr = F.col("q3") - F.col("q1")
    return g.withColumns(
        {"lower_fence": F.col("q1") - F.lit(k) * iqr, "upper_fence": F.col("q3") + F.lit(k) * iqr}
    )


def seasonal_quartiles(df: DataFrame, group: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles and fence-clipped bounds ``max(min, q1 - k iqr)``, ``min(max, q3 + k iqr)``,
    all rounded half to even to whole numbers."""
    s = quartile_stats(df, group, value, k)
    return s.select(
        *group,
        to_whole("q1").alias("q1"),
        to_whole("median").alias("median"),
        to_whole("q3").alias("q3"),
        to_whole(F.greatest(F.col("mn").cast("double"), F.col("lower_fence"))).alias("low"),
        to_whole(F.least(F.col("mx").cast("double"), F.col("upper_fence"))).alias("high"),
    )


def seasonal_outliers(df: DataFrame, group: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Box-plot whiskers (furthest observed values inside the fences) and outlier counts."""
    # Quartiles as a window over the group, so the rows are shuffled once and the fences
    # meet them without joining the aggregate back.
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.75]).over(Window.partitionBy(*group))
    marked = df.select(*group, value, q.alias("__q"))
    iqr = F.col("__q")[1] - F.col("__q")[0]
    v = F.col(value)
    inside_low = v >= F.col("__q")[0] - F.lit(k) * iqr
    inside_high = v <= F.col("__q")[1] + F.lit(k) * iqr
    return marked.groupBy(*group).agg(
        F.min(F.when(inside_low, v)).cast("long").alias("whisker_low"),
        F.max(F.when(inside_high, v)).cast("long").alias("whisker_high"),
        F.sum(F.when(~inside_low | ~inside_high, 1).otherwise(0)).cast("long").alias("n_outliers"),
        F.count(F.lit(1)).alias("n_days"),
    )


def compare_means(
    df: DataFrame, keys: Sequence[str], flag: str, value: str, prefix_in="window", prefix_out="other"
) -> DataFrame:
    """Per key: counts and means of ``value`` on days with ``flag`` = 1 and 0, and their ratio."""
    on, off = F.col(flag) == 1, F.col(flag) == 0
    g = df.groupBy(*keys).agg(
        F.sum(on.cast("int")).cast("long").alias(f"{prefix_in}_days"),
        F.sum(off.cast("int")).cast("long").alias(f"{prefix_out}_days"),
        F.avg(F.when(on, F.col(value))).cast("double").alias(f"{prefix_in}_mean"),
        F.avg(F.when(off, F.col(value))).cast("double").alias(f"{prefix_out}_mean"),
    )
    return g.withColumn("uplift", safe_ratio(f"{prefix_in}_mean", f"{prefix_out}_mean"))
