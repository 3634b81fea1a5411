"""Monthly roll-up of an enriched daily series into the forecast's twenty named measures.

A month cannot be a ``window()`` duration, so the roll-up groups on calendar fields.
All twenty measures are computed in one ``groupBy().agg()``; partial aggregation runs
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.series import first_last

# Measures of the monthly table as (output, input), by aggregate.
MONTHLY_SUMS = (
    ("total_orders", "orders"),
    ("festival_days", "is_festival_day"),
    ("holiday_days", "is_public_holiday"),
    ("promotion_days", "is_promotion_day"),
    ("weekend_days", "is_weekend"),
    ("total_rainfall", "rainfall_mm"),
    ("heavy_rain_days", "heavy_rain"),
)
MONTHLY_MEANS = (
    ("avg_daily_orders", "orders"),
    ("avg_temperature", "temperature_c"),
    ("avg_humidity", "humidity_pct"),
    ("avg_order_value", "avg_order_value"),
    ("avg_staff", "staff_on_duty"),
    ("avg_google_rating", "google_rating"),
    ("lockdown_level", "lockdown_level"),
    ("delivery_growth", "delivery_growth_factor"),
)
MONTHLY_MAXIMA = (
    ("online_delivery_active", "online_delivery_active"),
    ("competitor_nearby", "competitor_nearby"),
)

MONTHLY_ROLLUP_COLUMNS = (
    "year",
    "month",
    "date",
    "total_orders",
    "avg_daily_orders",
    "festival_days",
    "holiday_days",
    "promotion_days",
    "weekend_days",
    "avg_temperature",
    "total_rainfall",
    "avg_humidity",
    "heavy_rain_days",
    "avg_order_value",
    "avg_staff",
    "avg_google_rating",
    "menu_item_count",
    "lockdown_level",
    "online_delivery_active",
    "competitor_nearby",
    "delivery_growth",
    "season_code",
    "quarter",
)

_LONG_SUMS = {"total_orders", "festival_days", "holiday_days", "promotion_days", "weekend_days",
              "heavy_rain_days"}


def monthly_rollup(daily: DataFrame, keys: Sequence[str] = ("outlet_id",), date: str = "biz_date") -> DataFrame:
    """One row per key and calendar month present in ``daily``.

    Sums, unweighted means over days and maxima skip NULLs (all-NULL gives NULL);
    ``season_code`` and ``quarter`` come from the month's earliest day and
    ``menu_item_count`` is the last non-NULL value in date order.
    """
    aggs = []
    for out, src in MONTHLY_SUMS:
        s = F.sum(src)
        aggs.append((s.cast("long") if out in _LONG_SUMS else s.cast("double")).alias(out))
    aggs += [F.avg(src).cast("double").alias(out) for out, src in MONTHLY_MEANS]
    aggs += [F.max(src).cast("int").alias(out) for out, src in MONTHLY_MAXIMA]
    aggs.append(F.min_by("season_code", date).cast("int").alias("season_code"))
    aggs.append(F.min_by("quarter", date).cast("int").alias("quarter"))
    aggs.append(first_last(daily, keys, date, "menu_item_count")[1].cast("int").alias("menu_item_count"))
    grouped = daily.groupBy(
        *keys, F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month")
    ).agg(*aggs)
    return grouped.withColumn("date", F.make_date("year", "month", F.lit(1))).select(
        *keys, *MONTHLY_ROLLUP_COLUMNS
    )
