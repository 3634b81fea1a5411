"""Demand series: from raw bills to the daily feature frame and the model-ready monthly
table.

Plan shape, per call:

1. Bills are resolved to one row per bill (one shuffle on ``bill_id``, combined
   map-side) and paid bills are aggregated to (outlet, day) - again combined map-side,
   so an outlet holding a tenth of all bills adds only one row per map task and day.
2. A gap-free outlet-day spine is generated from the outlet table and the aggregate is
   left-joined onto it. From here on the row count is outlets x days, independent of
   the number of bills.
3. Calendars, events, restrictions, weather and operating facts are joined on day or
   (city, day) after being reduced to one row per key, so no join multiplies rows.
4. History features use one window spec per series (partitioned by outlet, ordered by
   day), i.e. one sort for all lags and trailing statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.calendar import (
    calendar_flag_columns,
    calendar_part_columns,
    month_start,
    season_code,
    season_name,
    year_trend,
)
from demandlens.functions.columns import (
    capped_ramp,
    gated_value,
    nan_to_null,
    norm_key,
    since_flag,
    threshold_flag,
)
from demandlens.operators.calendars import event_flags, event_window, interval_level
from demandlens.operators.rollup import MONTHLY_ROLLUP_COLUMNS, monthly_rollup
from demandlens.operators.series import (
    latest_same_month,
    latest_values,
    pct_change_column,
    series_window,
    history_summary,
    tail_means,
    trailing_mean_column,
    trailing_std_column,
)
from demandlens.operators.spine import date_spine
from demandlens.sources.bills import CLEAN_BILL_COLUMNS, clean_bills, paid_bills, resolved_bills
from demandlens.sources.storage import fresh_path, keep_table
from demandlens.sources.tables import Tables

# Default span of the demand series, both ends included.
SPAN_START = "2020-01-01"
SPAN_END = "2024-12-31"

# Sales channels after normalisation.
CHANNELS = ("dine_in", "takeaway", "delivery")

# The 25 forecast features, in the order the models receive them.
FEATURES = (
    "month",
    "quarter",
    "season_code",
    "orders_lag_1m",
    "orders_lag_2m",
    "orders_lag_3m",
    "orders_lag_12m",
    "orders_roll3_mean",
    "orders_roll6_mean",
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
)
LABEL = "total_orders"

DAILY_FEATURE_COLUMNS = (
    "outlet_id", "biz_date", "orders", "revenue", "avg_order_value",
    "year", "month", "day", "day_of_week", "week_of_year", "quarter",
    "is_weekend", "is_month_start", "is_month_end", "season", "season_code",
    "is_festival_day", "is_public_holiday", "festival_window", "lockdown_level",
    "temperature_c", "rainfall_mm", "humidity_pct", "heavy_rain",
    "staff_on_duty", "menu_item_count", "google_rating", "is_promotion_day", "discount_pct",
    "online_delivery_active", "competitor_nearby", "delivery_growth_factor",
    "orders_lag_1", "orders_lag_7", "orders_lag_30",
    "orders_roll_7_mean", "orders_roll_30_mean", "orders_roll_7_std",
)

MONTHLY_HISTORY_COLUMNS = (
    "orders_lag_1m", "orders_lag_2m", "orders_lag_3m", "orders_lag_12m",
    "orders_roll3_mean", "orders_roll6_mean", "pct_change_1m",
)
MONTHLY_FEATURE_COLUMNS = ("outlet_id", *MONTHLY_ROLLUP_COLUMNS, *MONTHLY_HISTORY_COLUMNS)


# --------------------------------------------------------------------------- spines


def outlet_days(outlets: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """One row per outlet and day from the later of its opening and ``start`` to ``end``.

    Carries the outlet attributes the daily features need: normalised ``city_key``,
    ``delivery_launch`` and ``competitor_opened``.
    """
    keys = outlets.select(
        "outlet_id",
        norm_key("city").alias("city_key"),
        "delivery_launch",
        "competitor_opened",
        F.greatest(F.col("opened_on"), F.to_date(F.lit(start))).alias("__first"),
    )
    return date_spine(keys, "__first", F.to_date(F.lit(end))).drop("__first")


def _daily_measures(paid: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    in_span = paid.where(F.col("biz_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return in_span.groupBy(*keys, "biz_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("double").alias("revenue"),
        F.avg("total_amount").cast("double").alias("avg_order_value"),
    )


def demand_days(
    clean: DataFrame, outlets: DataFrame, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Outlet-day spine with paid-bill ``orders`` (0 if none), ``revenue`` (0.0 if none) and
    ``avg_order_value`` (NULL if none), plus the outlet attributes of :func:`outlet_days`."""
    measures = _daily_measures(paid_bills(clean), ["outlet_id"], start, end)
    joined = outlet_days(outlets, start, end).join(measures, ["outlet_id", "biz_date"], "left")
    return joined.withColumns(
        {
            "orders": F.coalesce(F.col("orders"), F.lit(0)).cast("long"),
            "revenue": F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double"),
        }
    )


def daily_demand(
    clean: DataFrame, outlets: DataFrame, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Gap-free daily order count, revenue and mean order value per outlet."""
    return demand_days(clean, outlets, start, end).select(
        "outlet_id", "biz_date", "orders", "revenue", "avg_order_value"
    )


def channel_daily_spine(
    clean: DataFrame,
    outlets: DataFrame,
    start: str = SPAN_START,
    end: str = SPAN_END,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Gap-free daily paid-bill counts per outlet and channel, zero-filled."""
    measures = _daily_measures(paid_bills(clean), ["outlet_id", "channel"], start, end)
    spine = outlet_days(outlets, start, end).select("outlet_id", "biz_date").withColumn(
        "channel", F.explode(F.array(*[F.lit(c) for c in channels]))
    )
    joined = spine.join(measures, ["outlet_id", "channel", "biz_date"], "left")
    return joined.select(
        "outlet_id",
        "channel",
        "biz_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        "avg_order_value",
    )


# --------------------------------------------------------------------------- enrichment


def add_calendar(df: DataFrame, date: str = "biz_date") -> DataFrame:
    """Calendar parts, flags, season name and code."""
    cols = {**calendar_part_columns(date), **calendar_flag_columns(date)}
    cols["season"] = season_name(date)
    cols["season_code"] = season_code(date)
    return df.withColumns(cols)


def bill_dates(bills: DataFrame) -> DataFrame:
    """Distinct calendar dates on which any bill was opened (raw feed, all rows)."""
    return bills.select(F.to_date("opened_at").alias("biz_date")).distinct()


def heavy_rain_flag(weather: DataFrame, above: float = 30.0, city: str = "city") -> DataFrame:
    """One row per (city, day): copies merged by per-measure maxima (NaN as NULL) and a
    heavy-rain flag for rainfall strictly above ``above`` millimetres."""
    measures = ("temperature_c", "rainfall_mm", "humidity_pct")
    merged = weather.groupBy(F.col(city).alias("city"), "obs_date").agg(
        *[F.max(nan_to_null(m)).alias(m) for m in measures]
    )
    return merged.withColumn("heavy_rain", threshold_flag("rainfall_mm", above))


def add_weather(days: DataFrame, weather: DataFrame, city: str = "city_key", date: str = "biz_date") -> DataFrame:
    """Join the outlet city's weather for the day (NULL when the city-day is missing)."""
    w = heavy_rain_flag(weather.withColumn("city", norm_key("city"))).select(
        F.col("city").alias("__wcity"),
        F.col("obs_date").alias("__wdate"),
        "temperature_c",
        "rainfall_mm",
        "humidity_pct",
        "heavy_rain",
    )
    cond = (F.col(city) == F.col("__wcity")) & (F.col(date) == F.col("__wdate"))
    return days.join(w, cond, "left").drop("__wcity", "__wdate")


def operating_facts(outlet_days_tbl: DataFrame) -> DataFrame:
    """Operating facts merged to one row per outlet-day (copies: per-column maxima)."""
    cols = ("staff_on_duty", "menu_item_count", "google_rating", "is_promotion_day", "discount_pct")
    return outlet_days_tbl.groupBy("outlet_id", "biz_date").agg(*[F.max(c).alias(c) for c in cols])


def add_operations(days: DataFrame, outlet_days_tbl: DataFrame) -> DataFrame:
    """Staff, menu size, rating and promotion flag of the day; the discount applies only
    on promotion days. Days without facts get NULL in all five."""
    facts = operating_facts(outlet_days_tbl)
    joined = days.join(facts, ["outlet_id", "biz_date"], "left")
    return joined.withColumn("discount_pct", gated_value("is_promotion_day", "discount_pct", 0.0))


def add_outlet_flags(days: DataFrame, date: str = "biz_date") -> DataFrame:
    """Delivery-active and competitor-nearby flags and the delivery adoption ramp."""
    return days.withColumns(
        {
            "online_delivery_active": since_flag(date, "delivery_launch"),
            "competitor_nearby": since_flag(date, "competitor_opened"),
            "delivery_growth_factor": capped_ramp(date, "delivery_launch"),
        }
    )


def add_daily_history(days: DataFrame, keys=("outlet_id",), date: str = "biz_date") -> DataFrame:
    """Order lags (1, 7, 30 days), trailing means (7, 30) and trailing std (7)."""
    w = series_window(keys, date)
    return days.withColumns(
        {
            "orders_lag_1": F.lag("orders", 1).over(w),
            "orders_lag_7": F.lag("orders", 7).over(w),
            "orders_lag_30": F.lag("orders", 30).over(w),
            "orders_roll_7_mean": trailing_mean_column("orders", 7, keys, date),
            "orders_roll_30_mean": trailing_mean_column("orders", 30, keys, date),
            "orders_roll_7_std": trailing_std_column("orders", 7, keys, date),
        }
    )


def enriched_days(days: DataFrame, t: Tables) -> DataFrame:
    """Days of :func:`demand_days` with calendar, event, restriction, weather, operations and
    outlet features, which all follow from the outlet and the day alone."""
    days = add_calendar(days)
    days = event_flags(days, t.event_days)
    days = event_window(days, t.event_days)
    days = interval_level(days, t.restrictions)
    days = add_weather(days, t.weather_daily)
    days = add_operations(days, t.outlet_days)
    return add_outlet_flags(days)


def daily_feature_table(t: Tables, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Each outlet-day of daily demand with calendar, event, restriction, weather,
    operations, outlet and history features."""
    days = demand_days(clean_bills(t.bills, t.outlets), t.outlets, start, end)
    return add_daily_history(enriched_days(days, t)).select(*DAILY_FEATURE_COLUMNS)


def monthly_history(monthly: DataFrame, keys=("outlet_id",), order: str = "date") -> DataFrame:
    """Monthly lags (1, 2, 3, 12 rows), trailing means (3, 6 rows) and change."""
    w = series_window(keys, order)
    return monthly.withColumns(
        {
            "orders_lag_1m": F.lag(LABEL, 1).over(w),
            "orders_lag_2m": F.lag(LABEL, 2).over(w),
            "orders_lag_3m": F.lag(LABEL, 3).over(w),
            "orders_lag_12m": F.lag(LABEL, 12).over(w),
            "orders_roll3_mean": trailing_mean_column(LABEL, 3, keys, order),
            "orders_roll6_mean": trailing_mean_column(LABEL, 6, keys, order),
            "pct_change_1m": pct_change_column(LABEL, keys, order),
        }
    )


def complete_months(rollup: DataFrame) -> DataFrame:
    """Model-ready outlet-months of a monthly roll-up: history added, only complete rows."""
    return monthly_history(rollup).select(*MONTHLY_FEATURE_COLUMNS).dropna(how="any")


def monthly_feature_table(daily_features: DataFrame) -> DataFrame:
    """Model-ready outlet-months: roll-up, history, and only complete rows."""
    return complete_months(monthly_rollup(daily_features))


# --------------------------------------------------------------------------- next month


def next_month_features(t: Tables, monthly: DataFrame) -> DataFrame:
    """Each outlet's feature row for the month after its latest month.

    Calendar counts, delivery ramp and outlet flags are computed over the new month's
    days with the same rules as the daily table; history comes from the outlet's own
    months; all other features carry the latest month's values forward.
    """
    keys = ("outlet_id",)
    carried = (
        "promotion_days", "avg_temperature", "total_rainfall", "avg_humidity", "heavy_rain_days",
        "avg_order_value", "avg_staff", "avg_google_rating", "menu_item_count", "lockdown_level",
    )
    history = history_summary(monthly, keys, "date", LABEL, 3, (3, 6), carried)
    kept = ["last_1", "last_2", "last_3", "lag_12_next", "mean_last_3", "mean_last_6", *carried]
    outlets = t.outlets.select(
        "outlet_id", norm_key("city").alias("city_key"), "delivery_launch", "competitor_opened"
    )
    # The new month's days carry the outlet's history along, so the calendar counts and
    # the history meet in one aggregate without joining the history back.
    heads = history.select(*keys, F.col("next_month").alias("date"), *kept).join(outlets, "outlet_id")
    days = date_spine(heads, "date", F.last_day("date"))
    days = event_flags(days.withColumns(calendar_flag_columns("biz_date")), t.event_days)
    days = add_outlet_flags(days)
    out = days.groupBy("outlet_id", "date").agg(
        F.sum("is_weekend").cast("long").alias("weekend_days"),
        F.sum("is_festival_day").cast("long").alias("festival_days"),
        F.sum("is_public_holiday").cast("long").alias("holiday_days"),
        F.avg("delivery_growth_factor").cast("double").alias("delivery_growth"),
        F.max("online_delivery_active").cast("int").alias("online_delivery_active"),
        F.max("competitor_nearby").cast("int").alias("competitor_nearby"),
        *[F.any_value(c).alias(c) for c in kept],
    )
    return out.select(
        "outlet_id",
        "date",
        F.month("date").cast("int").alias("month"),
        F.quarter("date").cast("int").alias("quarter"),
        season_code("date").alias("season_code"),
        "weekend_days",
        "festival_days",
        "holiday_days",
        "promotion_days",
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
        F.col("last_1").alias("orders_lag_1m"),
        F.col("last_2").alias("orders_lag_2m"),
        F.col("last_3").alias("orders_lag_3m"),
        F.col("lag_12_next").alias("orders_lag_12m"),
        F.col("mean_last_3").alias("orders_roll3_mean"),
        F.col("mean_last_6").alias("orders_roll6_mean"),
    )


# --------------------------------------------------------------------------- jobs


def _spine_rows(t: Tables) -> DataFrame:
    return outlet_days(t.outlets)


def run_clean_bills(spark: SparkSession, root: str) -> DataFrame:
    """Clean the bill feed and write it once, bills of unknown outlets in a partition of
    their own (the quarantine); returns the bills of known outlets as written."""
    t = Tables(spark, root)
    known = t.outlets.select("outlet_id", F.lit(True).alias("is_known")).distinct()
    marked = resolved_bills(t.bills).join(known, "outlet_id", "left").select(
        *CLEAN_BILL_COLUMNS, F.coalesce("is_known", F.lit(False)).alias("is_known")
    )
    path = fresh_path(spark, "tables", "clean_bills")
    marked.write.partitionBy("is_known").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).where("is_known").select(*CLEAN_BILL_COLUMNS)


def run_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily paid-bill count, revenue and mean order value per outlet."""
    t = Tables(spark, root)
    return daily_demand(clean_bills(t.bills, t.outlets), t.outlets)


def run_channel_daily_spine(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid-bill counts per outlet and channel, zero-filled."""
    t = Tables(spark, root)
    return channel_daily_spine(clean_bills(t.bills, t.outlets), t.outlets)


def run_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every date on which a bill was opened."""
    dates = bill_dates(Tables(spark, root).bills)
    return dates.withColumns(calendar_part_columns("biz_date")).select(
        "biz_date", "year", "month", "day", "day_of_week", "week_of_year", "quarter"
    )


def run_calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and month-boundary flags of every date on which a bill was opened."""
    dates = bill_dates(Tables(spark, root).bills)
    return dates.withColumns(calendar_flag_columns("biz_date")).select(
        "biz_date", "is_weekend", "is_month_start", "is_month_end"
    )


def run_season_labels(spark: SparkSession, root: str) -> DataFrame:
    """Season name and code of every date on which a bill was opened."""
    dates = bill_dates(Tables(spark, root).bills)
    return dates.select("biz_date", season_name("biz_date").alias("season"), season_code("biz_date").alias("season_code"))


def run_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear 5%-a-year growth factor from 2020 for every bill date."""
    dates = bill_dates(Tables(spark, root).bills)
    return dates.select("biz_date", year_trend("biz_date").alias("yoy_growth"))


def run_event_flags(spark: SparkSession, root: str) -> DataFrame:
    """Festival and public-holiday flags per outlet-day."""
    t = Tables(spark, root)
    return event_flags(_spine_rows(t), t.event_days).select(
        "outlet_id", "biz_date", "is_festival_day", "is_public_holiday"
    )


def run_event_window(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-days within two days of an applicable festival."""
    t = Tables(spark, root)
    return event_window(_spine_rows(t), t.event_days).select("outlet_id", "biz_date", "festival_window")


def run_restriction_level(spark: SparkSession, root: str) -> DataFrame:
    """Trading-restriction level in force per outlet-day."""
    t = Tables(spark, root)
    return interval_level(_spine_rows(t), t.restrictions).select("outlet_id", "biz_date", "lockdown_level")


def run_heavy_rain_flag(spark: SparkSession, root: str) -> DataFrame:
    """One clean weather row per city-day with the heavy-rain flag."""
    return heavy_rain_flag(Tables(spark, root).weather_daily).select(
        "city", "obs_date", "temperature_c", "rainfall_mm", "humidity_pct", "heavy_rain"
    )


def run_outlet_since_flags(spark: SparkSession, root: str) -> DataFrame:
    """Delivery-launched and competitor-nearby flags per outlet-day."""
    t = Tables(spark, root)
    return add_outlet_flags(_spine_rows(t)).select(
        "outlet_id", "biz_date", "online_delivery_active", "competitor_nearby"
    )


def run_delivery_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Delivery adoption factor per outlet-day."""
    t = Tables(spark, root)
    return add_outlet_flags(_spine_rows(t)).select("outlet_id", "biz_date", "delivery_growth_factor")


def run_promotion_discount(spark: SparkSession, root: str) -> DataFrame:
    """Operating facts per outlet-day with the promotion-gated discount."""
    t = Tables(spark, root)
    return add_operations(_spine_rows(t), t.outlet_days).select(
        "outlet_id", "biz_date", "staff_on_duty", "menu_item_count", "google_rating",
        "is_promotion_day", "discount_pct",
    )


def run_daily_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The forecast's enriched daily frame."""
    return daily_feature_table(Tables(spark, root))


def run_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-months with the twenty named measures."""
    return monthly_rollup(daily_feature_table(Tables(spark, root)))


def run_monthly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the model-ready monthly table (lags, trailing means, change; complete rows
    only) and return it as written."""
    return keep_table(monthly_feature_table(daily_feature_table(Tables(spark, root))), "monthly_features")


def run_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily order counts 1, 7 and 30 days earlier per outlet."""
    days = add_daily_history(run_daily_demand(spark, root))
    return days.select("outlet_id", "biz_date", "orders_lag_1", "orders_lag_7", "orders_lag_30")


def run_trailing_means(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7- and 30-day mean daily orders, current day excluded."""
    days = add_daily_history(run_daily_demand(spark, root))
    return days.select("outlet_id", "biz_date", "orders_roll_7_mean", "orders_roll_30_mean")


def run_trailing_std(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7-day sample standard deviation of daily orders."""
    days = add_daily_history(run_daily_demand(spark, root))
    return days.select("outlet_id", "biz_date", "orders_roll_7_std")


def run_month_first_last(spark: SparkSession, root: str) -> DataFrame:
    """First and last daily rating and last menu size per outlet-month."""
    days = add_operations(_spine_rows(Tables(spark, root)), Tables(spark, root).outlet_days)
    days = days.withColumn("month", month_start("biz_date"))
    first_rating, last_rating = (
        F.min_by("google_rating", F.when(F.col("google_rating").isNotNull(), F.col("biz_date"))),
        F.max_by("google_rating", F.when(F.col("google_rating").isNotNull(), F.col("biz_date"))),
    )
    last_menu = F.max_by(
        "menu_item_count", F.when(F.col("menu_item_count").isNotNull(), F.col("biz_date"))
    )
    return days.groupBy("outlet_id", "month").agg(
        first_rating.alias("first_rating"),
        last_rating.alias("last_rating"),
        last_menu.cast("int").alias("last_menu_item_count"),
    )


def monthly_rollup_of(spark: SparkSession, root: str) -> DataFrame:
    return run_monthly_rollup(spark, root)


def run_pct_change_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month fractional change of monthly order totals."""
    m = monthly_rollup_of(spark, root)
    return m.select("outlet_id", "date", pct_change_column(LABEL, ["outlet_id"], "date").alias("pct_change_1m"))


def run_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Last three monthly order totals per outlet."""
    return latest_values(monthly_rollup_of(spark, root), ["outlet_id"], "date", LABEL, 3)


def run_latest_same_month(spark: SparkSession, root: str) -> DataFrame:
    """Next month's 12-month lag per outlet."""
    return latest_same_month(monthly_rollup_of(spark, root), ["outlet_id"], "date", LABEL)


def run_tail_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the last 3 and 6 monthly order totals per outlet."""
    return tail_means(monthly_rollup_of(spark, root), ["outlet_id"], "date", LABEL, (3, 6))


def run_next_month_features(spark: SparkSession, root: str) -> DataFrame:
    """Each outlet's feature row for the month after its latest month."""
    t = Tables(spark, root)
    return next_month_features(t, monthly_rollup(daily_feature_table(t)))
