"""Demand profiles and outlet reports: summaries, weekday and seasonal shapes, event,
restriction and weather effects, monthly KPIs and channel mix, and fast approximate
reach and bill-size reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import month_start, season_name
from demandlens.functions.columns import change_ratio, safe_ratio
from demandlens.operators import profiles as P
from demandlens.operators.calendars import event_window, interval_level
from demandlens.operators.series import months_earlier, order_series
from demandlens.plans.demand import (
    SPAN_END,
    SPAN_START,
    add_weather,
    channel_daily_spine,
    demand_days,
    outlet_days,
    run_daily_demand,
)
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.tables import Tables


def late_restatement(bills: DataFrame, outlets: DataFrame) -> DataFrame:
    """Paid bills per outlet-month as known at month end, 7 and 30 days after it, and now.

    Each version of a bill counts from its arrival until the next version replaces it, so
    one pass over the versions answers every cut-off.
    """
    columns = ("outlet_id", "opened_at", "status")
    versions = bills.groupBy("bill_id", "ingested_at").agg(*[F.max(c).alias(c) for c in columns])
    replaced = F.lead("ingested_at").over(Window.partitionBy("bill_id").orderBy("ingested_at"))
    paid = versions.withColumns({"replaced_at": replaced, "month": month_start(F.to_date("opened_at"))}).where(
        F.col("status") == "PAID"
    )
    close = F.add_months("month", 1)

    def known_at(day: Column) -> Column:
        cutoff = day.cast("timestamp_ntz")
        current = F.col("replaced_at").isNull() | (F.col("replaced_at") >= cutoff)
        return F.count_if((F.col("ingested_at") < cutoff) & current)

    counts = paid.join(outlets.select("outlet_id"), "outlet_id", "left_semi").groupBy("outlet_id", "month").agg(
        known_at(close).alias("orders_at_close"),
        known_at(F.date_add(close, 7)).alias("orders_7d"),
        known_at(F.date_add(close, 30)).alias("orders_30d"),
        F.count_if(F.col("replaced_at").isNull()).alias("orders_final"),
    )
    seen = F.greatest("orders_at_close", "orders_7d", "orders_30d", "orders_final") > 0
    return counts.where(seen).withColumns(
        {
            "restated": F.col("orders_final") - F.col("orders_at_close"),
            "settled_share": safe_ratio("orders_at_close", "orders_final"),
        }
    )


def run_order_series(spark: SparkSession, root: str) -> DataFrame:
    """Each outlet's daily rows numbered by date from 0."""
    return order_series(run_daily_demand(spark, root), ["outlet_id"], "biz_date").select(
        "outlet_id", "biz_date", "row_index"
    )


def run_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-outlet days, date range and daily order statistics."""
    return P.series_summary(run_daily_demand(spark, root), ["outlet_id"], "biz_date", "orders")


def run_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily orders per outlet and weekday, zero days included."""
    return P.weekday_profile(run_daily_demand(spark, root), ["outlet_id"], "biz_date", "orders")


def _seasonal_days(spark: SparkSession, root: str) -> DataFrame:
    return run_daily_demand(spark, root).withColumn("season", season_name("biz_date"))


def run_seasonal_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Rounded quartiles and fence-clipped bounds of daily orders per outlet and season."""
    return P.seasonal_quartiles(_seasonal_days(spark, root), ["outlet_id", "season"], "orders")


def run_seasonal_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Whiskers and outlier counts of daily orders per outlet and season."""
    return P.seasonal_outliers(_seasonal_days(spark, root), ["outlet_id", "season"], "orders")


def run_festival_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily orders inside festival windows against other days, per outlet."""
    t = Tables(spark, root)
    days = event_window(demand_days(clean_bills(t.bills, t.outlets), t.outlets), t.event_days)
    return P.compare_means(days, ["outlet_id"], "festival_window", "orders")


def run_restriction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily orders and revenue per outlet under each restriction level."""
    t = Tables(spark, root)
    days = interval_level(demand_days(clean_bills(t.bills, t.outlets), t.outlets), t.restrictions)
    return days.groupBy("outlet_id", "lockdown_level").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("orders").cast("double").alias("mean_orders"),
        F.avg("revenue").cast("double").alias("mean_revenue"),
    )


def run_rain_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily orders on heavy-rain days against other days, per outlet."""
    t = Tables(spark, root)
    days = add_weather(demand_days(clean_bills(t.bills, t.outlets), t.outlets), t.weather_daily)
    days = days.where(F.col("heavy_rain").isNotNull())
    return days.groupBy("outlet_id", "heavy_rain").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("orders").cast("double").alias("mean_orders"),
        F.avg("rainfall_mm").cast("double").alias("mean_rainfall_mm"),
    )


def outlet_month_kpis(daily: DataFrame) -> DataFrame:
    """Outlet-month orders, revenue, mean bill, last year's orders and the change."""
    monthly = daily.groupBy("outlet_id", month_start("biz_date").alias("month")).agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    out = monthly.withColumn("orders_lag_12m", months_earlier(["outlet_id"], "month", "orders"))
    return out.select(
        "outlet_id",
        "month",
        "orders",
        "revenue",
        safe_ratio("revenue", "orders").alias("avg_bill"),
        "orders_lag_12m",
        change_ratio("orders", "orders_lag_12m").alias("yoy_change"),
    )


def run_outlet_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Every outlet-month's KPIs with year-over-year change."""
    return outlet_month_kpis(run_daily_demand(spark, root))


def order_value_trend(clean: DataFrame) -> DataFrame:
    """Monthly mean bill value per outlet over paid bills with a known amount, beside the
    same month a year earlier and the year-over-year change: the price trend the
    forecast's order-value feature follows."""
    paid = paid_bills(clean).where(F.col("total_amount").isNotNull())
    monthly = paid.groupBy("outlet_id", month_start("biz_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg("total_amount").cast("double").alias("mean_order_value"),
    )
    out = monthly.withColumn(
        "mean_order_value_lag_12m", months_earlier(["outlet_id"], "month", "mean_order_value")
    )
    return out.select(
        "outlet_id",
        "month",
        "bills",
        "mean_order_value",
        "mean_order_value_lag_12m",
        change_ratio("mean_order_value", "mean_order_value_lag_12m").alias("yoy_change"),
    )


def run_order_value_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean order value per outlet with its year-over-year change."""
    t = Tables(spark, root)
    return order_value_trend(clean_bills(t.bills, t.outlets))


def refund_rate_monthly(clean: DataFrame) -> DataFrame:
    """Per outlet-month: cleaned bills by final status, refunded amount, and the shares
    of voided and refunded bills - to tell demand dips from till and service problems."""
    status = F.col("status")
    g = clean.groupBy("outlet_id", month_start("biz_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("bills"),
        F.sum((status == "PAID").cast("long")).alias("paid_bills"),
        F.sum((status == "VOID").cast("long")).alias("void_bills"),
        F.sum((status == "REFUND").cast("long")).alias("refund_bills"),
        F.coalesce(F.sum(F.when(status == "REFUND", F.col("total_amount"))), F.lit(0.0)).cast("double").alias("refund_amount"),
    )
    return g.withColumns(
        {
            "void_share": safe_ratio("void_bills", "bills"),
            "refund_share": safe_ratio("refund_bills", "bills"),
        }
    )


def hourly_profile(
    clean: DataFrame, outlets: DataFrame, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Mean paid bills per outlet, weekday (Monday = 0) and hour of opening, over every
    day of the outlet's trading range of that weekday (hours without bills count as 0):
    the staffing view of demand. Bills are first counted per outlet, day and hour, so a
    busy outlet reaches the range check as at most 24 rows per day."""
    spine = outlet_days(outlets, start, end).select("outlet_id", "biz_date")
    per_hour = paid_bills(clean).groupBy("outlet_id", "biz_date", F.hour("opened_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("bills")
    )
    dow = F.weekday("biz_date").cast("int").alias("day_of_week")
    totals = (
        per_hour.join(spine, ["outlet_id", "biz_date"], "left_semi")
        .groupBy("outlet_id", dow, "hour").agg(F.sum("bills").cast("long").alias("bills"))
    )
    days = spine.groupBy("outlet_id", dow).agg(F.count(F.lit(1)).cast("long").alias("n_days"))
    grid = days.select("outlet_id", "day_of_week", "n_days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = grid.join(totals, ["outlet_id", "day_of_week", "hour"], "left")
    bills = F.coalesce("bills", F.lit(0)).cast("long")
    return out.select(
        "outlet_id", "day_of_week", "hour", "n_days", bills.alias("bills"),
        (bills / F.col("n_days")).cast("double").alias("avg_bills"),
    )


def run_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean paid bills per outlet, weekday and hour of day."""
    t = Tables(spark, root)
    return hourly_profile(clean_bills(t.bills, t.outlets), t.outlets)


def run_refund_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Void and refund rates per outlet and month."""
    t = Tables(spark, root)
    return refund_rate_monthly(clean_bills(t.bills, t.outlets))


def channel_mix_monthly(channel_days: DataFrame) -> DataFrame:
    """Monthly paid bills per outlet and channel with the channel's share of the month."""
    monthly = channel_days.groupBy("outlet_id", month_start("biz_date").alias("month"), "channel").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    total = F.sum("orders").over(Window.partitionBy("outlet_id", "month"))
    return monthly.withColumn("share", safe_ratio(F.col("orders"), total))


def run_channel_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly channel mix per outlet."""
    t = Tables(spark, root)
    return channel_mix_monthly(channel_daily_spine(clean_bills(t.bills, t.outlets), t.outlets))


def run_preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned bills by opening time (ties: smaller bill id)."""
    t = Tables(spark, root)
    return clean_bills(t.bills, t.outlets).orderBy("opened_at", "bill_id").limit(n)


def approx_guest_reach(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known guests per outlet-month of paid bills (HyperLogLog++).

    The sketch is merged map-side, so a busy outlet-month costs a fixed-size register
    array per task rather than a set of its guests. All-walk-in months give 0.
    """
    paid = paid_bills(clean)
    return paid.groupBy("outlet_id", month_start("biz_date").alias("month")).agg(
        F.approx_count_distinct("guest_id", rsd).cast("long").alias("approx_guests")
    )


def run_approx_guest_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct guests per outlet and month."""
    t = Tables(spark, root)
    return approx_guest_reach(clean_bills(t.bills, t.outlets))


def approx_bill_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile bill per outlet and year.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error at most
    ``n / accuracy``), unlike the exact ``percentile`` that would hold every bill.
    """
    paid = paid_bills(clean).where(F.col("total_amount").isNotNull())
    g = paid.groupBy("outlet_id", F.year("biz_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.1, 0.5, 0.9], accuracy).alias("__p"),
    )
    return g.select(
        "outlet_id",
        "year",
        "n",
        F.col("__p")[0].alias("p10"),
        F.col("__p")[1].alias("p50"),
        F.col("__p")[2].alias("p90"),
    )


def run_approx_bill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate bill-amount percentiles per outlet and year."""
    t = Tables(spark, root)
    return approx_bill_quantiles(clean_bills(t.bills, t.outlets))


def run_late_bill_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each outlet-month's order count still moves after month end."""
    t = Tables(spark, root)
    return late_restatement(t.bills, t.outlets)
