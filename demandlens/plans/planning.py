"""Decisions that rest on demand: what to buy for next month, and which promotions pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import month_start
from demandlens.plans.demand import add_operations, complete_months, daily_demand, next_month_features
from demandlens.plans.forecasting import holdout_split
from demandlens.plans.items import live_lines
from demandlens.plans.modeling import fitted_models, kept_rollup, member_forecasts
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.storage import keep_table
from demandlens.sources.tables import Tables


def item_demand(lines: DataFrame, paid: DataFrame, forecasts: DataFrame, months: int = 3) -> DataFrame:
    """Expected quantity of each menu item per outlet in the forecast month.

    An item is needed as often per bill as in the ``months`` before it. ``forecasts`` has one row per
    outlet with ``forecast_month`` and ``forecast_orders``; without a forecast the quantity is null.
    """
    window = lambda date: (date >= F.add_months("forecast_month", -months)) & (date < F.col("forecast_month"))
    recent = lambda rows: rows.join(forecasts, "outlet_id").where(window(F.col("biz_date")))
    orders = recent(paid.select("outlet_id", "biz_date")).groupBy("outlet_id").agg(F.count("*").alias("orders"))
    sold = recent(lines).groupBy("outlet_id", "item_code", "forecast_month", "forecast_orders").agg(
        F.sum("quantity").cast("long").alias("quantity")
    )
    return sold.join(orders, "outlet_id").select(
        "outlet_id", "item_code", "forecast_month",
        F.col("orders").alias(f"orders_{months}m"), F.col("quantity").alias(f"quantity_{months}m"),
        (F.col("forecast_orders") * F.col("quantity") / F.col("orders")).alias("expected_quantity"),
    )


def promotion_payback(days: DataFrame) -> DataFrame:
    """What promotion days bring in beyond comparable days, per outlet and discount.

    ``days`` has one row per outlet and day with ``orders``, ``revenue``, ``is_promotion_day`` and
    ``discount_pct``; days of which it is not known whether they had a promotion are left out. A
    promotion day is compared with the outlet's other days of the same weekday and month; sums
    cover the days that have such a match.
    """
    alike = Window.partitionBy("outlet_id", month_start("biz_date"), F.dayofweek("biz_date"))
    usual = lambda c: F.avg(F.when(F.col("is_promotion_day") != 1, F.col(c))).over(alike)
    known = days.where("is_promotion_day is not null")
    compared = known.withColumns({f"expected_{c}": usual(c) for c in ("orders", "revenue")}).where("is_promotion_day = 1")
    matched = F.col("expected_orders").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(matched, F.col(c))), F.lit(0)).alias(c)
    sums = compared.groupBy("outlet_id", "discount_pct").agg(
        F.count("*").alias("promotion_days"), F.count_if(matched).alias("matched_days"),
        *map(total, ("orders", "expected_orders", "revenue", "expected_revenue")),
    )
    return sums.withColumn("extra_revenue", F.col("revenue") - F.col("expected_revenue"))


def run_item_demand_next_month(spark: SparkSession, root: str) -> DataFrame:
    """Write and return next month's expected item quantities, from the ensemble's order forecast."""
    t = Tables(spark, root)
    rollup = kept_rollup(t)
    split = holdout_split(complete_months(rollup))
    found = member_forecasts(fitted_models(split), next_month_features(t, rollup), ["outlet_id", "date"])
    found = found.where("model = 'ensemble'").withColumnRenamed("date", "forecast_month")
    forecasts = keep_table(found.drop("model"), "order_forecasts")
    clean = keep_table(clean_bills(t.bills, t.outlets), "clean_bills")
    return keep_table(item_demand(live_lines(t.bill_lines, clean, t.menu_items), paid_bills(clean), forecasts), "item_demand")


def run_promotion_payback(spark: SparkSession, root: str) -> DataFrame:
    """Extra revenue of promotion days per outlet and discount."""
    t = Tables(spark, root)
    return promotion_payback(add_operations(daily_demand(clean_bills(t.bills, t.outlets), t.outlets), t.outlet_days))
