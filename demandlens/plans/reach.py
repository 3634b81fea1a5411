"""Distinct guests over any span of days and outlets, from one small stored summary a day.

Distinct counts cannot be added up, but their sketches can be merged: each outlet-day keeps a
HyperLogLog sketch of its guests, a few hundred bytes that also serve months, quarters, years,
cities and the chain without another look at the bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.columns import norm_key
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.storage import keep_table
from demandlens.sources.tables import Tables

#: Sketches have 2^12 registers: a standard error of 1.6 %.
REGISTERS_LOG2 = 12
PERIODS = ("month", "quarter", "year")


def guest_days(clean: DataFrame, outlets: DataFrame) -> DataFrame:
    """One guest sketch per outlet and day with a paid bill, walk-ins counting for nobody."""
    days = paid_bills(clean).groupBy("outlet_id", "biz_date").agg(
        F.hll_sketch_agg("guest_id", REGISTERS_LOG2).alias("guests")
    )
    cities = outlets.select("outlet_id", norm_key("city").alias("city"))
    return days.join(cities, "outlet_id").select("outlet_id", "city", "biz_date", "guests")


def guest_reach(days: DataFrame) -> DataFrame:
    """Distinct guests per outlet, city and chain by month, quarter and year, merged from
    :func:`guest_days`."""
    places = {"outlet": F.col("outlet_id").cast("string"), "city": F.col("city"), "chain": F.lit("all")}
    cells = F.array(
        *[
            F.struct(
                F.lit(scope).alias("scope"), place.alias("place"), F.lit(period).alias("period"),
                F.trunc("biz_date", period).alias("period_start"),
            )
            for scope, place in places.items()
            for period in PERIODS
        ]
    )
    merged = days.select(F.explode(cells).alias("cell"), "guests").groupBy("cell").agg(F.hll_union_agg("guests").alias("guests"))
    return merged.select("cell.*", F.hll_sketch_estimate("guests").alias("approx_guests"))


def run_guest_reach_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily guest sketches and answer every reach figure from them."""
    t = Tables(spark, root)
    return guest_reach(keep_table(guest_days(clean_bills(t.bills, t.outlets), t.outlets), "guest_days"))
