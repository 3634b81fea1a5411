"""Purchasing, promotions, guest reach and spending features against values worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from demandlens.plans import future_spend, planning, reach
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.tables import Tables


def day(month, number):
    return dt.date(2024, month, number)


def test_item_demand_scales_with_the_order_forecast(spark):
    paid = spark.createDataFrame([(1, day(m, 5)) for m in (3, 4, 5, 6, 7) for _ in range(300)], "outlet_id long, biz_date date")
    lines = spark.createDataFrame(
        [(1, day(4, 5), "LEMON", 200), (1, day(6, 5), "LEMON", 110), (1, day(6, 6), "LEMON", -10), (1, day(3, 5), "TEA", 5)],
        "outlet_id long, biz_date date, item_code string, quantity int",
    )
    forecasts = spark.createDataFrame([(1, day(7, 1), 330)], "outlet_id long, forecast_month date, forecast_orders long")
    assert [tuple(r) for r in planning.item_demand(lines, paid, forecasts).collect()] == [(1, "LEMON", day(7, 1), 900, 300, 110.0)]


def test_promotion_days_meet_the_same_weekday_and_month(spark):
    mondays = [(1, day(1, 1), 5, 500.0, 1, 20.0), (1, day(1, 8), 3, 300.0, 0, 0.0), (1, day(1, 15), 4, 400.0, 0, 0.0),
               (1, day(1, 22), 5, 500.0, 0, 0.0), (1, day(1, 29), 99, 9999.0, None, None)]
    alone = [(1, day(1, 2), 7, 700.0, 1, 20.0), (2, day(1, 2), 7, 700.0, 1, 10.0)]
    schema = "outlet_id long, biz_date date, orders long, revenue double, is_promotion_day int, discount_pct double"
    found = planning.promotion_payback(spark.createDataFrame(mondays + alone, schema)).orderBy("outlet_id").collect()
    assert [tuple(r) for r in found] == [(1, 20.0, 2, 1, 5, 4.0, 500.0, 400.0, 100.0), (2, 10.0, 1, 0, 0, 0.0, 0.0, 0.0, 0.0)]


def test_guest_reach_stays_near_the_exact_count(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    paid = paid_bills(clean_bills(t.bills, t.outlets))
    found = {tuple(r)[:4]: r["approx_guests"] for r in reach.run_guest_reach_rollup(spark, root).collect()}
    exact = {}
    for period in ("month", "quarter", "year"):
        start = F.trunc("biz_date", period).alias("start")
        for row in paid.groupBy("outlet_id", start).agg(F.countDistinct("guest_id").alias("n")).collect():
            exact["outlet", str(row["outlet_id"]), period, row["start"]] = row["n"]
        for row in paid.groupBy(start).agg(F.countDistinct("guest_id").alias("n")).collect():
            exact["chain", "all", period, row["start"]] = row["n"]
    assert {key for key in found if key[0] != "city"} == set(exact)
    off = [abs(found[key] - n) / n if n else float(found[key] > 0) for key, n in exact.items()]
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)


def test_guest_of_several_days_and_outlets_counts_once(spark):
    bills = [(k, o, g, day(*d), "PAID") for k, (o, g, d) in enumerate([(1, 7, (1, 1)), (2, 7, (2, 1)), (1, None, (3, 1))])]
    clean = spark.createDataFrame(bills, "bill_id long, outlet_id long, guest_id long, biz_date date, status string")
    outlets = spark.createDataFrame([(1, " Pune"), (2, "pune ")], "outlet_id long, city string")
    found = {tuple(r)[:4]: r[4] for r in reach.guest_reach(reach.guest_days(clean, outlets)).collect()}
    assert found["city", "pune", "quarter", day(1, 1)] == found["chain", "all", "year", day(1, 1)] == 1
    assert found["outlet", "1", "month", day(3, 1)] == 0


def test_spending_features_stop_at_the_cut(spark):
    at = lambda *x: dt.datetime(*x)
    rows = [(1, at(2023, 1, 1), 10.0), (1, at(2023, 1, 11), None), (1, at(2024, 3, 1), 7.0), (2, at(2024, 5, 1), 4.0), (3, at(2023, 5, 1), 4.0)]
    bills = spark.createDataFrame(rows, "guest_id long, opened_at timestamp_ntz, total_amount double")
    found = sorted((tuple(r) for r in future_spend.spending_rows(bills, "2025-01-01 00:00:00").collect()), key=repr)
    cut, now = at(2024, 1, 1), at(2025, 1, 1)
    assert found == sorted([
        (1, cut, 10, 355, 2, 10.0, 7.0), (3, cut, 0, 245, 1, 4.0, 0.0),
        (1, now, 425, 306, 3, 17.0, None), (2, now, 0, 245, 1, 4.0, None), (3, now, 0, 611, 1, 4.0, None),
    ], key=repr)
