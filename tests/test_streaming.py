"""Streaming roll-ups: after the whole bill feed has arrived they equal the batch jobs;
a stream stopped part-way and restarted from its checkpoint neither loses nor double
counts bills; replaying a micro-batch leaves the tables unchanged."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandlens.plans import demand
from demandlens.sources.tables import SCHEMAS, read_table
from demandlens.streaming import bills_stream as S


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1]
        assert abs(x[-1] - y[-1]) < 1e-6


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def feed(spark, root):
    """The bill table split into four files in arrival order, as a till feed would land."""
    folder = tempfile.mkdtemp(prefix="bill-feed-")
    bills = read_table(spark, root, "bills")
    bounds = bills.select(F.percentile_approx("ingested_at", [0.25, 0.5, 0.75])).first()[0]
    edges = [None, *bounds, None]
    for i in range(4):
        part = bills
        if edges[i] is not None:
            part = part.where(F.col("ingested_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("ingested_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part={i}")
    return folder


def _batch_daily(spark, root):
    return demand.run_daily_demand(spark, root).where(F.col("orders") > 0)


def test_stream_equals_batch_after_restart(spark, root, feed):
    outlets = read_table(spark, root, "outlets")
    state = S.BillStreamState(tempfile.mkdtemp(prefix="bill-state-"))
    source = f"{feed}/part=*"
    # First run stops after two files; the second resumes from the checkpoint.
    q = S.start_bill_stream(spark, source, outlets, state, files_per_trigger=1, available_now=False, interval="1 second")
    while len([b for b in q.recentProgress if b["numInputRows"] > 0]) < 2:
        q.awaitTermination(2)
    q.stop()
    S.start_bill_stream(spark, source, outlets, state).awaitTermination()

    cols = ["outlet_id", "biz_date", "orders", "revenue"]
    _close(_rows(S.daily_view(spark, state), cols), _rows(_batch_daily(spark, root), cols))

    monthly = S.monthly_view(spark, state)
    by_month = _batch_daily(spark, root).groupBy("outlet_id", F.trunc("biz_date", "month").alias("month")).agg(
        F.sum("orders").alias("total_orders")
    )
    assert _rows(monthly, ["outlet_id", "month", "total_orders"]) == _rows(by_month, ["outlet_id", "month", "total_orders"])


def _later(bills, days):
    """The same bills as a batch that arrived ``days`` after the first."""
    copies = S.bill_copies(bills)
    moved = F.transform("copies", lambda x: x.withField("arrived", x.arrived + F.make_interval(days=F.lit(days))))
    return copies.withColumn("copies", moved)


def test_monthly_guests_equal_the_batch_job_and_a_replay_changes_nothing(spark, root):
    outlets = read_table(spark, root, "outlets")
    state = S.BillStreamState(tempfile.mkdtemp(prefix="bill-state-"))
    bills = read_table(spark, root, "bills")
    cols = ["outlet_id", "month", "total_orders", "guests", "revenue"]
    S.merge_batch(S.bill_copies(bills), state, outlets, 0)
    first = _rows(S.monthly_view(spark, state), cols)
    S.merge_batch(S.bill_copies(bills), state, outlets, 0)
    _close(_rows(S.monthly_view(spark, state), cols), first)
    guests = (
        demand.run_clean_bills(spark, root).where((F.col("status") == "PAID") & F.col("guest_id").isNotNull())
        .groupBy("outlet_id", F.trunc("biz_date", "month").alias("month")).agg(F.countDistinct("guest_id").alias("g"))
    )
    expected = {(r["outlet_id"], r["month"]): r["g"] for r in guests.collect()}
    for r in S.monthly_view(spark, state).collect():
        assert r["guests"] == expected.get((r["outlet_id"], r["month"]), 0)


def test_bill_voided_months_later_no_longer_counts(spark):
    # Bills made up for the test.
    schema = SCHEMAS["bills"]
    bill = lambda number, guest, status, sent: (number, 1, guest, dt.datetime(2024, 1, 5, 12), "takeaway", status, None, 9.0, 0.0, 1.0, 10.0, "cash", None, sent)
    sent = dt.datetime(2024, 1, 5, 13)
    first = spark.createDataFrame([bill(1, 7, "PAID", sent), bill(2, 7, "PAID", sent), bill(3, 8, "PAID", sent)], schema)
    voided = spark.createDataFrame([bill(3, 8, "VOID", dt.datetime(2024, 6, 1))], schema)
    outlets = spark.createDataFrame([(1,)], "outlet_id long")
    state = S.BillStreamState(tempfile.mkdtemp(prefix="bill-state-"))
    S.merge_batch(S.bill_copies(first), state, outlets, 0)
    assert [tuple(r) for r in S.monthly_view(spark, state).collect()] == [(1, dt.date(2024, 1, 1), 3, 30.0, 2)]
    both = S.bill_copies(first).unionByName(_later(voided, 140)).groupBy("bill_id").agg(F.flatten(F.collect_list("copies")).alias("copies"))
    for _ in range(2):  # the second time as a replay after a failure
        S.merge_batch(both.where("bill_id = 3"), state, outlets, 1)
        assert [tuple(r) for r in S.monthly_view(spark, state).collect()] == [(1, dt.date(2024, 1, 1), 2, 20.0, 1)]
        assert [tuple(r) for r in S.daily_view(spark, state).collect()] == [(1, dt.date(2024, 1, 5), 2, 20.0)]


def test_small_files_share_a_batch(spark, root, feed):
    state = S.BillStreamState(tempfile.mkdtemp(prefix="bill-state-"))
    query = S.start_bill_stream(spark, f"{feed}/part=*", read_table(spark, root, "outlets"), state)
    query.awaitTermination()
    assert len([b for b in query.recentProgress if b["numInputRows"] > 0]) == 1
    cols = ["outlet_id", "biz_date", "orders", "revenue"]
    _close(_rows(S.daily_view(spark, state), cols), _rows(_batch_daily(spark, root), cols))
