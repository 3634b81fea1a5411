"""Reports on bills against values worked out by hand. All rows are made up for the tests."""

import os
from datetime import date, datetime

import pytest

from demandlens.operators.encoding import one_hot_text
from demandlens.plans.demand import run_clean_bills
from demandlens.plans.items import accuracy, pair_affinity
from demandlens.plans.profiles import late_restatement
from demandlens.sources.tables import SCHEMAS


def _bills(spark, rows):
    """Bills from (bill_id, outlet_id, guest_id, opened_at, channel, status, ingested_at)."""
    full = [(b, o, g, at, c, s, 2, 10.0, 0.0, 1.0, 11.0, "cash", None, seen) for b, o, g, at, c, s, seen in rows]
    return spark.createDataFrame(full, SCHEMAS["bills"])


@pytest.fixture(scope="module")
def outlets(spark):
    return spark.createDataFrame([(1, "A", "X", "Y", date(2020, 1, 1), 20, None, None)], SCHEMAS["outlets"])


def test_bill_voided_after_month_end_counts_at_close_only(spark, outlets):
    day = datetime(2023, 1, 30, 12)
    rows = [
        (1, 1, None, day, "dine_in", "PAID", day),
        (1, 1, None, day, "dine_in", "VOID", datetime(2023, 2, 3)),
        (2, 1, None, day, "dine_in", "PAID", datetime(2023, 2, 8)),  # just too late for the 7-day count
        (2, 1, None, day, "dine_in", "PAID", datetime(2023, 2, 8)),
        (3, 1, None, day, "dine_in", "PAID", day),
        (4, 9, None, day, "dine_in", "PAID", day),  # no such outlet
    ]
    got = late_restatement(_bills(spark, rows), outlets).collect()
    assert [tuple(r) for r in got] == [(1, date(2023, 1, 1), 2, 1, 2, 2, 0, 1.0)]


def test_bill_moved_to_another_month_leaves_its_first_one(spark, outlets):
    rows = [
        (1, 1, None, datetime(2023, 1, 31, 23), "dine_in", "PAID", datetime(2023, 1, 31, 23)),
        (1, 1, None, datetime(2023, 2, 1, 1), "dine_in", "PAID", datetime(2023, 2, 2)),
    ]
    got = late_restatement(_bills(spark, rows), outlets).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [
        (date(2023, 1, 1), 1, 0, 0, 0, -1, None),
        (date(2023, 2, 1), 1, 1, 1, 1, 0, 1.0),
    ]


def test_items_on_the_same_bills(spark):
    lines = [(1, "A", 1), (1, "B", 1), (2, "B", 3), (2, "A", 1), (2, "A", 2), (2, "C", 1), (3, "A", 1), (4, "C", 1), (4, "B", 0)]
    got = pair_affinity(spark.createDataFrame(lines, "bill_id long, item_code string, quantity int"))
    rows = {(r["item_a"], r["item_b"]): tuple(r)[2:] for r in got.collect()}
    assert set(rows) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert rows["A", "B"] == pytest.approx((2, 3, 2, 2 / 3, 1.0, 4 / 3))


def test_no_bill_gives_no_pair(spark):
    assert pair_affinity(spark.createDataFrame([], "bill_id long, item_code string, quantity int")).count() == 0


def test_accuracy_with_and_without_items(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 0)], "item_code string, correct int")
    assert tuple(accuracy(rows).first()) == (2, 1, 0.5)
    assert tuple(accuracy(rows.limit(0)).first()) == (0, 0, None)


def test_every_text_column_is_encoded(spark):
    rows = spark.createDataFrame([("Main Course", "x", 3), (None, "y", 4)], "category string, code string, sold int")
    got = one_hot_text(rows).orderBy("sold")
    assert got.columns == ["sold", "category_main_course", "code_x", "code_y"]
    assert [tuple(r) for r in got.collect()] == [(3, 1, 1, 0), (4, 0, 0, 1)]


def test_results_of_two_calls_stay_readable(spark, data_dir):
    first = run_clean_bills(spark, os.path.join(data_dir, "sf0.001"))
    second = run_clean_bills(spark, os.path.join(data_dir, "odd"))
    assert first.count() > 0 and second.count() > 0
