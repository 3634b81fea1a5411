"""A refreshed monthly store equals one built anew and leaves other rows as they were."""

import os

import pytest
from pyspark.sql import functions as F

from demandlens.plans import refresh
from demandlens.plans.demand import run_monthly_feature_table
from demandlens.sources.tables import Tables

SINCE = "2024-10-01 00:00:00"


def rows(table):
    found = {}
    for r in table.collect():
        found[r["outlet_id"], r["date"]] = [round(v, 6) if isinstance(v, float) else v for v in r]
    return found


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    """Store and changes of the tables with nulls, repeated rows and late bills."""
    root, kept = os.path.join(data_dir, "odd"), {}
    build = refresh.build_store

    def remember(t):
        kept["store"] = build(t)
        kept["before"] = rows(kept["store"].read("features"))
        return kept["store"]

    refresh.build_store = remember
    try:
        kept["changes"] = refresh.run_monthly_features_refresh(spark, root, SINCE).collect()
    finally:
        refresh.build_store = build
    return root, kept


def test_refreshed_table_equals_a_full_rebuild(spark, refreshed):
    root, kept = refreshed
    after = rows(kept["store"].read("features").select(*run_monthly_feature_table(spark, root).columns))
    assert after == rows(run_monthly_feature_table(spark, root))
    listed = {(r["outlet_id"], r["date"]): r["change"] for r in kept["changes"]}
    assert {k for k in after if k not in kept["before"]} == {k for k, c in listed.items() if c == "added"}
    assert {k for k in kept["before"] if k not in after} == {k for k, c in listed.items() if c == "removed"}
    assert "changed" in listed.values()


def test_second_refresh_finds_nothing_and_writes_nothing(spark, refreshed):
    root, kept = refreshed
    versions = spark.read.parquet(f"{kept['store'].path}/features")
    written = versions.where("version = 2").select("outlet_id", "date").collect()
    assert {tuple(r) for r in written} == {(r["outlet_id"], r["date"]) for r in kept["changes"]}
    assert refresh.refresh_store(kept["store"], Tables(spark, root), SINCE).collect() == []


def test_changes_by_hand(spark):
    schema = "outlet_id long, date date, total_orders long, avg_staff double"
    day = F.to_date(F.lit("2024-01-01"))
    make = lambda r: spark.createDataFrame(r, schema.replace("date date, ", "")).withColumn("date", day)
    old = make([(1, 5, 2.0), (2, 5, 2.0), (3, 5, 2.0), (4, 5, None)])
    new = make([(1, 5, 2.0 + 1e-12), (2, 6, 2.0), (4, 5, 1.0), (5, 7, None)])
    found = refresh.table_changes(old, new).orderBy("outlet_id").collect()
    assert [(r["outlet_id"], r["change"], r["orders_before"], r["orders_after"]) for r in found] == [
        (2, "changed", 5, 6), (3, "removed", 5, None), (4, "changed", 5, 5), (5, "added", None, 7)
    ]
