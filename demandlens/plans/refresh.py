"""Keep the stored monthly feature table up to date with late, re-sent and new bills.

The store holds versions: a refresh appends the outlet-months that changed, and readers take each
one's latest version, so rows that no bill touched are never written again. What a refresh reads
follows from its bills: the outlet-months of all their copies, the bills of those months, and the
stored roll-up of the same outlets, because a month's lags and trailing means look back up to a
year.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from types import SimpleNamespace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import month_start
from demandlens.operators.rollup import monthly_rollup
from demandlens.plans.demand import (
    LABEL,
    MONTHLY_FEATURE_COLUMNS,
    complete_months,
    daily_feature_table,
    demand_days,
    enriched_days,
)
from demandlens.sources.bills import clean_bills
from demandlens.sources.storage import fresh_path, keep_table
from demandlens.sources.tables import SCHEMAS, Tables

KEYS = ["outlet_id", "date"]
#: Doubles that differ by less, relative to their size, are the same value summed in another order.
ROUNDING = 1e-9


class MonthlyStore:
    """The monthly roll-up and the feature table below one folder, as versions of their rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _versions(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Current rows of ``rollup`` or ``features``."""
        latest = Window.partitionBy(*KEYS).orderBy(F.desc("version"))
        rows = self._versions(name).withColumn("age", F.row_number().over(latest))
        return rows.where("age = 1 and not removed").drop("age", "version", "removed")

    def append(self, name: str, rows: DataFrame, removed: str = "false") -> None:
        """Add a version of ``rows``; those for which the condition ``removed`` holds are gone from then on."""
        try:
            version = self._versions(name).agg(F.max("version")).first()[0] or 0
        except AnalysisException:
            version = 0
        marked = rows.withColumns({"removed": F.expr(removed), "version": F.lit(version + 1)})
        marked.drop("change").write.mode("append").parquet(f"{self.path}/{name}")


def build_store(t: Tables) -> MonthlyStore:
    """A new store with the monthly tables of all bills."""
    store = MonthlyStore(t.spark, fresh_path(t.spark, "tables", "monthly_store"))
    store.append("rollup", monthly_rollup(daily_feature_table(t)))
    store.append("features", complete_months(store.read("rollup")))
    return store


def touched_months(bills: DataFrame, since: str) -> DataFrame:
    """Outlet-months that hold a copy of a bill of which a row arrived from ``since`` on."""
    arrived = bills.where(F.col("ingested_at") >= F.to_timestamp_ntz(F.lit(since))).select("bill_id").distinct()
    copies = bills.join(arrived, "bill_id", "left_semi")
    return copies.select("outlet_id", month_start(F.to_date("opened_at")).alias("date")).distinct()


def rebuilt_months(t: Tables, months: DataFrame) -> DataFrame:
    """Monthly roll-up of the given outlet-months alone."""
    dated = t.bills.select("bill_id", "outlet_id", month_start(F.to_date("opened_at")).alias("date"))
    concerned = dated.join(months, KEYS, "left_semi").select("bill_id").distinct()
    clean = clean_bills(t.bills.join(concerned, "bill_id", "left_semi"), t.outlets)
    days = demand_days(clean, t.outlets).withColumn("date", month_start("biz_date"))
    return monthly_rollup(enriched_days(days.join(months, KEYS, "left_semi").drop("date"), t))


def _differs(column: str, kind: str) -> F.Column:
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    near = F.abs(old - new) <= ROUNDING * F.greatest(F.abs(old), F.abs(new))
    return ~F.coalesce(near, old.isNull() & new.isNull())


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two feature tables that differ: the keys, ``change`` (added, removed or changed),
    ``orders_before``, ``orders_after`` and the new row as ``row``."""
    differs = reduce(or_, [_differs(c, kind) for c, kind in old.dtypes if c not in KEYS])
    change = F.when(F.col("old.outlet_id").isNull(), "added").when(F.col("new.outlet_id").isNull(), "removed")
    met = old.alias("old").join(new.alias("new"), KEYS, "full").withColumn("change", change.when(differs, "changed"))
    values = F.struct(*[F.col(f"new.{c}").alias(c) for c in old.columns if c not in KEYS]).alias("row")
    return met.where("change is not null").select(
        *KEYS, "change", F.col(f"old.{LABEL}").alias("orders_before"), F.col(f"new.{LABEL}").alias("orders_after"), values
    )


def refresh_store(store: MonthlyStore, t: Tables, since: str) -> DataFrame:
    """Bring the store up to date with bill rows that arrived from ``since`` on; returns the
    feature rows that changed, with the orders before and after."""
    months = keep_table(touched_months(t.bills, since), "touched_months")
    store.append("rollup", rebuilt_months(t, months))
    outlets = months.select("outlet_id").distinct()
    new = complete_months(store.read("rollup").join(outlets, "outlet_id", "left_semi"))
    old = store.read("features").join(outlets, "outlet_id", "left_semi")
    changes = keep_table(table_changes(old.select(*MONTHLY_FEATURE_COLUMNS), new), "monthly_changes")
    rows = changes.select(*KEYS, "row.*", "change").select(*MONTHLY_FEATURE_COLUMNS, "change")
    store.append("features", rows, removed="change = 'removed'")
    return changes.drop("row")


def run_monthly_features_refresh(spark: SparkSession, root: str, since: str = "2024-10-01 00:00:00") -> DataFrame:
    """Store the feature table as it was before ``since``, refresh it and list what changed."""
    t = Tables(spark, root)
    tables = {name: getattr(t, name) for name in SCHEMAS}
    tables["bills"] = t.bills.where(F.col("ingested_at") < F.to_timestamp_ntz(F.lit(since)))
    return refresh_store(build_store(SimpleNamespace(spark=spark, **tables)), t, since)
