"""What each guest will spend in the next twelve months, learned from the past twelve.

The lifetime-value network learns from real spending: features describe a guest's bills before a
cut date, the label is what the guest spent in the year after it. The fitted model then scores the
same features as of today.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.parsing import whole_days_between
from demandlens.operators import neural
from demandlens.operators.encoding import hash_split, standardize
from demandlens.plans.customer_value import load_model, train_network
from demandlens.sources.bills import clean_bills, paid_bills
from demandlens.sources.storage import fresh_path, keep_table
from demandlens.sources.tables import Tables

FEATURES = ["customer_age_days", "days_since_last_visit", "bill_count", "total_spend"]


def spending_before(bills: DataFrame, at: F.Column) -> DataFrame:
    """Per guest with a bill before ``at``: the features, and ``features_at``."""
    seen = bills.where(F.col("opened_at") < at).groupBy("guest_id").agg(
        F.min("opened_at").alias("first"), F.max("opened_at").alias("last"), F.count("*").alias("bill_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"),
    )
    return seen.select(
        "guest_id", at.alias("features_at"), whole_days_between("first", "last").alias("customer_age_days"),
        whole_days_between("last", at).alias("days_since_last_visit"), "bill_count", "total_spend",
    )


def spending_rows(bills: DataFrame, as_of: str) -> DataFrame:
    """Guests a year before ``as_of``, with what they spent since as ``actual_spend``, and guests as of
    ``as_of``, for whom it is null. ``bills`` are paid bills of known guests."""
    now = F.to_timestamp_ntz(F.lit(as_of))
    cut = now - F.expr("interval 12 months")
    later = bills.where((F.col("opened_at") >= cut) & (F.col("opened_at") < now))
    spent = later.groupBy("guest_id").agg(F.sum("total_amount").alias("spent"))
    past = spending_before(bills, cut).join(spent, "guest_id", "left")
    past = past.withColumn("actual_spend", F.coalesce("spent", F.lit(0.0))).drop("spent")
    return past.union(spending_before(bills, now).withColumn("actual_spend", F.lit(None).cast("double")))


def run_guest_future_spend(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Save the model and scaling, write and return the scored guests: those held out from
    learning at the cut date, and every guest as of ``as_of``."""
    t = Tables(spark, root)
    bills = paid_bills(clean_bills(t.bills, t.outlets)).where("guest_id is not null")
    rows = hash_split(keep_table(spending_rows(bills, as_of), "guest_spending"), "guest_id")
    run_dir = fresh_path(spark, "models", "future_spend")
    train_network(rows.where("actual_spend is not null").withColumnRenamed("actual_spend", "label"), FEATURES, run_dir)
    model, scaling = load_model(spark, run_dir)
    wanted = rows.where("actual_spend is null or split = 'test'")
    on_scaled = replace(model, features=[f"{name}_z" for name in FEATURES])
    kept = ["guest_id", "features_at", *FEATURES, "actual_spend"]
    scored = neural.predict(standardize(wanted, scaling, FEATURES), on_scaled, kept, name="predicted_spend")
    return keep_table(scored, "future_spend")
