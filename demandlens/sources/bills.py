"""Bill cleaning: one row per bill from a till feed with re-sends and unknown outlets.

Tills re-send bills. The copy with the greatest ``ingested_at`` wins; copies tied on that
time are merged column by column, each column taking its largest non-NULL value (they
usually differ only by a missing ``total_amount``). Bills of outlets that are not in the
outlet table are set aside in a quarantine table instead of being dropped silently.

Scale: resolving re-sends is one aggregation keyed by ``bill_id``. Every aggregate is a
``max`` over ``struct(ingested_at, column)``; struct buffers make Spark aggregate by
sorting, and since almost every bill id occurs once a map-side pre-aggregation would
sort every row without shrinking anything. The rows are therefore hash-partitioned by
``bill_id`` first, so the plan is one shuffle, one sort per reduce partition and one
streaming pass (instead of a sort on both sides of the shuffle). The outlet check
is a semi join against the small outlet dimension, which Spark broadcasts once its size
estimate is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.columns import norm_channel

# Columns a cleaned bill carries downstream.
RESEND_COLUMNS = (
    "bill_id",
    "outlet_id",
    "guest_id",
    "opened_at",
    "channel",
    "status",
    "total_amount",
    "ingested_at",
)

CLEAN_BILL_COLUMNS = (
    "bill_id",
    "outlet_id",
    "guest_id",
    "opened_at",
    "biz_date",
    "channel",
    "status",
    "total_amount",
    "ingested_at",
)


def resolve_resends(
    bills: DataFrame, key: str = "bill_id", version: str = "ingested_at"
) -> DataFrame:
    """One row per ``key``: the latest ``version``; ties merged by per-column maxima.

    ``max(struct(version, c))`` picks the largest ``c`` among the rows with the greatest
    ``version``. NULL sorts below every value inside a struct, so a NULL survives only
    when every tied copy has it.
    """
    others = [c for c in bills.columns if c not in (key, version)]
    aggs = [F.max(version).alias(version)] + [
        F.max(F.struct(F.col(version).alias("v"), F.col(c).alias("x"))).getField("x").alias(c)
        for c in others
    ]
    return bills.repartition(key).groupBy(key).agg(*aggs).select(key, *others, version)


def shape_bills(latest: DataFrame) -> DataFrame:
    """Add the business date and the normalised channel, in the cleaned column order."""
    return latest.select(
        "bill_id",
        "outlet_id",
        "guest_id",
        "opened_at",
        F.to_date("opened_at").alias("biz_date"),
        norm_channel("channel").alias("channel"),
        "status",
        "total_amount",
        "ingested_at",
    )


def resolved_bills(bills: DataFrame) -> DataFrame:
    """Every bill once, re-sends resolved, with business date and normalised channel."""
    return shape_bills(resolve_resends(bills.select(*RESEND_COLUMNS)))


def clean_bills_split(bills: DataFrame, outlets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: resolved bills of known outlets, and those of unknown ones."""
    shaped = resolved_bills(bills)
    known = outlets.select("outlet_id")
    clean = shaped.join(known, "outlet_id", "left_semi").select(*CLEAN_BILL_COLUMNS)
    quarantine = shaped.join(known, "outlet_id", "left_anti").select(*CLEAN_BILL_COLUMNS)
    return clean, quarantine


def clean_bills(bills: DataFrame, outlets: DataFrame) -> DataFrame:
    """Resolved bills of known outlets (see :func:`clean_bills_split`)."""
    return clean_bills_split(bills, outlets)[0]


def paid_bills(clean: DataFrame) -> DataFrame:
    """Cleaned bills whose final status is ``PAID``."""
    return clean.where(F.col("status") == "PAID")
