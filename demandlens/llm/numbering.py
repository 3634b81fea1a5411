"""Keys for rows without a unique id, and consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.sources.storage import ensure_checkpoint_dir


def row_key(rows: DataFrame) -> list[Column]:
    """``row_hash`` and ``row_check``: 128 bits that only rows of equal content share."""
    columns = [F.col(c) for c in rows.columns]
    # A null leaves a hash as it is, so which columns are null counts as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    return [F.xxhash64(nulls, *columns).alias("row_hash"), F.xxhash64(F.lit(1), *columns, nulls).alias("row_check")]


def number_rows(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within ``group``, and ``members``, the group's size.

    Rows are dealt over the tasks by ranges of ``group`` and ``order``, so no task has to hold
    a whole group; only the row count of each task and group is summed up afterwards. Equal
    rows are told apart by where they are stored. ``group`` must not be null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stored = rows.withColumn("stored_at", F.monotonically_increasing_id())
    keys = [F.col(group), *order, F.col("stored_at")]
    laid = (
        stored.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("stored_at", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("stored_at", 33))
        .checkpoint()
    )
    runs = laid.groupBy("task", group).agg(F.min("stored_at").alias("first_at"), F.count("*").alias("rows_here"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "task",
        group,
        (F.coalesce(F.sum("rows_here").over(earlier), F.lit(0)) - F.col("first_at")).alias("shift"),
        F.sum("rows_here").over(Window.partitionBy(group)).alias("members"),
    )
    placed = laid.join(runs, ["task", group]).withColumn("place", F.col("stored_at") + F.col("shift"))
    return placed.select(*rows.columns, "place", "members")
