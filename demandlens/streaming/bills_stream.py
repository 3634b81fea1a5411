"""Keep daily and monthly paid-bill roll-ups current while bills arrive as a stream.

The bill feed is read with Structured Streaming (file source, declared schema, files in
arrival order). Keyed streaming state holds the copies of each bill, of which there are few. A
micro-batch therefore knows, for every bill it touches, which copy counted before and which
counts now (latest ``ingested_at`` wins, tied copies merged by per-column maxima - see
:mod:`demandlens.sources.bills`), however long ago the bill was first sent. The difference is
added to the roll-ups in ``foreachBatch``:

1. The daily table (paid bills and revenue per outlet-day) and the guest table (paid bills per
   outlet, month and known guest) take the differences of their keys.
2. The monthly table's touched months are set anew from those two tables.

Each write replaces only the touched months' partitions; those of the guest table are divided by
a hash of the guest, so that many tasks share a month.

Exactly-once: the stream's checkpoint records processed files, committed batches and the state.
Every row also keeps the batch that changed it last and its sums before that; a batch replayed
after a failure starts from those, so that nothing is added twice.

Scale: a batch costs what it holds and the roll-up rows of the months it touches; earlier bills
are never read again. Batches are therefore cut by size, not by file: a feed of many small files
would otherwise write the same months once for every file. The state has one entry per bill for
good, since bills are corrected even months later; RocksDB keeps it on disk.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.calendar import month_start
from demandlens.sources.bills import RESEND_COLUMNS
from demandlens.sources.storage import ensure_checkpoint_dir, shared_path
from demandlens.sources.tables import SCHEMAS, read_table, table_path

DAILY_COLUMNS = ("outlet_id", "biz_date", "orders", "revenue")
MONTHLY_COLUMNS = ("outlet_id", "month", "total_orders", "revenue", "guests")
#: Partitions that share the guests of a month.
GUEST_SHARDS = 16
#: Most bytes of bill files in a micro-batch, unless a number of files is given.
BATCH_BYTES = 4 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite(df: DataFrame, path: str, parts: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df`` (one file each)."""
    # Cut the lineage to the files about to be replaced before overwriting them.
    (
        df.checkpoint().repartition(*parts).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


class BillStreamState:
    """Folders of one streaming run: its checkpoint and the roll-up tables."""

    def __init__(self, base: str):
        self.base = base
        self.daily = f"{base}/daily"
        self.guests = f"{base}/guests"
        self.monthly = f"{base}/monthly"
        self.checkpoint = f"{base}/checkpoint"


def bill_copies(bills: DataFrame) -> DataFrame:
    """Streaming state: every bill of a micro-batch with all ``copies`` of it so far, each marked
    with the time of the batch that brought it."""
    others = [c for c in RESEND_COLUMNS if c != "bill_id"]
    copies = bills.select("bill_id", F.struct(F.current_timestamp().alias("arrived"), *others).alias("copy"))
    return copies.groupBy("bill_id").agg(F.collect_list("copy").alias("copies"))


def _winner(copies: Column) -> Column:
    """The columns that count of a bill with these copies; all null without copies."""
    latest = lambda c: F.array_max(F.transform(copies, lambda x: F.struct(x.ingested_at, x[c].alias("value")))).value
    return F.struct(*[latest(c).alias(c) for c in ("outlet_id", "guest_id", "opened_at", "status", "total_amount")])


def paid_changes(updated: DataFrame, outlets: DataFrame) -> DataFrame:
    """Bills that count since the last batch (``bills`` 1) and those that no longer do (-1).

    ``updated`` comes from :func:`bill_copies`; bills of unknown outlets are left out.
    """
    newest = F.array_max(F.transform("copies", lambda x: x.arrived))
    earlier = F.filter("copies", lambda x: x.arrived < F.col("newest"))
    versions = F.array(
        F.struct(F.lit(-1).alias("bills"), _winner(F.col("earlier")).alias("bill")),
        F.struct(F.lit(1).alias("bills"), _winner(F.col("copies")).alias("bill")),
    )
    compared = updated.withColumn("newest", newest).withColumn("earlier", earlier)
    paid = compared.select(F.explode(versions).alias("v")).select("v.bills", "v.bill.*").where("status = 'PAID'")
    return paid.join(outlets.select("outlet_id").distinct(), "outlet_id", "left_semi").select(
        "outlet_id", "guest_id", F.to_date("opened_at").alias("biz_date"), F.col("bills").cast("long"),
        (F.col("bills") * F.coalesce("total_amount", F.lit(0.0))).alias("revenue"),
    )


def add_changes(changes: DataFrame, path: str, keys: tuple[str, ...], sums: tuple[str, ...], parts: tuple[str, ...], batch: int) -> None:
    """Add the ``sums`` of ``changes`` to the rows of a table with the same ``keys``.

    ``parts`` are those keys that the table is partitioned by. Adding the changes of one batch
    again, after a failure, leaves the table as it is.
    """
    spark = changes.sparkSession
    more = changes.groupBy(*keys).agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
    old = _read_or_none(spark, path)
    if old is None:
        old = more.select(*keys, *[F.lit(0).cast(more.schema[f"more_{c}"].dataType).alias(c) for c in sums]).limit(0)
        old = old.withColumns({"batch": F.lit(-1).cast("long"), **{f"{c}_before": F.col(c) for c in sums}})
    touched = old.join(more.select(*parts).distinct(), [*parts], "left_semi")
    met = touched.join(more, [*keys], "full")
    replayed, changed = F.col("batch") == batch, F.coalesce(*[F.col(f"more_{c}") for c in sums]).isNotNull()
    start = {c: F.coalesce(F.when(replayed, F.col(f"{c}_before")).otherwise(F.col(c)), F.lit(0)) for c in sums}
    new = {c: F.when(changed, start[c] + F.col(f"more_{c}")).otherwise(F.col(c)).alias(c) for c in sums}
    before = [F.when(changed, start[c]).otherwise(F.col(f"{c}_before")).alias(f"{c}_before") for c in sums]
    mark = F.when(changed, F.lit(batch)).otherwise(F.col("batch")).cast("long").alias("batch")
    _overwrite(met.select(*keys, *new.values(), mark, *before), path, parts)


def merge_batch(updated: DataFrame, state: BillStreamState, outlets: DataFrame, batch: int) -> None:
    """Bring the roll-ups up to date with one micro-batch of :func:`bill_copies`."""
    spark = updated.sparkSession
    ensure_checkpoint_dir(spark)
    changes = paid_changes(updated, outlets).withColumn("month", month_start("biz_date")).checkpoint()
    months = [r["month"] for r in changes.select("month").distinct().collect()]  # bounded by the calendar
    if not months:
        return
    add_changes(changes.withColumnRenamed("bills", "orders"), state.daily, ("outlet_id", "biz_date", "month"), ("orders", "revenue"), ("month",), batch)
    guests = changes.where("guest_id is not null").withColumn("shard", F.pmod(F.xxhash64("guest_id"), F.lit(GUEST_SHARDS)).cast("int"))
    if not guests.isEmpty():
        add_changes(guests, state.guests, ("outlet_id", "guest_id", "month", "shard"), ("bills",), ("month", "shard"), batch)
    _refresh_months(spark, state, months)


def _refresh_months(spark: SparkSession, state: BillStreamState, months) -> None:
    """Set the touched months anew from the daily and guest tables. Every touched month keeps
    at least its rows without orders, so all its old rows are replaced."""
    daily = spark.read.parquet(state.daily).where(F.col("month").isin(months))
    monthly = daily.groupBy("outlet_id", "month").agg(
        F.sum("orders").cast("long").alias("total_orders"), F.sum("revenue").cast("double").alias("revenue")
    )
    known = _read_or_none(spark, state.guests)
    if known is None:
        counted = monthly.withColumn("guests", F.lit(0).cast("long"))
    else:
        guests = known.where(F.col("month").isin(months) & (F.col("bills") > 0)).groupBy("outlet_id", "month").agg(F.count("*").alias("guests"))
        counted = monthly.join(guests, ["outlet_id", "month"], "left").fillna(0, ["guests"])
    _overwrite(counted.select("outlet_id", "total_orders", "revenue", "guests", "month"), state.monthly, ("month",))


def start_bill_stream(
    spark: SparkSession,
    source: str,
    outlets: DataFrame,
    state: BillStreamState,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Start the streaming merge of bill files under ``source``; returns the query."""
    ensure_checkpoint_dir(spark)
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(SCHEMAS["bills"]).option(*limit).parquet(source)
    writer = bill_copies(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch: merge_batch(df, state, outlets, batch)
    ).option("checkpointLocation", state.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def daily_view(spark: SparkSession, state: BillStreamState) -> DataFrame:
    """Current daily roll-up: outlet-days with at least one paid bill."""
    return spark.read.parquet(state.daily).where(F.col("orders") > 0).select(*DAILY_COLUMNS)


def monthly_view(spark: SparkSession, state: BillStreamState) -> DataFrame:
    """Current monthly roll-up: outlet-months with at least one paid bill."""
    return spark.read.parquet(state.monthly).where(F.col("total_orders") > 0).select(*MONTHLY_COLUMNS)


def state_for(spark: SparkSession, source: str) -> BillStreamState:
    """The state folders kept for one bill source."""
    run = hashlib.sha1(source.encode()).hexdigest()[:16]
    return BillStreamState(shared_path(spark, "streams", f"bills-{run}"))


def stream_source(path: str) -> str:
    """A path the file stream source accepts: a folder as is; a single file as a glob
    matching just that file (the source lists folders or glob matches)."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def catch_up(spark: SparkSession, root: str) -> BillStreamState:
    """Process every bill file not yet committed for this source, then stop."""
    source = stream_source(table_path(root, "bills"))
    state = state_for(spark, source)
    query = start_bill_stream(spark, source, read_table(spark, root, "outlets"), state)
    query.awaitTermination()
    return state


def run_daily_demand_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid-bill counts and revenue per outlet, kept current from the bill stream."""
    return daily_view(spark, catch_up(spark, root))


def run_monthly_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid-bill counts, revenue and distinct guests per outlet from the stream."""
    return monthly_view(spark, catch_up(spark, root))
