"""Where jobs keep what they write: exported tables, saved models and stream state.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``,
so files survive the loss of any executor and every node sees them. Only when the
session names no such folder (a local run or a test) does this module make one with
``tempfile.mkdtemp`` and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        current = sc.getCheckpointDir()
        if current:
            _LOCAL_ROOTS[key] = current.rstrip("/")
        else:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that every node of the cluster can reach")
            local = tempfile.mkdtemp(prefix="demandlens-")
            sc.setCheckpointDir(local)
            _LOCAL_ROOTS[key] = local
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns the shared root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below this library's folder inside the shared root."""
    return "/".join([shared_root(spark), "demandlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A shared path that no earlier run has used, so results of earlier runs stay readable."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own below ``tables/<name>`` and return it as written."""
    path = fresh_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_mark(df: DataFrame, cols: Sequence[str]) -> str:
    """A short text that stands for the rows of ``df`` in any order.

    Doubles count to 4 decimals: sums of the same values may differ in their last bits.
    """
    values = [F.round(c, 4) if df.schema[c].dataType.typeName() == "double" else F.col(c) for c in cols]
    total = F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(total, F.lit(0)).cast("string").alias("total")).first()
    return f"{row['n']}_{row['total']}"
