"""Seeded, partition-independent hashing for repeatable splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.columns import col_of


def hash_unit(key: str | Column, seed: int = 42) -> Column:
    """A number in [0, 1) derived from ``md5('<seed>:<key>')``.

    The first 13 hex digits (52 bits) of the digest, read as an integer, divided by
    2^52. The value depends only on the seed and the key, never on partitioning or row
    order, so a split built on it is the same on every run and every cluster size.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return (h.cast("double") / F.lit(float(2**52))).cast("double")
