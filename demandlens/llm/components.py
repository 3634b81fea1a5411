"""Connected components of a graph held as a DataFrame of links.

Alternates the large-star and small-star steps (Kiveris et al., 2014): each round links
every vertex to the smallest vertex it can see, and a logarithmic number of rounds leaves
one star per component. Links stay distributed; the driver sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.storage import ensure_checkpoint_dir


def _directed_to_minimum(arcs: DataFrame) -> DataFrame:
    """``arcs`` (u, v) with the smallest of u and all its v as ``m``."""
    lowest = arcs.groupBy("u").agg(F.min("v").alias("m"))
    return arcs.join(lowest.select("u", F.least("u", "m").alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    arcs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    return _directed_to_minimum(arcs).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = _directed_to_minimum(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    star = down.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return star.union(down.select("u", "m")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every linked vertex.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, loops and nulls do not
    matter. Returns ``vertex`` and ``component`` for each vertex with a link to another
    one; a component's smallest vertex maps to itself. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = _small_star(_large_star(links)).checkpoint()
    members = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
