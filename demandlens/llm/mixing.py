"""Mixing of sources to temperature-scaled weights, realised as block permutations.

A source with share p of all tokens gets a weight in proportion to p to the power of an
exponent between 0 (all sources equal) and 1 (as they are). The exponent is bisected: the
largest that reaches a wanted entropy, or the smallest that repeats no source more often
than allowed. Each source is then dealt out in hashed permutations of its documents until
its token budget is spent, evenly over blocks, so that every block holds the same mix.

Everything but the bisection over the sources' totals is DataFrame expressions. Running
sums are taken over hash ranges of a source first and within a range after, so a source
that holds a third of the corpus is spread like any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.numbering import row_key
from demandlens.sources.storage import ensure_checkpoint_dir

#: Documents of one hash range, within which one task takes the running sum.
RANGE_ROWS = 5_000


@dataclass(frozen=True)
class MixTarget:
    """What the weights must meet; without either limit the sources keep their shares.

    ``max_repeats``: passes over the smallest source when every source is passed at least
    once. ``entropy``: share (0 to 1) of the entropy of equal weights. With both, the
    repetition limit wins. ``token_budget``: tokens of the mix; None for the smallest mix
    that holds every document at least once.
    """

    max_repeats: float | None = None
    entropy: float | None = None
    token_budget: float | None = None


def word_count(text: Column) -> Column:
    """Number of white-space separated words, the token measure used where none is given."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


def mixing_weights(tokens: dict[str | None, float], exponent: float) -> dict[str | None, float]:
    """Normalised weights of sources with these token totals."""
    total = sum(tokens.values())
    powers = {source: (n / total) ** exponent for source, n in tokens.items() if n > 0}
    return {source: p / sum(powers.values()) for source, p in powers.items()}


def _share_of_full_entropy(weights: dict[str | None, float]) -> float:
    if len(weights) < 2:
        return 1.0
    return -sum(w * math.log(w) for w in weights.values()) / math.log(len(weights))


def find_exponent(tokens: dict[str | None, float], target: MixTarget) -> float:
    """Exponent that meets ``target``, bisected to 2^-40."""
    held = [n for n in tokens.values() if n > 0]

    def bisect(meets) -> float:
        """Border in [0, 1] below which ``meets`` holds."""
        low, high = 0.0, 1.0
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if meets(middle) else (low, middle)
        return low

    exponent = 1.0
    if not held:
        return exponent
    if target.entropy is not None and _share_of_full_entropy(mixing_weights(tokens, 1.0)) < target.entropy:
        exponent = bisect(lambda x: _share_of_full_entropy(mixing_weights(tokens, x)) >= target.entropy)
    if target.max_repeats is not None:
        repeats = lambda x: (max(held) / min(held)) ** (1 - x)
        least = bisect(lambda x: repeats(x) > target.max_repeats) if repeats(0) > target.max_repeats else 0.0
        exponent = max(exponent, least) if target.entropy is not None else least
    return exponent


def mix_plan(documents: DataFrame, target: MixTarget, n_tokens: Column | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """Which documents the mix holds, how often and where.

    One row per use of a document: ``doc_id``, ``source``, ``n_tokens``, ``pass_no`` (from
    0), ``block`` and ``place`` (order within the block). ``n_tokens`` is a column of
    ``documents``; words are counted where it is missing.

    A null source is a source of its own. Documents without tokens weigh nothing and join
    their source's first pass; a source with no tokens at all appears once. Repeated rows
    are documents of their own, with equal places. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = word_count(F.col("text")) if n_tokens is None else F.coalesce(n_tokens.cast("long"), F.lit(0))
    # Rows without an id are spread by their text.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    sized = documents.select(
        "doc_id", "source", F.coalesce(size, F.lit(0)).alias("n_tokens"), spread.alias("spread")
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("source_rows"))
    known = totals.collect()
    tokens = {row["source"]: float(row["source_tokens"]) for row in known}
    weights = mixing_weights(tokens, exponent := find_exponent(tokens, target))
    largest = max(tokens.values(), default=0.0)
    budget = target.token_budget or max((tokens[s] / w for s, w in weights.items()), default=0.0)
    norm = sum(n**exponent for n in tokens.values() if n > 0) or 1.0
    ranges = max(1, math.ceil(max((row["source_rows"] for row in known), default=0) / RANGE_ROWS))
    blocks = max(1, math.ceil(budget / block_tokens))

    own = F.col("source_tokens").cast("double")
    passes = F.when(own == 0, 1.0).otherwise(budget * F.pow(own, F.lit(exponent)) / norm / own)
    if target.token_budget is None:  # no rounding may cost the largest source a document
        passes = F.when(own == largest, 1.0).otherwise(F.greatest(passes, F.lit(1.0)))
    planned = totals.select(F.col("source").alias("of_source"), "source_tokens", passes.alias("passes"))
    used = (
        sized.join(planned, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("shuffled", F.xxhash64("spread", "pass_no"))
        .withColumn("hash_range", F.pmod(F.shiftright("shuffled", 20), F.lit(ranges)).cast("int"))
    )
    earlier = Window.partitionBy("source", "pass_no").orderBy("hash_range").rowsBetween(Window.unboundedPreceding, -1)
    range_starts = (
        used.groupBy("source", "pass_no", "hash_range")
        .agg(F.sum("n_tokens").alias("range_tokens"))
        .select(
            F.col("source").alias("at_source"),
            F.col("pass_no").alias("at_pass"),
            F.col("hash_range").alias("at_range"),
            F.coalesce(F.sum("range_tokens").over(earlier), F.lit(0)).alias("range_start"),
        )
    )
    within = (
        Window.partitionBy("source", "pass_no", "hash_range")
        .orderBy("shuffled", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    placed = used.withColumn("before", before).join(
        range_starts,
        F.col("source").eqNullSafe(F.col("at_source"))
        & (F.col("pass_no") == F.col("at_pass"))
        & (F.col("hash_range") == F.col("at_range")),
    )
    done = F.col("pass_no") + F.when(own > 0, (F.col("range_start") + F.col("before")) / own).otherwise(0.0)
    whole = F.col("pass_no") + 1 <= F.col("passes")
    return (
        placed.withColumn("done", done)
        .where(whole | (F.col("done") < F.col("passes")))
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "pass_no",
            F.least(F.floor(F.col("done") / F.col("passes") * blocks), F.lit(blocks - 1)).alias("block"),
            F.xxhash64("shuffled", F.lit(blocks)).alias("place"),
        )
    )


def mix_sources(documents: DataFrame, target: MixTarget, block_tokens: int = 1_000_000) -> DataFrame:
    """``documents`` as the mix holds them: rows repeated by pass and lying in block order.

    Rows are told apart by their content, so ids may repeat or be null. Equal rows are all
    used equally often. The columns are those of ``documents``.
    """
    key = row_key(documents)[0]
    plan = mix_plan(documents.select(key.alias("doc_id"), "source", "text"), target, block_tokens=block_tokens)
    uses = plan.groupBy(F.col("doc_id").alias("row_hash"), "pass_no").agg(F.min(F.struct("block", "place")).alias("at"))
    rows = documents.select(key, F.struct(*[F.col(c) for c in documents.columns]).alias("row"))
    ordered = rows.join(uses, "row_hash").repartition("at.block").sortWithinPartitions("at")
    return ordered.select("row.*")
