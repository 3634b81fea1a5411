"""Feature preparation: label codes, one-hot indicators, hash and time splits, and
standardisation fitted on training rows only.

Vocabularies (the distinct levels of a categorical column) are computed with a
distributed ``distinct`` and only the levels themselves reach the Spark driver, to name
the indicator columns; every level gets its column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.columns import col_of, norm_level
from demandlens.functions.hashing import hash_unit


def category_codes(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """One row per distinct non-NULL value of ``col`` with its 0-based position in
    ascending code-point order (Spark compares strings by UTF-8 bytes, i.e. by code
    point). The window runs over the distinct vocabulary only, never over fact rows."""
    vocab = df.select(col).where(F.col(col).isNotNull()).distinct()
    w = Window.orderBy(F.col(col))
    return vocab.select(col, (F.row_number().over(w) - 1).cast("int").alias(name))


def levels(df: DataFrame, col: str | Column) -> list[str]:
    """Sorted distinct non-NULL values of a column."""
    values = df.select(col_of(col).alias("v")).where(F.col("v").isNotNull()).distinct().collect()
    return sorted(r["v"] for r in values)


def one_hot_columns(value: Column, prefix: str, vocab: Sequence[str]) -> dict[str, Column]:
    """``<prefix>_<level>`` = 1 when ``value`` equals the level, else 0 (NULL gives 0)."""
    return {f"{prefix}_{v}": F.when(value == F.lit(v), 1).otherwise(0).cast("int") for v in vocab}


def one_hot(
    df: DataFrame,
    cols: Sequence[str],
    vocab: dict[str, Sequence[str]] | None = None,
    normalize=norm_level,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add one 0/1 column per level of each column in ``cols`` (every level kept).

    Values are normalised with ``normalize`` (trim, lower case, inner spaces to ``_``).
    ``vocab`` fixes the levels, e.g. those fitted on training rows; levels not in it give
    all zeros. Returns the frame and the vocabulary used.
    """
    vocab = dict(vocab or {})
    for c in cols:
        if c not in vocab:
            vocab[c] = levels(df, normalize(c))
    out = df
    for c in cols:
        out = out.withColumns(one_hot_columns(normalize(c), c, vocab[c]))
    return out, {c: list(v) for c, v in vocab.items()}


def one_hot_text(df: DataFrame) -> DataFrame:
    """Replace every text column by one 0/1 column per level; other columns stay as they are."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return one_hot(df, text)[0].drop(*text)


def hash_split(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42, name: str = "split"
) -> DataFrame:
    """Add ``u`` (seeded hash of the key in [0, 1)) and ``split`` (``test`` when
    ``u < test_share``). Repeatable and independent of partitioning and row order."""
    return df.withColumn("u", hash_unit(key, seed)).withColumn(
        name, F.when(F.col("u") < test_share, "test").otherwise("train")
    )


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row ``(feature, mean, std)`` per column from training rows: mean and
    population standard deviation of the non-NULL values; a zero std becomes 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = train.agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.when(F.col(f"{c}__std") == 0, 1.0).otherwise(F.col(f"{c}__std")).cast("double").alias("std"),
            )
            for c in cols
        ]
    )
    return row.select(F.explode(stats).alias("s")).select("s.*")


def scaling_of(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Fitted statistics as ``{feature: (mean, std)}`` - one small row per feature."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def standardize(
    df: DataFrame,
    scaling: dict[str, tuple[float, float]],
    cols: Sequence[str],
    suffix: str = "_z",
) -> DataFrame:
    """Add ``<col><suffix>`` = (x - mean) / std using fitted ``scaling`` (see
    :func:`scaling_of`). The statistics are literals in the plan, so scoring needs no
    join; NULL x gives NULL."""
    out = {}
    for c in cols:
        mean, std = scaling[c]
        if mean is None:
            out[f"{c}{suffix}"] = F.lit(None).cast("double")
        else:
            out[f"{c}{suffix}"] = ((F.col(c) - F.lit(float(mean))) / F.lit(float(std))).cast("double")
    return df.withColumns(out)
