"""Window operators over keyed, ordered series (daily or monthly).

Every operator takes explicit ``keys`` and ``order`` arguments: position in a series is
defined by the order column, never by storage order. All frames count rows, so run
them on gap-free series (see :mod:`demandlens.operators.spine`). Columns computed over
the same window spec in one ``select`` share a single exchange and sort.

Windows are partitioned by the series key after aggregation to days or months, so a
partition holds one calendar's worth of rows no matter how many transactions the key
has: a hot outlet costs no more here than a quiet one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.columns import change_ratio


def series_window(keys: Sequence[str], order: str, descending: bool = False):
    o = F.col(order).desc() if descending else F.col(order)
    return Window.partitionBy(*keys).orderBy(o)


def lag_columns(
    value: str, lags: Iterable[int], keys: Sequence[str], order: str, names: Sequence[str]
) -> dict[str, Column]:
    """``value`` ``n`` rows earlier within the key, NULL for the first ``n`` rows."""
    w = series_window(keys, order)
    return {name: F.lag(value, n).over(w) for n, name in zip(lags, names)}


def trailing_mean_column(value: str, n: int, keys: Sequence[str], order: str) -> Column:
    """Mean of the ``n`` rows before the current one; NULL unless all ``n`` exist and are
    non-NULL."""
    frame = series_window(keys, order).rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame)).cast("double")


def trailing_std_column(value: str, n: int, keys: Sequence[str], order: str) -> Column:
    """Sample standard deviation of the ``n`` rows before the current one, same guard."""
    frame = series_window(keys, order).rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, F.stddev_samp(value).over(frame)).cast(
        "double"
    )


def pct_change_column(value: str, keys: Sequence[str], order: str) -> Column:
    """``value / previous - 1``; NULL for the first row, NULL inputs and a previous 0."""
    return change_ratio(F.col(value), F.lag(value, 1).over(series_window(keys, order)))


def order_series(df: DataFrame, keys: Sequence[str], order: str, name="row_index") -> DataFrame:
    """Number rows within each key from 0 in ``order``."""
    return df.withColumn(
        name, (F.row_number().over(series_window(keys, order)) - 1).cast("long")
    )


def latest_values(
    df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 3
) -> DataFrame:
    """Per key: the latest ``order`` value (``last_<order>``) and the last ``n`` values.

    Returns ``keys..., last_month, last_1 .. last_n`` (``last_k`` NULL when the key has
    fewer than ``k`` rows).
    """
    ranked = df.withColumn("__rn", F.row_number().over(series_window(keys, order, True)))
    return ranked.groupBy(*keys).agg(
        F.max(order).alias("last_month"),
        *[F.max(F.when(F.col("__rn") == k, F.col(value))).alias(f"last_{k}") for k in range(1, n + 1)],
    )


def latest_same_month(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str = "lag_12_next"
) -> DataFrame:
    """Per key: ``next_month`` (first day of the month after the latest ``order``) and the
    most recent ``value`` in the same calendar month as ``next_month`` - next period's
    12-month lag."""
    latest = F.max(order).over(Window.partitionBy(*keys))
    marked = df.withColumn("__next", F.add_months(F.trunc(latest, "month"), 1))
    same = F.month(F.col(order)) == F.month(F.col("__next"))
    return marked.groupBy(*keys).agg(
        F.max("__next").alias("next_month"),
        F.max_by(F.when(same, F.col(value)), F.when(same, F.col(order))).alias(name),
    )


def tail_means(
    df: DataFrame, keys: Sequence[str], order: str, value: str, sizes: Sequence[int] = (3, 6)
) -> DataFrame:
    """Per key: mean of the latest ``n`` non-NULL values for each ``n`` in ``sizes``
    (``mean_last_<n>``), the latest included; fewer rows give the mean of those present."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).isNull(), F.col(order).desc())
    ranked = df.withColumn("__rn", F.row_number().over(w))
    return ranked.groupBy(*keys).agg(
        *[
            F.avg(F.when(F.col("__rn") <= n, F.col(value))).cast("double").alias(f"mean_last_{n}")
            for n in sizes
        ]
    )


def months_earlier(keys: Sequence[str], month: str, value: str, months: int = 12) -> Column:
    """Window column: ``value`` of the same key exactly ``months`` calendar months before
    this row's ``month`` (NULL when that month has no row). A range frame over a month
    index replaces a self-join, so the aggregate it reads is computed once."""
    index = F.year(month) * 12 + F.month(month)
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-months, -months)
    return F.max(value).over(w)


def history_summary(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n_latest: int = 3,
    tail_sizes: Sequence[int] = (3, 6),
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per key with what :func:`latest_values`, :func:`latest_same_month` and
    :func:`tail_means` return, plus the latest row's ``carried`` columns - from one
    shuffle of ``df`` by key and one aggregate, instead of one plan per summary."""
    by_key = Window.partitionBy(*keys)
    latest = F.max(order).over(by_key)
    ranked = df.select(
        *keys, order, value, *carried,
        F.row_number().over(series_window(keys, order, True)).alias("__rn"),
        F.row_number().over(by_key.orderBy(F.col(value).isNull(), F.col(order).desc())).alias("__rt"),
        F.add_months(F.trunc(latest, "month"), 1).alias("__next"),
    )
    same = F.month(F.col(order)) == F.month(F.col("__next"))
    return ranked.groupBy(*keys).agg(
        F.max(order).alias("last_month"),
        *[F.max(F.when(F.col("__rn") == k, F.col(value))).alias(f"last_{k}") for k in range(1, n_latest + 1)],
        F.max("__next").alias("next_month"),
        F.max_by(F.when(same, F.col(value)), F.when(same, F.col(order))).alias("lag_12_next"),
        *[F.avg(F.when(F.col("__rt") <= n, F.col(value))).cast("double").alias(f"mean_last_{n}") for n in tail_sizes],
        *[F.max_by(c, order).alias(c) for c in carried],
    )


def first_last(
    df: DataFrame, group: Sequence[str], order: str, value: str
) -> tuple[Column, Column]:
    """Aggregate columns: first and last non-NULL ``value`` of a group in ``order``.

    ``min_by``/``max_by`` with a NULL ordering for NULL values, so results do not depend
    on the arbitrary row order that ``first``/``last`` would see after a shuffle.
    """
    v = F.col(value)
    key = F.when(v.isNotNull(), F.col(order))
    return F.min_by(v, key), F.max_by(v, key)
