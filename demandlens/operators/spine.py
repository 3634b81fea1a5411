"""Gap-free date spines: one row per key and day, so that lags and trailing windows count
days rather than stored rows.

A spine is generated from a small key table (outlets, items) with ``sequence`` and
``explode``; no fact rows are touched. Measures are then attached with a left join of a
pre-aggregated table keyed by (key, day), and counts are zero-filled while averages stay
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.columns import col_of


def date_spine(
    keys: DataFrame,
    start: str | Column,
    end: str | Column,
    name: str = "biz_date",
    step: str | None = None,
) -> DataFrame:
    """Every row of ``keys`` repeated once per date from ``start`` to ``end``, both included.

    ``start`` and ``end`` are date columns (or literals) evaluated per key row. A key whose
    start is after its end gets no rows. ``step`` is an interval such as ``'1 month'``.
    """
    s, e = col_of(start), col_of(end)
    seq = F.sequence(s, e) if step is None else F.sequence(s, e, F.expr(f"interval {step}"))
    return keys.select(*keys.columns, F.explode(F.when(s <= e, seq)).alias(name))
