"""Scalar Column helpers: normalisation, clipping, rounding, flags, ratios and labels.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for matching free-typed codes such as cities or kinds."""
    return F.lower(F.trim(col_of(c)))


def norm_channel(c: str | Column) -> Column:
    """Sales channel as ``dine_in``, ``takeaway`` or ``delivery`` from mixed spellings."""
    return F.regexp_replace(norm_key(c), "-", "_")


def norm_level(c: str | Column) -> Column:
    """Category level for one-hot column names: trimmed, lower-cased, inner spaces as ``_``."""
    return F.regexp_replace(norm_key(c), r"\s+", "_")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ``max`` and comparisons skip it."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: str | Column, lower=None, upper=None) -> Column:
    """Clamp on one or both sides; NULL stays NULL (unlike ``greatest``/``least``)."""
    c = col_of(c)
    out = c
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(out)
    return out


def round_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even (banker's rounding), as NumPy does."""
    return F.bround(col_of(c), digits)


def to_whole(c: str | Column) -> Column:
    """Half-to-even rounding to a whole number, as a long; NULL stays NULL."""
    return F.bround(col_of(c).cast("double"), 0).cast("long")


def threshold_flag(c: str | Column, above: float) -> Column:
    """1 when strictly greater than ``above``, else 0 (also for NULL)."""
    return F.when(col_of(c) > F.lit(above), 1).otherwise(0).cast("int")


def since_flag(date: str | Column, start: str | Column) -> Column:
    """1 on and after ``start``; 0 before it or when ``start`` is NULL."""
    s = col_of(start)
    return F.when(s.isNotNull() & (col_of(date) >= s), 1).otherwise(0).cast("int")


def gated_value(flag: str | Column, value: str | Column, default: float = 0.0) -> Column:
    """``value`` on rows whose flag is 1, ``default`` on other flagged-known rows, NULL when
    the flag itself is NULL (no facts for that row)."""
    f = col_of(flag)
    return (
        F.when(f == 1, col_of(value))
        .when(f.isNotNull(), F.lit(default))
        .otherwise(F.lit(None))
        .cast("double")
    )


def capped_ramp(
    date: str | Column, start: str | Column, days: float = 1500.0, cap: float = 1.6
) -> Column:
    """Adoption factor ``min(cap, 1 + max(0, days since start) / days)``; 1.0 without start."""
    n = F.datediff(col_of(date), col_of(start))
    ramp = F.least(F.lit(cap), F.lit(1.0) + F.greatest(n, F.lit(0)) / F.lit(days))
    return F.when(col_of(start).isNull(), F.lit(1.0)).otherwise(ramp).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when either is NULL or ``den`` is 0 (never raises)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def change_ratio(cur: str | Column, prev: str | Column) -> Column:
    """Fractional change ``cur / prev - 1``; NULL when ``prev`` is NULL or 0."""
    return safe_ratio(cur, prev) - F.lit(1.0)


def month_label(date: str | Column) -> Column:
    """Three-letter English month and four-digit year, e.g. ``Jul 2023``."""
    return F.date_format(col_of(date), "MMM yyyy")


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators, e.g. ``10,348``."""
    return F.format_number(col_of(c).cast("double"), 0)


def signed_thousands(c: str | Column) -> Column:
    """Like :func:`thousands`, with ``+`` before positive values; 0 has no sign."""
    c = col_of(c)
    return F.when(c > 0, F.concat(F.lit("+"), thousands(c))).otherwise(thousands(c))
