"""Calendar expressions: parts, flags, seasons, trends and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.columns import col_of

# Season of each calendar month: (name, code, months). March to May is Summer,
# June to September Monsoon, October and November Post-Monsoon, the rest Winter.
SEASONS = (
    ("Summer", 0, (3, 4, 5)),
    ("Monsoon", 1, (6, 7, 8, 9)),
    ("Post-Monsoon", 2, (10, 11)),
    ("Winter", 3, (12, 1, 2)),
)

# English weekday names, Monday first (weekday 0).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def calendar_part_columns(date: str | Column) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0), ISO week and quarter of a date."""
    d = col_of(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": F.weekday(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    }


def calendar_flag_columns(date: str | Column) -> dict[str, Column]:
    """0/1 flags for weekend (Saturday, Sunday), first and last day of the month."""
    d = col_of(date)
    return {
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
    }


def _season_expr(month: Column, pick: int) -> Column:
    out = None
    for entry in SEASONS:
        value = F.lit(entry[pick])
        out = (
            F.when(month.isin(*entry[2]), value)
            if out is None
            else out.when(month.isin(*entry[2]), value)
        )
    return out


def season_name(date: str | Column) -> Column:
    return _season_expr(F.month(col_of(date)), 0)


def season_code(date: str | Column) -> Column:
    return _season_expr(F.month(col_of(date)), 1).cast("int")


def day_name(weekday: str | Column) -> Column:
    """English day name of a Monday-based weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), col_of(weekday) + 1)


def year_trend(
    date: str | Column, base_year: int = 2020, slope: float = 0.05, intercept: float = 1.0
) -> Column:
    """Linear (not compounded) yearly factor ``intercept + slope * (year - base_year)``."""
    return (F.lit(intercept) + F.lit(slope) * (F.year(col_of(date)) - F.lit(base_year))).cast(
        "double"
    )


def month_start(date: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col_of(date), "month")


def days_in_month(date: str | Column) -> Column:
    """Number of days (28 to 31) in the date's month."""
    return F.dayofmonth(F.last_day(col_of(date)))
