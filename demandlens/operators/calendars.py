"""Calendar joins: event flags, event windows and interval levels for keyed days.

Each calendar row applies chain-wide (``city`` NULL) or to one city (matched after
trimming, case ignored). Instead of a join with an ``OR`` condition, which Spark can only
run as a nested loop, every calendar is reduced to one row per (city, date) and joined
twice with plain equi-joins: once on the date for chain-wide rows and once on
(city, date) for local rows. Reduced calendars are bounded by cities x days, never by
transactions, so Spark can broadcast them under its size check.

Band conditions (a festival +/- two days) and closed ranges (restrictions) are expanded
into the days they cover with ``sequence``/``explode`` before the reduction, turning the
range join into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.columns import norm_key

# Event kinds recognised after trimming and lower-casing, and their flag columns.
EVENT_KINDS = (("festival", "is_festival_day"), ("public_holiday", "is_public_holiday"))


def _apply_by_city(
    days: DataFrame,
    reduced: DataFrame,
    values: list[str],
    city: str,
    date: str,
) -> DataFrame:
    """Join a (city_key, day, values...) calendar to ``days`` on chain-wide and local rows.

    Adds ``<v>__chain`` and ``<v>__local`` for every value column.
    """
    chain = reduced.where(F.col("city_key").isNull()).select(
        F.col("day").alias("__chain_day"), *[F.col(v).alias(f"{v}__chain") for v in values]
    )
    local = reduced.where(F.col("city_key").isNotNull()).select(
        F.col("city_key").alias("__local_city"),
        F.col("day").alias("__local_day"),
        *[F.col(v).alias(f"{v}__local") for v in values],
    )
    out = days.join(chain, F.col(date) == F.col("__chain_day"), "left")
    out = out.join(
        local,
        (F.col(city) == F.col("__local_city")) & (F.col(date) == F.col("__local_day")),
        "left",
    )
    return out.drop("__chain_day", "__local_city", "__local_day")


def normalized_events(events: DataFrame) -> DataFrame:
    """Events as (city_key, day, kind) with trimmed, lower-cased city and kind."""
    return events.select(
        norm_key("city").alias("city_key"),
        F.col("event_date").alias("day"),
        norm_key("kind").alias("kind"),
    )


def event_flags(
    days: DataFrame, events: DataFrame, city: str = "city_key", date: str = "biz_date"
) -> DataFrame:
    """Add one 0/1 column per event kind; a date can carry both kinds.

    ``days`` must hold a normalised city column (see :func:`demandlens.functions.columns.
    norm_key`) and a date column. Repeated event rows change nothing.
    """
    ev = normalized_events(events)
    reduced = ev.groupBy("city_key", "day").agg(
        *[F.max((F.col("kind") == kind).cast("int")).alias(flag) for kind, flag in EVENT_KINDS]
    )
    flags = [flag for _, flag in EVENT_KINDS]
    out = _apply_by_city(days, reduced, flags, city, date)
    return out.withColumns(
        {
            flag: F.greatest(
                F.coalesce(F.col(f"{flag}__chain"), F.lit(0)),
                F.coalesce(F.col(f"{flag}__local"), F.lit(0)),
            ).cast("int")
            for flag in flags
        }
    ).drop(*[f"{f}__chain" for f in flags], *[f"{f}__local" for f in flags])


def event_window(
    days: DataFrame,
    events: DataFrame,
    kind: str = "festival",
    before: int = 2,
    after: int = 2,
    city: str = "city_key",
    date: str = "biz_date",
    name: str = "festival_window",
) -> DataFrame:
    """Add ``name`` = 1 on days within ``before`` days before to ``after`` days after an
    applicable event of ``kind``, the event day included. Overlaps count once."""
    ev = normalized_events(events).where(F.col("kind") == kind)
    covered = (
        ev.select(
            "city_key",
            F.explode(F.sequence(F.date_sub("day", before), F.date_add("day", after))).alias(
                "day"
            ),
        )
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    out = _apply_by_city(days, covered, ["hit"], city, date)
    flag = F.when(F.col("hit__chain").isNotNull() | F.col("hit__local").isNotNull(), 1)
    return out.withColumn(name, flag.otherwise(0).cast("int")).drop("hit__chain", "hit__local")


def interval_level(
    days: DataFrame,
    intervals: DataFrame,
    city: str = "city_key",
    date: str = "biz_date",
    name: str = "lockdown_level",
    default: int = 0,
) -> DataFrame:
    """Add the level of the applicable closed range holding each day.

    Where ranges overlap, the one announced last wins (ties: greater ``restriction_id``),
    chain-wide and local ranges competing alike; a winning level 0 lifts earlier ones.
    Days outside every range get ``default``.
    """
    expanded = intervals.select(
        norm_key("city").alias("city_key"),
        F.explode(
            F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
        ).alias("day"),
        F.struct(
            F.col("announced_at").alias("announced_at"),
            F.col("restriction_id").alias("restriction_id"),
            F.col("level").alias("level"),
        ).alias("rank"),
    )
    reduced = expanded.groupBy("city_key", "day").agg(F.max("rank").alias("rank"))
    out = _apply_by_city(days, reduced, ["rank"], city, date)
    winner = F.greatest(F.col("rank__chain"), F.col("rank__local"))
    level = F.coalesce(winner.getField("level"), F.lit(default)).cast("int")
    return out.withColumn(name, level).drop("rank__chain", "rank__local")
