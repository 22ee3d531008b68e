"""The calendar dimension: generated from a date range, or repaired from a load.

``build_calendar`` generates one row per day with keys counting from 1 and
the parts derived from the day; by default the range spans the rental days,
found with one aggregate over the fact, so nothing passes through the driver.
``repair_calendar`` keeps a loaded calendar's keys and days but recomputes
every part from ``full_date`` and drops rows without a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import date_lit
from starlens.model import read_table
from starlens.sources.lines import date_parts


def calendar_between(start: F.Column, end: F.Column, anchor: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end`` (columns of the one-row ``anchor``)."""
    days = anchor.select(start.alias("start"), F.explode(F.sequence(start, end)).alias("full_date"))
    return days.select(
        (F.datediff("full_date", "start") + 1).cast("long").alias("date_id"),
        "full_date",
        *date_parts(F.col("full_date")),
    )


def build_calendar(src: SparkSession, root: str | None = None, *, start=None, end=None, rentals: DataFrame | None = None) -> DataFrame:
    """The calendar from ``start`` to ``end``; by default the first to last rental day."""
    facts = rentals if rentals is not None else read_table(src, root, "rentals")
    bounds = facts.agg(
        F.min(F.to_date("rental_date")).alias("lo"), F.max(F.to_date("rental_date")).alias("hi")
    )
    lo = date_lit(start) if start is not None else F.col("lo")
    hi = date_lit(end) if end is not None else F.col("hi")
    return calendar_between(lo, hi, bounds)


def repair_calendar(src: SparkSession, root: str | None = None, *, dates: DataFrame | None = None) -> DataFrame:
    """The loaded calendar without dayless rows, every part recomputed from ``full_date``.

    A day stored under two keys keeps both rows, since facts may use either.
    """
    table = dates if dates is not None else read_table(src, root, "dates")
    return table.filter(F.col("full_date").isNotNull()).select("date_id", "full_date", *date_parts(F.col("full_date")))


def calendar_repair_report(dates: DataFrame) -> DataFrame:
    """What a repair changes: dropped rows and, per part, stored values that differ from the day's."""
    kept = F.col("full_date").isNotNull()
    parts = {
        "day": F.dayofmonth("full_date"),
        "month": F.month("full_date"),
        "quarter": F.quarter("full_date"),
        "year": F.year("full_date"),
    }
    return dates.agg(
        F.count_if(~kept).alias("dropped_rows"),
        *[F.count_if(kept & ~F.col(name).eqNullSafe(expr)).alias(f"{name}_changed") for name, expr in parts.items()],
    )
