"""Interval analytics over rental periods.

Rental periods are closed intervals ``[rental_date, return_date]``.  Finding
overlaps is a band join, and a plain self-join on (customer, movie) would emit
every pair inside a group: quadratic for a heavy renter.  Instead each period is
expanded to the calendar days (or, when long, months) it covers and joined on
(customer, movie, bucket) with the bucket of the other rental's start, so only
rentals starting while the first is out become candidates, and the work grows
with the real overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.model import Star, as_star
from starlens.operators.ordering import running_sum


# Periods longer than this many days are bucketed by month instead of by day.
LONG_PERIOD_DAYS = 31


def _returned_periods(rentals: DataFrame) -> DataFrame:
    """Distinct periods of returned rentals whose customer rented the same movie under another id too.

    Most customers rent a movie once.  Those rentals overlap nothing, so they go
    before any period is copied.
    """
    known = F.lit(True)
    for c in ("customer_id", "movie_id", "rental_date", "return_date"):
        known &= F.col(c).isNotNull()
    periods = rentals.filter(known).select(
        "rental_id", "customer_id", "movie_id", F.col("rental_date").alias("start"), F.col("return_date").alias("end")
    )
    ids = periods.groupBy("customer_id", "movie_id").agg(F.min("rental_id").alias("least"), F.max("rental_id").alias("greatest"))
    return periods.join(ids.filter("least < greatest"), ["customer_id", "movie_id"], "left_semi").distinct()


def _buckets(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(covering, starting) rows that meet on (customer_id, movie_id, bucket) if a rental may start inside another's period.

    ``periods`` has columns rental_id, customer_id, movie_id, start, end.  An
    inverted period (end before start) covers nothing.  A period is copied
    once per calendar day it covers and met with the rentals starting on those
    days.  Periods longer than ``LONG_PERIOD_DAYS`` (rare, but a far-off
    return date must not multiply rows) are copied once per month instead, so
    every start stands under its day, an even number, and its month, an odd one.
    """
    keys = ("customer_id", "movie_id")
    first, last = F.to_date("start"), F.to_date("end")
    month = lambda c: F.trunc(c, "month")
    of_day = lambda d: F.unix_date(d) * 2
    of_month = lambda d: F.unix_date(d) * 2 + 1
    days = F.transform(F.sequence(first, last), of_day)
    months = F.transform(F.sequence(month(first), month(last), F.expr("INTERVAL 1 MONTH")), of_month)
    # Not a filter: both sides then read the same shuffled periods.
    covered = F.when(F.col("start") <= F.col("end"), F.when(F.datediff(last, first) > LONG_PERIOD_DAYS, months).otherwise(days))
    covering = periods.select(
        F.col("rental_id").alias("a_id"), *keys, F.col("start").alias("a_start"), F.col("end").alias("a_end"), F.explode_outer(covered).alias("bucket")
    )
    starts = F.explode(F.array(of_day(first), of_month(month(first))))
    return covering, periods.select(F.col("rental_id").alias("b_id"), *keys, F.col("start").alias("b_start"), starts.alias("bucket"))


def overlapping_pairs(rentals: DataFrame) -> DataFrame:
    """Distinct (rental_id_1 < rental_id_2, customer_id, movie_id) whose periods overlap.

    Both rentals must be returned and share a non-null customer and movie; a
    pair overlaps when either one starts inside the other's closed period.
    This is not the symmetric ``s1 <= e2 and s2 <= e1`` test: a rental whose
    return precedes its start can still be started inside by another one.
    """
    covering, starting = _buckets(_returned_periods(rentals))
    met = covering.join(starting, ["customer_id", "movie_id", "bucket"]).filter(
        (F.col("a_id") != F.col("b_id")) & F.col("b_start").between(F.col("a_start"), F.col("a_end"))
    )
    return met.select(
        F.least("a_id", "b_id").alias("rental_id_1"),
        F.greatest("a_id", "b_id").alias("rental_id_2"),
        "customer_id",
        "movie_id",
    ).distinct()


def overlapped_by_later(rentals: DataFrame) -> DataFrame:
    """Distinct ids of rentals that overlap one with a greater id, as pairs of :func:`overlapping_pairs` count.

    Each rental only asks whether such a partner exists (a semi-join), so no
    pairs are listed however many rentals overlap.
    """
    covering, starting = _buckets(_returned_periods(rentals))
    a, b = covering.alias("a"), starting.alias("b")
    meets = F.expr(
        "a.customer_id = b.customer_id AND a.movie_id = b.movie_id AND a.bucket = b.bucket AND b.b_start BETWEEN a.a_start AND a.a_end"
    )
    earlier = a.join(b, meets & F.expr("b.b_id > a.a_id"), "left_semi").select(F.col("a_id").alias("rental_id"))
    later = b.join(a, meets & F.expr("a.a_id > b.b_id"), "left_semi").select(F.col("b_id").alias("rental_id"))
    return earlier.union(later).distinct()


def overlapping_rental_pairs(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Every pair of overlapping rentals of one customer and movie, for investigation."""
    star = as_star(src, root)
    return overlapping_pairs(star.rentals)


VISIT_GAP_MINUTES = 30


def customer_visits(rentals: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits per customer: rentals more than ``gap_minutes`` after the previous one start a new visit.

    Distinct rows (exact repeats once) with a customer and a rental time.
    Exactly ``gap_minutes`` continues the visit.  The previous rental is found
    within each (customer, day) and, for a day's first rental, from the
    customer's previous day, so no customer's history is sorted in one task.
    """
    rows = rentals.filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()).distinct()
    rows = rows.withColumn("_day", F.to_date("rental_date"))
    inside = Window.partitionBy("customer_id", "_day").orderBy("rental_date")
    days = rows.groupBy("customer_id", "_day").agg(F.max("rental_date").alias("_day_last"))
    before = days.select(
        "customer_id", "_day", F.lag("_day_last").over(Window.partitionBy("customer_id").orderBy("_day")).alias("_prev_day_last")
    )
    previous = F.coalesce(F.lag("rental_date").over(inside), F.col("_prev_day_last"))
    gap = F.timestamp_diff("MICROSECOND", previous, F.col("rental_date"))
    flagged = rows.join(before, ["customer_id", "_day"]).withColumn(
        "_new", F.when(previous.isNull() | (gap > gap_minutes * 60_000_000), 1).otherwise(0)
    )
    numbered = running_sum(flagged, ["customer_id"], F.col("_day"), [F.col("rental_date")], "_new", "_visit")
    return numbered.groupBy("customer_id", "_visit").agg(
        F.min("rental_date").alias("visit_start"),
        F.max("rental_date").alias("visit_end"),
        F.count(F.lit(1)).alias("rental_count"),
        F.sum(F.col("rental_fee") + F.col("late_fee")).cast("decimal(18,2)").alias("revenue"),
    ).drop("_visit")


def customer_visits_report(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Visits of every customer over the whole fact: rentals more than 30 minutes apart start a new visit."""
    star = as_star(src, root)
    return customer_visits(star.rentals)
