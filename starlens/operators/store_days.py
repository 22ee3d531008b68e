"""Daily rental counts of each store: days that stand out, and the weeks to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import date_lit, midnight
from starlens.model import Star, as_star
from starlens.operators.reports import DEFAULT_AS_OF

#: Weeks after which a day counts half in a store's forecast; each store gets the one that did best lately.
HALF_LIVES = (2, 8, 32)


def store_days(rentals: DataFrame, as_of) -> DataFrame:
    """(store_id, rental_day, rental_count) for every day from a store's first rental to the day before ``as_of``, idle days included."""
    rows = rentals.filter(F.col("store_id").isNotNull() & (F.col("rental_date") < midnight(date_lit(as_of))))
    counts = rows.groupBy("store_id", F.to_date("rental_date").alias("rental_day")).count()
    day = F.sequence(F.min("rental_day"), F.date_sub(date_lit(as_of), 1))
    days = counts.groupBy("store_id").agg(day.alias("days")).select("store_id", F.explode("days").alias("rental_day"))
    return days.join(counts, ["store_id", "rental_day"], "left").select("store_id", "rental_day", F.coalesce("count", F.lit(0)).alias("rental_count"))


def unusual_store_days(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF, weeks: int = 8, limit: float = 4
) -> DataFrame:
    """Store days with far more or fewer rentals than usual, which missing exports, double loads and outages cause.

    Usual is the mean of the same weekday in the ``weeks`` before; days without
    that much history aren't judged.  The difference is divided by its spread by
    chance, so that small stores aren't reported for a rental more or less.
    """
    before = Window.partitionBy("store_id", F.dayofweek("rental_day")).orderBy("rental_day").rowsBetween(-weeks, -1)
    days = store_days(as_star(src, root).rentals, as_of).select(
        "*", F.avg("rental_count").over(before).alias("expected_count"), F.count(F.lit(1)).over(before).alias("known")
    )
    score = (F.col("rental_count") - F.col("expected_count")) / F.sqrt(F.col("expected_count") + 1)
    judged = days.filter(F.col("known") == weeks).drop("known").withColumn("score", score)
    return judged.filter(F.abs("score") >= limit)


def _weekday_means(history: DataFrame, until: Column, name: str) -> DataFrame:
    """Per store and weekday, an array of mean counts before ``until``, one for each of ``HALF_LIVES``."""
    weeks = F.datediff(until, "rental_day") / 7
    weights = [F.pow(F.lit(2.0), -weeks / half) for half in HALF_LIVES]
    means = F.array(*[F.sum(w * F.col("rental_count")) / F.sum(w) for w in weights])
    return history.filter(F.col("rental_day") < until).groupBy("store_id", F.dayofweek("rental_day").alias("weekday")).agg(means.alias(name))


def store_demand_forecast(src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Rentals to expect per known store and day in the ``days`` from ``as_of`` on, for staffing and stock.

    A day is forecast as the store's mean for that weekday, recent weeks
    counting more.  How much more is chosen per store: each choice first
    forecasts the last ``days`` days from those before them, and the one that
    misses least is used.  ``mean_error`` is how far it was off there on average,
    NULL for a store without older days.
    """
    star = as_star(src, root)
    history = store_days(star.rentals.join(star.stores.select("store_id"), "store_id", "left_semi"), as_of)
    start = F.date_sub(date_lit(as_of), days)
    tried = history.filter(F.col("rental_day") >= start).withColumn("weekday", F.dayofweek("rental_day"))
    tried = tried.join(_weekday_means(history, start, "means"), ["store_id", "weekday"])
    errors = tried.groupBy("store_id").agg(F.array(*[F.avg(F.abs(F.col("rental_count") - F.get("means", F.lit(k)))) for k in range(len(HALF_LIVES))]).alias("errors"))
    least = F.array_min("errors")
    chosen = F.coalesce(F.array_position("errors", least), F.lit(len(HALF_LIVES) // 2 + 1)).cast("int")
    ahead = F.filter(F.sequence(date_lit(as_of), F.date_add(date_lit(as_of), days - 1)), lambda day: F.dayofweek(day) == F.col("weekday"))
    means = _weekday_means(history, date_lit(as_of), "means").join(errors, "store_id", "left")
    return means.select("store_id", F.explode(ahead).alias("rental_day"), F.element_at("means", chosen).alias("expected_rentals"), least.alias("mean_error"))
