"""A customer holding a third of all rentals: bucketed ordered work still gives exact answers."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from starlens.model import RENTALS_SCHEMA, Star
from starlens.operators import analytics, intervals


def _skewed_rentals(spark, n=30000):
    # Generated rows: customer 1 takes every third rental; times spread over about 200 days.
    ids = spark.range(n)
    customer = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2)
    start = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), ((F.col("id") * 7919) % (200 * 24 * 60)).cast("int"), F.lit(0)
    )
    return ids.select(
        F.col("id").alias("rental_id"),
        F.lit(1).cast("long").alias("date_id"),
        (F.col("id") % 50).alias("movie_id"),
        customer.cast("long").alias("customer_id"),
        F.lit(1).cast("long").alias("store_id"),
        start.alias("rental_date"),
        F.lit(None).cast("timestamp_ntz").alias("return_date"),
        F.lit(2).cast("decimal(5,2)").alias("rental_fee"),
        F.lit(0).cast("decimal(5,2)").alias("late_fee"),
        F.lit("cash").alias("payment_method"),
    )


def test_gaps_and_visits_of_a_hot_customer(spark):
    rentals = _skewed_rentals(spark)
    assert rentals.schema.simpleString() == RENTALS_SCHEMA.simpleString()
    empty = rentals.limit(0)
    star = Star(rentals=rentals, dates=empty, movies=empty, customers=empty, stores=empty)
    frame = rentals.select("customer_id", "rental_date").toPandas().sort_values(["customer_id", "rental_date"])

    gaps = {r.customer_id: r.max_gap_days for r in analytics.customer_rental_gaps(star).collect()}
    diffs = frame.groupby("customer_id")["rental_date"].diff().dt.total_seconds() / 86400.0
    expected = diffs.groupby(frame["customer_id"]).max()
    for customer, value in expected.items():
        got = gaps[customer]
        assert (pd.isna(value) and got is None) or abs(got - value) < 1e-9

    visits = intervals.customer_visits(rentals).filter("customer_id = 1").agg(F.count(F.lit(1)), F.sum("rental_count")).collect()[0]
    hot = frame[frame["customer_id"] == 1]["rental_date"]
    expected_visits = 1 + int((hot.diff().dt.total_seconds() > 30 * 60).sum())
    assert (visits[0], visits[1]) == (expected_visits, len(hot))
