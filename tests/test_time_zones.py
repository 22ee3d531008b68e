"""Results do not depend on the session time zone: every timestamp is wall-clock (TIMESTAMP_NTZ)."""

import pytest

from starlens.operators import analytics, reports, views
from starlens.sources import feed
from starlens.streaming import jobs

QUERIES = [
    (reports, "customer_retention"),
    (reports, "top_customers_of_year"),
    (views, "customer_value"),
    (views, "movie_popularity"),
    (views, "store_performance"),
    (analytics, "overdue_open_rentals"),
    (analytics, "movie_peak_concurrency"),
    (analytics, "late_rate_by_weekday_hour"),
    (analytics, "daily_store_revenue"),
    (analytics, "customer_rental_gaps"),
    (analytics, "customer_rfm_scores"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def zoned(spark):
    def run(zone, fn):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return fn()
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)

    return run


@pytest.mark.parametrize("module, name", QUERIES, ids=[n for _, n in QUERIES])
def test_same_rows_in_other_time_zones(spark, sf0001, zoned, module, name):
    query = getattr(module, name)
    utc = zoned("UTC", lambda: _rows(query(spark, sf0001)))
    for zone in ("Asia/Kolkata", "America/New_York"):
        assert zoned(zone, lambda: _rows(query(spark, sf0001))) == utc, zone


def test_feed_and_hourly_stream_ignore_time_zone(spark, sf0001, zoned, tmp_path):
    utc = zoned("UTC", lambda: _rows(feed.valid_feed_records(feed.read_feed(spark, sf0001))))
    assert zoned("Asia/Kolkata", lambda: _rows(feed.valid_feed_records(feed.read_feed(spark, sf0001)))) == utc
    a = zoned("UTC", lambda: _rows(jobs.stream_store_hourly_revenue(spark, sf0001, out=str(tmp_path / "a"))))
    b = zoned("Asia/Kolkata", lambda: _rows(jobs.stream_store_hourly_revenue(spark, sf0001, out=str(tmp_path / "b"))))
    assert a == b
