import datetime as dt

import pytest
from pyspark.sql import Row

from starlens.model import RENTALS_SCHEMA, load_star
from starlens.operators import intervals, quality, views
from starlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows

VIEWS = ["customer_value", "store_performance", "movie_popularity"]
# Overlaps are checked against all pairs in Python, in test_properties.
CHECKS = [n for n in quality.CHECKS if n != "overlapping_rentals"] + ["quality_summary"]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_reference_sql(spark, data_dir, root_name, name):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(getattr(views, name)(spark, root), reference_sql(name), root)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference_sql(spark, data_dir, root_name, name):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(getattr(quality, name)(spark, root), reference_sql(name), root, ordered=True)


def _rental(rid, start_day, end_day, customer=1, movie=1):
    start = dt.datetime(2024, 1, 1) + dt.timedelta(days=start_day)
    end = None if end_day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=end_day)
    return Row(rid, 1, movie, customer, 1, start, end, None, None, None)


@pytest.mark.parametrize(
    "periods, expected",
    [
        ([(1, 1, 10), (2, 2, 3), (3, 5, 6)], 1),  # nested periods pair with the long one
        ([(3, 1, 10), (1, 2, 3), (2, 5, 6)], 2),
        ([(1, 1, 2), (2, 2, 3)], 1),  # touching closed periods overlap
        ([(1, 1, 2), (2, 2, None)], 0),  # an open rental never pairs
        ([(1, 4, 6), (2, 5, 1)], 1),  # an inverted period can still be started inside
    ],
)
def test_overlap_edge_cases(spark, periods, expected):
    rows = [_rental(rid, s, e) for rid, s, e in periods]
    rentals = spark.createDataFrame(rows, RENTALS_SCHEMA)
    pairs = intervals.overlapping_pairs(rentals)
    assert pairs.select("rental_id_1").distinct().count() == expected
    assert intervals.overlapped_by_later(rentals).count() == expected


def test_checks_return_one_row_on_empty_tables(spark):
    from starlens.model import SCHEMAS, STAR_TABLES, Star

    empty = Star(**{t: spark.createDataFrame([], SCHEMAS[t]) for t in STAR_TABLES})
    for name in quality.CHECKS:
        rows = quality.run_check(name, empty).collect()
        assert len(rows) == 1 and rows[0].issue_count == 0, name
    summary = quality.quality_summary(empty).collect()
    assert [r.status for r in summary] == [quality.PASS] * 7


def test_views_keep_every_dimension_row_on_empty_fact(spark, sf001):
    from starlens.model import RENTALS_SCHEMA

    star = load_star(spark, sf001)
    empty = star.with_tables(rentals=spark.createDataFrame([], RENTALS_SCHEMA))
    stores = views.store_performance(empty).collect()
    assert len(stores) == star.stores.count()
    assert all(r.total_rentals == 0 and r.total_revenue is None for r in stores)
    movies = views.movie_popularity(empty).collect()
    assert all(r.days_since_first_rental == "Never Rented" for r in movies)
