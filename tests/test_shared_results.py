"""Jobs run together share interim results; their rows stay the same."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlens.model import SCHEMAS, Star, load_star
from starlens.operators import quality
from starlens.plans.warehouse import daily_jobs
from starlens.session import written

DAY = dt.date(2026, 1, 1)


def _rows() -> dict[str, list[tuple]]:
    """Made-up rows with missing keys, dates and fees, unknown keys, a repeated rental, and a movie listed under two genres."""
    at = lambda day, hour=12: dt.datetime(2024, 3, day, hour)
    fee = Decimal("3.50")
    rentals = [
        (1, 1, 1, 1, 1, at(1), at(3), fee, Decimal("0.00"), "cash"),
        (1, 1, 1, 1, 1, at(1), at(3), fee, Decimal("0.00"), "cash"),
        (2, 2, 1, 1, 1, at(2), at(4), fee, Decimal("1.00"), "cash"),
        (3, 2, 1, 1, 2, at(2, 15), None, fee, None, None),
        (4, None, 2, 2, None, at(5), at(4), None, Decimal("-1.00"), "cash"),
        (5, 9, None, None, 1, None, None, Decimal("0.00"), Decimal("0.00"), "cash"),
        (6, 2, 7, 8, 9, at(2), at(3), fee, Decimal("2.00"), "cash"),
    ]
    dates = [(i, dt.date(2024, 3, i), i, 3, 1, 2024) for i in (1, 2)]
    movies = [(1, "A", "Drama", 2000, "PG", 2, fee), (1, "A", "Comedy", 2000, "PG", 2, fee), (2, "B", None, None, None, 0, None), (3, "C", "Drama", 2001, "PG", None, fee)]
    customers = [(i, f"N{i}", "L", "x@example.org", "Oslo", "OS", joined, "gold") for i, joined in ((1, dt.date(2024, 3, 2)), (1, dt.date(2024, 3, 2)), (2, None), (3, dt.date(2024, 1, 1)))]
    stores = [(1, "One", "Oslo", "OS", dt.date(2020, 1, 1)), (2, "Two", None, None, None), (3, None, "Bergen", "BE", DAY)]
    return {"rentals": rentals, "dates": dates, "movies": movies, "customers": customers, "stores": stores}


@pytest.mark.parametrize("empty", [False, True])
def test_shared_results_change_no_row(spark, empty):
    tables = {t: spark.createDataFrame([] if empty else rows, SCHEMAS[t]) for t, rows in _rows().items()}
    alone, together = Star(**tables), Star(**tables, keep=written)
    for name, job in daily_jobs(DAY).items():
        assert sorted(map(repr, job(together).collect())) == sorted(map(repr, job(alone).collect())), name


def test_an_interim_result_is_stored_once(spark, sf0001):
    made = []
    star = load_star(spark, sf0001, keep=lambda df: made.append(df) or df)
    jobs = daily_jobs(DAY)
    for name in ("customer_value", "customer_retention", "rentals_before_join_date", "orphaned_customer_ids_in_rentals"):
        jobs[name](star)
    assert len(made) == 1
    assert star.with_tables(rentals=star.rentals.filter(F.lit(False))).keeps is False


def test_summary_beside_the_checks_reads_no_rentals(spark, sf0001):
    star = load_star(spark, sf0001, keep=written)
    assert not [f for f in quality.quality_summary(star).inputFiles() if "/rentals.parquet" in f]
