"""Pairs of movies with common customers: tasks follow the number of pairs, and odd rows count as ever."""

import re

from starlens.model import RENTALS_SCHEMA, Star
from starlens.operators import analytics


def _star(spark, pairs) -> Star:
    rows = [(i, None, movie, customer, None, None, None, None, None, None) for i, (customer, movie) in enumerate(pairs)]
    empty = spark.createDataFrame([], "x int")
    return Star(spark.createDataFrame(rows, RENTALS_SCHEMA), empty, empty, empty, empty)


def test_pairs_are_made_in_as_many_tasks_as_they_fill(spark, monkeypatch):
    monkeypatch.setattr(analytics, "PAIRS_A_TASK", 100)
    found = analytics.movie_co_rental_pairs(_star(spark, [(c, m) for c in range(10) for m in range(20)]))
    # Ten baskets of 20 movies: 2,000 pairs, counted as half the square.
    assert re.search(r"hashpartitioning\(customer_id[^)]*, 20\), REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())
    assert found.count() == 190


def test_missing_keys_repeats_and_no_rentals(spark):
    rentals = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (None, 2), (None, 1), (3, None)]
    found = analytics.movie_co_rental_pairs(_star(spark, rentals), min_customers=2).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2, 3, 2, 2 / 3)]
    assert analytics.movie_co_rental_pairs(_star(spark, [])).collect() == []
