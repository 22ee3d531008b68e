import datetime as dt
import random
from decimal import Decimal as D

import pytest

from starlens.model import CUSTOMERS_SCHEMA, MOVIES_SCHEMA, RENTALS_SCHEMA, STORES_SCHEMA, Star
from starlens.operators import store_days, title_matches
from starlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows

NOW = dt.datetime(2025, 7, 1)


def star(spark, rentals, movies=(), customers=(), stores=()):
    tables = {"rentals": (rentals, RENTALS_SCHEMA), "movies": (movies, MOVIES_SCHEMA), "customers": (customers, CUSTOMERS_SCHEMA), "stores": (stores, STORES_SCHEMA)}
    return Star(**{name: spark.createDataFrame(list(rows), schema) for name, (rows, schema) in tables.items()}, spark=spark, root="")


def rental(key, customer, start, back=None, late="0.00", store=1):
    return (key, None, 1, customer, store, start, back, D("4.00"), D(late), "cash")


def ranked_right(scores, truth):
    """Share of pairs with different outcomes in which the one that came true has the higher score."""
    pairs = [(scores[a] > scores[b]) + (scores[a] == scores[b]) / 2 for a in scores for b in scores if truth[a] and not truth[b]]
    return sum(pairs) / len(pairs)


def test_unusual_store_days_match_reference_sql(spark, sf001, sf0001):
    for root in (sf001, sf0001):
        assert_same_rows(store_days.unusual_store_days(spark, root), reference_sql("unusual_store_days"), root)


def test_forecast_repeats_a_steady_week(spark):
    # Store 1 rents as many movies as the weekday's number; store 2 opened a week ago; store 3 isn't in the list.
    days = [dt.datetime(2025, 3, 1, 12) + dt.timedelta(days=k) for k in range(122)]
    rows = [rental(0, 1, day, store=store) for day in days for store in (1, 2, 3) if store != 2 or day.month == 6 and day.day > 23 for _ in range(day.isoweekday())]
    stores = [(1, "a", None, None, None), (2, "b", None, None, None), (4, "no rentals", None, None, None)]
    got = store_days.store_demand_forecast(star(spark, rows, stores=stores), as_of=NOW.date()).collect()
    assert len(got) == 56 and all(abs(r.expected_rentals - r.rental_day.isoweekday()) < 1e-9 for r in got)
    assert {(r.store_id, r.mean_error is None) for r in got} == {(1, False), (2, True)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_against_all_pairs(spark):
    rng = random.Random(6)
    some = lambda n: {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 9))) for _ in range(n)}
    left, right = some(150), some(150)
    tables = [spark.createDataFrame([(k,) for k in keys], "key string") for keys in (left, right)]
    for most in (0, 1, 2):
        want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}
        got = [tuple(r) for r in title_matches.near_keys(*tables, most).collect()]
        assert want and set(got) == want and len(got) == len(want)


def test_new_movies_match_misspelled_titles(spark):
    movie = lambda key, title, year=1999: (key, title, None, year, None, None, None)
    old = [movie(1, "The  Last Harbour"), movie(2, "Solaris"), movie(None, "Solaris"), movie(3, None), movie(4, "  "), movie(2, "Solaris")]
    new = spark.createDataFrame([movie(11, "the last harbor", 2026), movie(12, "SOLRAIS", None), movie(13, " "), movie(14, "Stalker")], MOVIES_SCHEMA)
    got = {(r.new_movie_id, r.movie_id, r.edits) for r in title_matches.match_new_movies(star(spark, [], old), sheet=new).collect()}
    assert got == {(11, 1, 1), (12, 2, 2)}
