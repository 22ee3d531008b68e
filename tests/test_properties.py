"""Randomized checks of the order- and interval-based operators against direct Python answers.

Every rental below is made up by the test: small random periods, repeated
ids, repeated rows, inverted periods and open rentals.
"""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from starlens.model import MOVIES_SCHEMA, RENTALS_SCHEMA, Star
from starlens.operators import analytics, intervals
from starlens.operators.ordering import positions_of, running_sum

BASE = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rental_rows = st.lists(
    st.tuples(
        st.integers(1, 12),  # rental_id (repeats allowed)
        st.integers(1, 3),  # customer_id
        st.integers(1, 3),  # movie_id
        st.integers(0, 60 * 24 * 6),  # start, minutes after BASE
        st.one_of(st.none(), st.integers(-60 * 24, 60 * 24 * 4)),  # duration in minutes, may be negative or open
    ),
    min_size=0,
    max_size=25,
)


def _frame(spark, rows):
    data = [
        Row(
            rid, 1, movie, cust, 1,
            BASE + dt.timedelta(minutes=start),
            None if dur is None else BASE + dt.timedelta(minutes=start + dur),
            decimal.Decimal("2.00"), decimal.Decimal("0.50"), "cash",
        )
        for rid, cust, movie, start, dur in rows
    ]
    return spark.createDataFrame(data, RENTALS_SCHEMA)


@SETTINGS
@given(rows=rental_rows)
def test_overlap_pairs_match_all_pairs(spark, rows):
    got = {tuple(r) for r in intervals.overlapping_pairs(_frame(spark, rows)).collect()}
    periods = {(rid, c, m, BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=s + d)) for rid, c, m, s, d in rows if d is not None}
    expected = set()
    for a in periods:
        for b in periods:
            if a[1:3] == b[1:3] and a[0] < b[0]:
                if a[3] <= b[3] <= a[4] or b[3] <= a[3] <= b[4]:
                    expected.add((a[0], b[0], a[1], a[2]))
    assert got == expected
    ids = [r.rental_id for r in intervals.overlapped_by_later(_frame(spark, rows)).collect()]
    assert sorted(ids) == sorted({p[0] for p in expected})


@SETTINGS
@given(rows=rental_rows)
def test_visits_match_sequential_grouping(spark, rows):
    got = sorted((r.customer_id, r.visit_start, r.visit_end, r.rental_count) for r in intervals.customer_visits(_frame(spark, rows)).collect())
    distinct = sorted(set((c, rid, m, s, d) for rid, c, m, s, d in rows))
    expected = []
    for cust in sorted({c for c, *_ in distinct}):
        times = sorted(BASE + dt.timedelta(minutes=s) for c, _, _, s, _ in distinct if c == cust)
        visit = [times[0]]
        for t in times[1:]:
            if t - visit[-1] > dt.timedelta(minutes=30):
                expected.append((cust, visit[0], visit[-1], len(visit)))
                visit = []
            visit.append(t)
        expected.append((cust, visit[0], visit[-1], len(visit)))
    assert got == sorted(expected)


@SETTINGS
@given(rows=rental_rows)
def test_peak_concurrency_matches_sweep(spark, rows):
    as_of = BASE + dt.timedelta(days=8)
    rentals = _frame(spark, rows)
    movies = spark.createDataFrame([(m, 1, None, None, None, 2, None) for m in (1, 2, 3)], MOVIES_SCHEMA)
    star = Star(rentals=rentals, movies=movies, dates=rentals.limit(0), customers=rentals.limit(0), stores=rentals.limit(0))
    got = {r.movie_id: (r.peak_out, r.peak_start) for r in analytics.movie_peak_concurrency(star, as_of=as_of).collect()}
    for movie in (1, 2, 3):
        spans = set()
        for rid, c, m, s, d in set(rows):
            if m != movie:
                continue
            start = BASE + dt.timedelta(minutes=s)
            end = as_of if d is None else BASE + dt.timedelta(minutes=s + d)
            if end > start:
                spans.add((rid, c, start, end, d))
        best, when = 0, None
        for t in sorted({sp[2] for sp in spans}):
            out = sum(1 for sp in spans if sp[2] <= t < sp[3])
            if out > best:
                best, when = out, t
        assert got[movie] == (best, when), movie


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=40))
def test_positions_match_sorting(spark, values):
    rows = [(i * 70001 - 900000, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, a int, b int")
    got = {r.id: (r.pa, r.pb) for r in positions_of(df, "id", {"pa": F.col("a"), "pb": -F.col("b")}, id_bits=3).collect()}
    by_a = sorted(rows, key=lambda r: (r[1], r[0]))
    by_b = sorted(rows, key=lambda r: (-r[2], r[0]))
    for r in rows:
        assert got[r[0]] == (by_a.index(r) + 1, by_b.index(r) + 1)


@SETTINGS
@given(events=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 60 * 24 * 5), st.integers(-2, 2)), max_size=30))
def test_running_sum_matches_prefix_sums(spark, events):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(minutes=t), v) for k, t, v in events], "k int, t timestamp_ntz, v int")
    got = sorted((r.k, r.t, r.total) for r in running_sum(df, ["k"], F.to_date("t"), [F.col("t")], "v", "total").collect())
    expected = sorted(
        (k, BASE + dt.timedelta(minutes=t), sum(v2 for k2, t2, v2 in events if k2 == k and t2 <= t)) for k, t, _ in events
    )
    assert got == expected


long_rows = st.lists(
    st.tuples(
        st.integers(1, 8), st.just(1), st.just(1), st.integers(0, 60 * 24 * 400),
        st.one_of(st.none(), st.integers(-60 * 24 * 90, 60 * 24 * 200)),
    ),
    max_size=15,
)


@SETTINGS
@given(rows=long_rows)
def test_overlap_pairs_with_long_periods(spark, rows):
    got = {tuple(r) for r in intervals.overlapping_pairs(_frame(spark, rows)).collect()}
    periods = {(rid, c, m, BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=s + d)) for rid, c, m, s, d in rows if d is not None}
    expected = {
        (a[0], b[0], a[1], a[2])
        for a in periods
        for b in periods
        if a[0] < b[0] and (a[3] <= b[3] <= a[4] or b[3] <= a[3] <= b[4])
    }
    assert got == expected


def test_only_movies_rented_again_are_searched_for_overlaps(spark):
    # Made-up rentals: customer 1 rents movie 1 twice; the others rent a movie once, one of them exported twice.
    rows = [(1, 1, 1, 0, 600), (2, 1, 1, 300, 600), (3, 1, 2, 0, 600), (4, 2, 1, 0, 600), (4, 2, 1, 0, 600)]
    covering, starting = intervals._buckets(intervals._returned_periods(_frame(spark, rows)))
    assert {r.a_id for r in covering.collect()} == {r.b_id for r in starting.collect()} == {1, 2}
