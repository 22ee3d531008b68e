"""Hand-computed cases on tiny stars; every row is made up for the test."""

import datetime as dt
from decimal import Decimal as D

from starlens.model import CUSTOMERS_SCHEMA, DATES_SCHEMA, MOVIES_SCHEMA, RENTALS_SCHEMA, STORES_SCHEMA, Star
from starlens.operators import analytics, quality, reports, sketches, views

AS_OF = dt.date(2026, 1, 1)


def _calendar(spark, start=dt.date(2025, 1, 1), days=400):
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append((i + 1, d, d.day, d.month, (d.month - 1) // 3 + 1, d.year))
    return spark.createDataFrame(rows, DATES_SCHEMA)


def _date_id(day, start=dt.date(2025, 1, 1)):
    return (day - start).days + 1


def _rental(rid, day, movie=1, customer=1, store=1, fee="1.00", late="0.00", returned=True, hour=10):
    start = dt.datetime(day.year, day.month, day.day, hour)
    return (
        rid, _date_id(day), movie, customer, store, start,
        start + dt.timedelta(days=2) if returned else None,
        None if fee is None else D(fee), None if late is None else D(late), "cash",
    )


def _star(spark, rentals, movies=None, customers=None, stores=None):
    movies = movies or [(m, f"Movie {m}", "Drama", 2000, "PG", 2, D("1.99")) for m in range(1, 8)]
    customers = customers or [(1, "Ann", "Lee", "a@x", "Town", "ST", dt.date(2025, 1, 1), "Gold")]
    stores = stores or [(1, "Main", "Town", "ST", dt.date(2020, 1, 1))]
    return Star(
        rentals=spark.createDataFrame(rentals, RENTALS_SCHEMA),
        dates=_calendar(spark),
        movies=spark.createDataFrame(movies, MOVIES_SCHEMA),
        customers=spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
        stores=spark.createDataFrame(stores, STORES_SCHEMA),
    )


def test_null_fee_removes_the_amount_and_the_two_means(spark):
    day = dt.date(2025, 12, 20)
    star = _star(spark, [_rental(1, day, fee="4.00", late="1.00"), _rental(2, day, fee="6.00", late=None)])
    recent = reports.store_recent_rentals(star, as_of=AS_OF).collect()[0]
    assert (recent.total_revenue, recent.avg_transaction_value) == (D("5.00"), 5.0)
    share = reports.store_revenue_share(star).collect()[0]
    assert share.avg_revenue_per_rental == 2.5 and share.revenue_share_percentage == 100.0
    genre = reports.genre_monthly_revenue(star).collect()[0]
    assert (genre.rental_revenue, genre.late_fee_revenue, genre.total_revenue) == (D("10.00"), D("1.00"), D("5.00"))


def test_trend_skips_empty_months_and_nulls_break_the_change(spark):
    jan, mar, apr, may = dt.date(2025, 1, 5), dt.date(2025, 3, 5), dt.date(2025, 4, 5), dt.date(2025, 5, 5)
    rows = [_rental(1, jan, fee="100.00"), _rental(2, mar, fee="150.00"), _rental(3, apr, fee="0.00"), _rental(4, may, fee="50.00")]
    trend = reports.monthly_revenue_trend(_star(spark, rows)).collect()
    assert [r.month for r in trend] == [1, 3, 4, 5]
    assert [r.month_over_month_change for r in trend] == [100.0, 150.0, 0.0, None]
    assert [r.running_total for r in trend] == [D("100.00"), D("250.00"), D("250.00"), D("300.00")]


def test_recent_window_has_no_upper_bound(spark):
    rows = [_rental(1, AS_OF - dt.timedelta(days=91)), _rental(2, AS_OF - dt.timedelta(days=90)), _rental(3, AS_OF + dt.timedelta(days=1))]
    assert reports.store_recent_rentals(_star(spark, rows), as_of=AS_OF).collect()[0].rental_count == 2


def test_retention_boundaries(spark):
    joined = dt.date(2025, 1, 1)
    customers = [(i, "C", str(i), None, None, None, joined, None) for i in (1, 2, 3)]
    starts = {1: dt.datetime(2025, 4, 1), 2: dt.datetime(2025, 4, 1, 12), 3: dt.datetime(2024, 12, 31)}
    rows = [(i, 1, 1, i, 1, t, None, D("1.00"), D("0.00"), None) for i, t in starts.items()]
    star = Star(
        rentals=spark.createDataFrame(rows, RENTALS_SCHEMA), dates=_calendar(spark),
        movies=spark.createDataFrame([], MOVIES_SCHEMA), customers=spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
        stores=spark.createDataFrame([], STORES_SCHEMA),
    )
    status = {r.customer_id: (r.retention_status, r.days_to_first_rental) for r in reports.customer_retention(star).collect()}
    assert status[1] == (reports.RETAINED, 90.0)
    assert status[2] == (reports.NOT_RETAINED, 90.5)
    assert status[3] == (reports.RETAINED, -1.0)


def test_repeat_span_counts_calendar_days(spark):
    base = dt.datetime(2025, 6, 1, 23)
    rows = [(i, 1, 1, 1, 1, base + dt.timedelta(hours=i), None, D("1.00"), D("0.00"), None) for i in range(3)]
    star = _star(spark, [])
    star = star.with_tables(rentals=spark.createDataFrame(rows, RENTALS_SCHEMA))
    repeat = reports.repeat_rentals(star).collect()
    assert [(r.times_rented, r.days_between_first_last) for r in repeat] == [(3, 1)]


def test_rank_ties_share_and_leave_gaps(spark):
    movies = [(1, "A", "Drama", 2000, "PG", 1, None), (2, "B", "Comedy", 2000, "PG", 1, None), (3, "C", "Horror", 2000, "PG", 1, None)]
    day = dt.date(2025, 5, 1)
    rows = [_rental(1, day, movie=1, fee="10.00"), _rental(2, day, movie=2, fee="10.00"), _rental(3, day, movie=3, fee="5.00")]
    ranks = sorted((r.genre, r.revenue_rank) for r in reports.store_genre_ranking(_star(spark, rows, movies=movies)).collect())
    assert ranks == [("Comedy", 1), ("Drama", 1), ("Horror", 3)]


def test_top_movies_break_ties_by_lower_key(spark):
    day = dt.date(2024, 5, 1)
    calendar_2024 = dt.date(2024, 1, 1)
    rows = []
    for m in (6, 5, 4, 3, 2, 1):
        start = dt.datetime(2024, 5, 1, 10)
        rows.append((m, (day - calendar_2024).days + 1, m, 1, 1, start, None, D("1.00"), D("0.00"), None))
    star = _star(spark, [])
    star = star.with_tables(rentals=spark.createDataFrame(rows, RENTALS_SCHEMA), dates=_calendar(spark, start=calendar_2024))
    assert [r.movie_id for r in reports.top_movies_of_year(star).collect()] == [1, 2, 3, 4, 5]


def test_zero_copies_and_opening_day_give_null_ratios(spark):
    movies = [(1, "A", "Drama", 2000, "PG", 0, None)]
    stores = [(1, "New", "Town", "ST", AS_OF)]
    star = _star(spark, [_rental(1, dt.date(2025, 5, 1))], movies=movies, stores=stores)
    movie = views.movie_popularity(star).collect()[0]
    assert movie.rentals_per_copy is None
    store = views.store_performance(star).collect()[0]
    assert (store.annualized_rentals, store.annualized_revenue) == (None, None)
    util = reports.movie_utilization(star).collect()[0]
    assert (util.rentals_per_copy, util.revenue_per_copy) == (None, None)


def test_late_rates_use_different_divisors(spark):
    day = dt.date(2025, 5, 1)
    rows = [_rental(1, day, late="2.00"), _rental(2, day, late="0.00", returned=False)]
    star = _star(spark, rows)
    assert reports.store_late_returns(star).collect()[0].late_return_percentage == 100.0
    movie = [r for r in views.movie_popularity(star).collect() if r.movie_id == 1][0]
    assert movie.late_return_rate == 50.0
    assert movie.days_since_first_rental == "244.58 days"


def test_null_last_name_gives_null_customer_name(spark):
    customers = [(1, "Ann", None, None, None, None, dt.date(2025, 1, 1), None)]
    star = _star(spark, [_rental(1, dt.date(2025, 5, 1))], customers=customers)
    assert views.customer_value(star).collect()[0].customer_name is None


def test_orphan_keys_count_once_and_ignore_null(spark):
    day = dt.date(2025, 5, 1)
    rows = [_rental(i, day, movie=99) for i in (1, 2, 3)] + [_rental(4, day, movie=None)]
    star = _star(spark, rows)
    assert quality.orphaned_movie_ids_in_rentals(star).collect()[0].issue_count == 1


def test_duplicate_email_rules(spark):
    emails = ["same@x", "same@x", "same@x", "", "", None, None]
    customers = [(i, "C", "D", e, None, None, None, None) for i, e in enumerate(emails)]
    star = _star(spark, [], customers=customers)
    assert quality.duplicate_customer_emails(star).collect()[0].issue_count == 1


def test_active_customers_and_revenue_shares_by_hand(spark):
    day, old = dt.date(2025, 12, 20), dt.date(2025, 2, 1)
    people = [(k, n, "Lee", f"{n}@x", "Town", "ST", dt.date(2025, 1, 1), "Gold") for k, n in ((1, "Ann"), (2, "Bo"), (3, "Cy"))]
    stores = [(1, "Main", "Town", "ST", dt.date(2020, 1, 1)), (2, "Side", "Town", "ST", dt.date(2020, 1, 1))]
    rentals = [
        _rental(1, day, customer=1, fee="3.00"), _rental(2, day, customer=1, fee="3.00"), _rental(3, day, customer=2, fee="9.00"),
        _rental(4, old, customer=3, store=2, fee="5.00"),
    ]
    star = _star(spark, rentals, customers=people, stores=stores)
    active = reports.store_active_customers(star, as_of=AS_OF).collect()
    assert [r.store_id for r in active][:1] == [1] and 2 in tuple(active[0])
    shares = {r.store_id: (r.rental_count, r.total_revenue, r.revenue_share_percentage) for r in reports.store_revenue_share(star).collect()}
    assert shares == {1: (3, D("15.00"), 75.0), 2: (1, D("5.00"), 25.0)}


def test_a_key_listed_twice_takes_its_first_attributes_with_missing_ones_last(spark):
    movies = [(1, None, "Action", 2000, "PG", 2, None), (1, "Alien", None, 2000, "R", 2, None), (1, "Alien", "Horror", 2000, None, 2, None)]
    day = dt.date(2025, 5, 5)
    star = _star(spark, [_rental(i, day) for i in range(3)], movies=movies)
    top = reports.top_movies_of_year(star, year=2025).collect()
    assert [(r.title, r.genre, r.rating, r.rental_count) for r in top] == [("Alien", "Horror", None, 3)]
    assert {(r.title, r.genre, r.rating) for r in views.enrich_rentals(star).collect()} == {("Alien", "Horror", None)}
    assert [(r.title, r.genre) for r in reports.repeat_rentals(star).collect()] == [("Alien", "Horror")]


def test_a_title_listed_twice_in_one_genre_counts_its_rentals_once(spark):
    movies = [(1, "Alien", "Horror", 1979, "R", 2, None), (1, "Alien (restored)", "Horror", 2003, "R", 1, None)]
    day = dt.date(2025, 5, 5)
    star = _star(spark, [_rental(i, day, fee="2.00") for i in range(2)], movies=movies)
    for report in (reports.genre_monthly_revenue, reports.genre_average_fees, reports.quarterly_genre_share, reports.store_genre_ranking):
        assert [r.rental_count for r in report(star).collect()] == [2], report.__name__
    assert {r.rental_count for r in analytics.genre_month_rollup(star).collect()} == {2}
    assert [r.revenue for r in analytics.genre_revenue_yoy(star).collect()] == [D("4.00")]
    assert [r.returned_count for r in analytics.rental_duration_by_genre(star).collect()] == [2]
    assert [r.amount_count for r in sketches.approx_amount_quantiles_by_genre(star).collect()] == [2]
