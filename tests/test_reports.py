import pytest

from starlens.model import load_star
from starlens.operators import reports
from starlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows

REPORTS = [
    "genre_monthly_revenue",
    "store_late_returns",
    "genre_average_fees",
    "monthly_revenue_trend",
    "movie_utilization",
    "customer_retention",
    "quarterly_genre_share",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", ["monthly_revenue_trend", "customer_retention"])
def test_report_order(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001, ordered=True)


def test_reports_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    for name in REPORTS:
        assert_same_rows(getattr(reports, name)(spark, root), reference_sql(name), root)


def test_running_total_ends_at_total_revenue(spark, sf001):
    rows = reports.monthly_revenue_trend(spark, sf001).collect()
    assert rows[-1].running_total == sum(r.monthly_revenue for r in rows if r.monthly_revenue is not None)
    assert rows[0].month_over_month_change == 100.0


def test_shares_add_to_100(spark, sf001):
    shares = [r.revenue_share_percentage for r in reports.store_revenue_share(spark, sf001).collect()]
    assert abs(sum(shares) - 100) < 0.01 * len(shares)


def test_star_object_and_session_forms_agree(spark, sf001):
    star = load_star(spark, sf001)
    a = reports.genre_average_fees(star).collect()
    b = reports.genre_average_fees(spark, sf001).collect()
    assert a == b


def test_keys_stay_unique_where_the_catalogue_repeats_them(spark, data_dir):
    top = reports.top_movies_of_year(spark, f"{data_dir}/odd", k=500)
    assert top.count() == top.select("movie_id").distinct().count() > 0
    pairs = reports.repeat_rentals(spark, f"{data_dir}/odd")
    assert pairs.count() == pairs.select("customer_id", "movie_id").distinct().count() > 0
