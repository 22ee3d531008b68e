import pytest

from starlens.operators import analytics
from starlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows

ANALYTICS = [
    "daily_store_revenue",
    "genre_month_rollup",
    "store_payment_mix",
    "customer_rfm_scores",
    "join_cohort_activity",
    "rental_duration_by_genre",
    "late_rate_by_weekday_hour",
    "top_movies_per_store",
    "movie_co_rental_pairs",
    "customer_rental_gaps",
    "new_vs_returning_monthly",
    "genre_revenue_yoy",
    "store_monthly_rank",
    "overdue_open_rentals",
    "revenue_by_customer_state",
    "customer_store_spread",
    "tier_revenue_summary",
    "customer_email_groups",
    "title_duplicates",
    "date_key_mismatches",
    "movie_peak_concurrency",
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_match_reference_sql(spark, data_dir, root_name, name):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(getattr(analytics, name)(spark, root), reference_sql(name), root)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_customer_visits_match_reference_sql(spark, data_dir, root_name):
    from starlens.operators import intervals

    root = f"{data_dir}/{root_name}"
    assert_same_rows(intervals.customer_visits_report(spark, root), reference_sql("customer_visits"), root)


def test_salted_co_rental_pairs_equal_unsalted(spark, sf001):
    from starlens.operators import analytics

    plain = analytics.movie_co_rental_pairs(spark, sf001)
    salted = analytics.movie_co_rental_pairs(spark, sf001, hot_basket=3)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
