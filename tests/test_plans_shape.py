"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time Python, filters reach the scan."""

import pytest

from starlens.operators import analytics, intervals, quality, reports, sketches, views
from starlens.sources import sheets

QUERIES = [
    *[(reports, n) for n in (
        "store_recent_rentals", "top_movies_of_year", "genre_monthly_revenue", "store_active_customers",
        "store_late_returns", "genre_average_fees", "monthly_revenue_trend", "top_customers_of_year",
        "repeat_rentals", "movie_utilization", "store_revenue_share", "customer_retention",
        "quarterly_genre_share", "store_genre_ranking")],
    *[(views, n) for n in ("customer_value", "store_performance", "movie_popularity")],
    *[(quality, n) for n in list(quality.CHECKS) + ["quality_summary"]],
    *[(analytics, n) for n in (
        "daily_store_revenue", "genre_month_rollup", "store_payment_mix", "customer_rfm_scores",
        "join_cohort_activity", "movie_peak_concurrency", "rental_duration_by_genre", "late_rate_by_weekday_hour",
        "top_movies_per_store", "movie_co_rental_pairs", "customer_rental_gaps", "new_vs_returning_monthly",
        "genre_revenue_yoy", "store_monthly_rank", "overdue_open_rentals", "revenue_by_customer_state",
        "customer_store_spread", "tier_revenue_summary", "customer_email_groups", "title_duplicates",
        "date_key_mismatches")],
    (intervals, "overlapping_rental_pairs"),
    (intervals, "customer_visits_report"),
    *[(sketches, n) for n in ("approx_store_unique_customers", "approx_amount_quantiles_by_genre",
                              "approx_heavy_hitter_movies", "stratified_rental_sample")],
    *[(sheets, n) for n in ("ingest_store_sheet", "ingest_customer_sheet", "ingest_movie_sheet", "ingest_calendar_sheet")],
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", QUERIES, ids=[n for _, n in QUERIES])
def test_plan_has_no_pair_explosion_or_row_python(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, operator


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(reports.store_late_returns(spark, sf0001))
    assert "PushedFilters: [IsNotNull(return_date)" in plan
    assert "ReadSchema: struct<store_id:bigint,return_date:timestamp_ntz,late_fee:decimal(5,2)>" in plan
