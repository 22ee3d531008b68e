"""The fourteen business reports over the rental star.

Every report takes a :class:`~starlens.model.Star` (or a session and a folder
of tables) and returns a lazy DataFrame.  Rentals count "as they stand":
repeated exports are not removed, exactly as the fact is stored.  Money stays
DECIMAL; means, shares and per-unit figures are rounded half away from zero to
two places from exact sums and counts (see :mod:`starlens.functions.measures`).

Plan shape: the calendar and store list are broadcast (bounded size); the fact
is reduced to the movie or customer key before joining those growing
dimensions; windows run only after aggregation, on at most a few rows per
partition key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import (
    MONEY_TOTAL,
    cents,
    date_lit,
    fractional_days,
    full_name,
    mean2,
    midnight,
    pct2,
    ratio2,
    whole_days,
)
from starlens.model import Star, as_star
from starlens.operators.fact import (
    calendar,
    customer_totals,
    genres_of,
    merge_measures,
    one_row_each,
    partial_measures,
    store_list,
    store_totals,
)

DEFAULT_AS_OF = dt.date(2026, 1, 1)

RETAINED = "Retained (rented within 90 days)"
NOT_RETAINED = "Not retained (first rental after 90 days)"
NO_RENTALS = "No rentals yet"


def _money(c: str) -> F.Column:
    return F.col(c).cast(MONEY_TOTAL)


def _recent_store_rentals(star: Star, as_of, days: int) -> DataFrame:
    """Rentals whose calendar day is on or after ``as_of - days``, with their store."""
    recent_days = calendar(
        star.dates.filter(F.col("full_date") >= F.date_sub(date_lit(as_of), days)).select("date_id")
    )
    return (
        star.rentals.join(recent_days, "date_id", "left_semi")
        .join(store_list(star.stores), "store_id")
    )


def store_recent_rentals(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Per store: rentals, revenue and mean transaction value since ``as_of - days``.

    A rental qualifies through its calendar key (``date_id``), with no upper
    bound on the day.  Stores without qualifying rentals are absent.
    """
    star = as_star(src, root)
    grouped = partial_measures(
        _recent_store_rentals(star, as_of, days), ["store_id", "store_name", "city", "state"]
    )
    return grouped.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("n").alias("rental_count"),
        _money("amt_sum").alias("total_revenue"),
        mean2("amt_sum", "amt_n").alias("avg_transaction_value"),
    ).orderBy(F.desc("rental_count"), "store_id")


def top_movies_of_year(
    src: "Star | SparkSession", root: str | None = None, *, year: int = 2024, k: int = 5
) -> DataFrame:
    """The ``k`` most-rented movies of one calendar year; ties go to the lower key."""
    star = as_star(src, root)
    in_year = calendar(star.dates.filter(F.col("year") == year).select("date_id"))
    per_movie = partial_measures(star.rentals.join(in_year, "date_id", "left_semi"), ["movie_id"])
    movies = one_row_each(star.movies, "title", "genre", "rating")
    ranked = merge_measures(per_movie.join(movies, "movie_id"), ["movie_id", "title", "genre", "rating"])
    return (
        ranked.select(
            "movie_id",
            "title",
            "genre",
            "rating",
            F.col("n").alias("rental_count"),
            _money("amt_sum").alias("total_revenue"),
            mean2("amt_sum", "amt_n").alias("avg_rental_value"),
        )
        .orderBy(F.desc("rental_count"), "movie_id")
        .limit(k)
    )


def genre_monthly_revenue(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per genre and calendar month: count, fee sums, revenue and mean amount.

    Genre text is taken exactly, so case variants are separate groups.  The
    two fee sums need not add up to revenue: a NULL fee removes the amount.
    """
    star = as_star(src, root)
    dated = star.rentals.join(calendar(star.dates.select("date_id", "year", "month")), "date_id")
    per_movie_month = partial_measures(dated, ["movie_id", "year", "month"])
    joined = per_movie_month.join(genres_of(star.movies), "movie_id")
    grouped = merge_measures(joined, ["genre", "year", "month"])
    return grouped.select(
        "genre",
        "year",
        "month",
        F.col("n").alias("rental_count"),
        _money("fee_sum").alias("rental_revenue"),
        _money("late_sum").alias("late_fee_revenue"),
        _money("amt_sum").alias("total_revenue"),
        mean2("amt_sum", "amt_n").alias("avg_transaction_value"),
    ).orderBy(F.desc("year"), F.desc("month"), F.desc("total_revenue"), "genre")


def store_active_customers(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Per store: distinct customers, rentals and revenue since ``as_of - days``.

    Customers are counted from the fact's key, so unknown customers count.
    """
    star = as_star(src, root)
    grouped = partial_measures(
        _recent_store_rentals(star, as_of, days),
        ["store_id", "store_name", "city", "state"],
        [F.count_distinct("customer_id").alias("active_customers")],
    )
    return grouped.select(
        "store_id",
        "store_name",
        "city",
        "state",
        "active_customers",
        F.col("n").alias("rental_count"),
        _money("amt_sum").alias("total_revenue"),
    ).orderBy(F.desc("active_customers"), "store_id")


def store_late_returns(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per store, among returned rentals: late count and share, late-fee sum and mean.

    Late means ``late_fee > 0``; the mean late fee includes the zeros.
    """
    star = as_star(src, root)
    returned = star.rentals.filter(F.col("return_date").isNotNull()).join(
        store_list(star.stores.select("store_id", "store_name", "city")), "store_id"
    )
    grouped = partial_measures(returned, ["store_id", "store_name", "city"])
    return grouped.select(
        "store_id",
        "store_name",
        "city",
        F.col("n").alias("total_returns"),
        F.col("late_pos").alias("late_returns"),
        pct2("late_pos", "n").alias("late_return_percentage"),
        _money("late_sum").alias("total_late_fees"),
        mean2("late_sum", "late_n").alias("avg_late_fee"),
    ).orderBy(F.desc("late_return_percentage"), "store_id")


def genre_average_fees(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per genre: rentals, mean rental fee, mean late fee, mean amount and revenue."""
    star = as_star(src, root)
    per_movie = partial_measures(star.rentals, ["movie_id"])
    grouped = merge_measures(per_movie.join(genres_of(star.movies), "movie_id"), ["genre"])
    return grouped.select(
        "genre",
        F.col("n").alias("rental_count"),
        mean2("fee_sum", "fee_n").alias("avg_rental_fee"),
        mean2("late_sum", "late_n").alias("avg_late_fee"),
        mean2("amt_sum", "amt_n").alias("avg_total_fee"),
        _money("amt_sum").alias("total_revenue"),
    ).orderBy(F.desc("total_revenue"), "genre")


def monthly_revenue_trend(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Monthly revenue with running total, share of the total and change vs the previous row.

    Months come from the calendar row of each rental.  The change is
    ``100 * revenue / previous row's revenue``; the first row divides by its
    own value (so it is 100) and months without rentals are not rows.
    """
    star = as_star(src, root)
    dated = star.rentals.join(calendar(star.dates.select("date_id", "year", "month")), "date_id")
    monthly = dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.sum(F.col("rental_fee") + F.col("late_fee")).cast(MONEY_TOTAL).alias("monthly_revenue"),
    )
    # One row per month: a single-partition window over these rows is cheap.
    ordered = Window.orderBy("year", "month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.when(
        F.lag(F.lit(1), 1).over(ordered).isNull(), F.col("monthly_revenue")
    ).otherwise(F.lag("monthly_revenue", 1).over(ordered))
    return monthly.select(
        "year",
        "month",
        "rental_count",
        "monthly_revenue",
        F.sum("monthly_revenue").over(running).cast(MONEY_TOTAL).alias("running_total"),
        pct2("monthly_revenue", F.sum("monthly_revenue").over(Window.partitionBy()), money=True).alias(
            "percentage_of_total"
        ),
        pct2("monthly_revenue", previous, money=True).alias("month_over_month_change"),
    ).orderBy("year", "month")


def top_customers_of_year(
    src: "Star | SparkSession",
    root: str | None = None,
    *,
    year: int = 2024,
    min_rentals: int = 3,
    k: int = 10,
) -> DataFrame:
    """The ``k`` highest spenders of a year among customers with ``min_rentals`` rentals.

    First and last rental dates are taken over that year's rentals only.
    """
    star = as_star(src, root)
    in_year = calendar(star.dates.filter(F.col("year") == year).select("date_id"))
    per_customer = partial_measures(
        star.rentals.join(in_year, "date_id", "left_semi"),
        ["customer_id"],
        [F.min("rental_date").alias("first_rental_date"), F.max("rental_date").alias("last_rental_date")],
    ).filter(F.col("n") >= min_rentals)
    customers = star.unique_customers().select(
        "customer_id", full_name().alias("customer_name"), "city", "state", "loyalty_tier"
    )
    return (
        per_customer.join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "city",
            "state",
            "loyalty_tier",
            F.col("n").alias("rental_count"),
            _money("amt_sum").alias("total_spent"),
            mean2("amt_sum", "amt_n").alias("avg_transaction_value"),
            "first_rental_date",
            "last_rental_date",
        )
        .orderBy(F.desc_nulls_last("total_spent"), "customer_id")
        .limit(k)
    )


def repeat_rentals(src: "Star | SparkSession", root: str | None = None, *, min_times: int = 3) -> DataFrame:
    """(customer, movie) pairs rented at least ``min_times`` times, with whole days between first and last."""
    star = as_star(src, root)
    pairs = (
        star.rentals.groupBy("customer_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("times_rented"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
        )
        .filter(F.col("times_rented") >= min_times)
    )
    customers = star.unique_customers().select("customer_id", full_name().alias("customer_name"))
    movies = one_row_each(star.movies, "title", "genre")
    return (
        pairs.join(customers, "customer_id")
        .join(movies, "movie_id")
        .select(
            "customer_id",
            "movie_id",
            "customer_name",
            "title",
            "genre",
            "times_rented",
            "first_rental",
            "last_rental",
            whole_days("first_rental", "last_rental").alias("days_between_first_last"),
        )
        .orderBy(F.desc("times_rented"), "customer_name", "customer_id", "movie_id")
    )


def movie_utilization(src: "Star | SparkSession", root: str | None = None, *, k: int = 15) -> DataFrame:
    """The ``k`` movies with most rentals per owned copy, rented or not.

    Utilization is ``100 * distinct rental days / 365`` with no year filter, so
    it can exceed 100.  Per-copy figures are NULL for zero or unknown copies.
    """
    star = as_star(src, root)
    per_movie = star.rentals.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.count_distinct("date_id").alias("days_rented"),
        F.sum(F.col("rental_fee") + F.col("late_fee")).cast(MONEY_TOTAL).alias("total_revenue"),
    )
    movies = star.movies.select("movie_id", "title", "genre", "total_copies")
    joined = movies.join(per_movie, "movie_id", "left")
    return (
        joined.select(
            "movie_id",
            "title",
            "genre",
            "total_copies",
            F.coalesce("total_rentals", F.lit(0)).alias("total_rentals"),
            F.coalesce("days_rented", F.lit(0)).alias("days_rented"),
            "total_revenue",
        )
        .select(
            "*",
            ratio2("total_rentals", "total_copies").alias("rentals_per_copy"),
            ratio2(F.col("days_rented") * 100, F.lit(365)).alias("yearly_utilization_pct"),
            ratio2(cents("total_revenue"), F.col("total_copies").cast("long") * 100).alias("revenue_per_copy"),
        )
        .orderBy(F.desc_nulls_last("rentals_per_copy"), F.asc_nulls_last("movie_id"))
        .limit(k)
    )


def store_revenue_share(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Each store's share of revenue over known stores, and its revenue per rental.

    The mean divides by every rental, including those with a NULL amount.
    """
    star = as_star(src, root)
    stores = store_list(star.stores.select("store_id", "store_name", "city"))
    per_store = (
        store_totals(star)
        .join(stores, "store_id")
        .groupBy("store_id", "store_name", "city")
        .agg(F.sum("n").alias("rental_count"), F.sum("amt_sum").cast(MONEY_TOTAL).alias("total_revenue"))
    )
    with_total = per_store.withColumn("grand_total", per_store.agg(F.sum("total_revenue")).scalar())
    return with_total.select(
        *per_store.columns,
        pct2("total_revenue", F.col("grand_total"), money=True).alias("revenue_share_percentage"),
        mean2("total_revenue", "rental_count").alias("avg_revenue_per_rental"),
    ).orderBy(F.desc("revenue_share_percentage"), "store_id")


def customer_retention(src: "Star | SparkSession", root: str | None = None, *, days: int = 90) -> DataFrame:
    """Per customer: fractional days from joining to the first rental, and retention status.

    90.5 days is not retained; a negative gap is.  A customer without a join
    date who has rented is not retained.
    """
    star = as_star(src, root)
    first = customer_totals(star).select("customer_id", "first_rental_date")
    customers = star.unique_customers().select(
        "customer_id", full_name().alias("customer_name"), "join_date"
    )
    gap = fractional_days(midnight("join_date"), "first_rental_date")
    retained = RETAINED if days == 90 else f"Retained (rented within {days} days)"
    not_retained = NOT_RETAINED if days == 90 else f"Not retained (first rental after {days} days)"
    return (
        customers.join(first, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "join_date",
            "first_rental_date",
            F.when(F.col("first_rental_date").isNull(), F.lit(NO_RENTALS))
            .when(gap <= days, F.lit(retained))
            .otherwise(F.lit(not_retained))
            .alias("retention_status"),
            gap.alias("days_to_first_rental"),
        )
        .orderBy(F.asc_nulls_first("days_to_first_rental"), "customer_id")
    )


def quarterly_genre_share(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per quarter and genre: rentals, revenue, mean value and share of the quarter's rental count."""
    star = as_star(src, root)
    dated = star.rentals.join(calendar(star.dates.select("date_id", "year", "quarter")), "date_id")
    per_movie = partial_measures(dated, ["movie_id", "year", "quarter"])
    grouped = merge_measures(
        per_movie.join(genres_of(star.movies), "movie_id"), ["year", "quarter", "genre"]
    )
    quarter_total = F.sum("n").over(Window.partitionBy("year", "quarter"))
    return grouped.select(
        "year",
        "quarter",
        "genre",
        F.col("n").alias("rental_count"),
        _money("amt_sum").alias("quarterly_revenue"),
        mean2("amt_sum", "amt_n").alias("avg_rental_value"),
        pct2("n", quarter_total).alias("genre_share_percentage"),
    ).orderBy(F.desc("year"), "quarter", F.desc("quarterly_revenue"), "genre")


def store_genre_ranking(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Within each store, genres ranked by revenue and by rental count (ties share a rank)."""
    star = as_star(src, root)
    joined = star.rentals.join(store_list(star.stores.select("store_id", "store_name")), "store_id").join(
        genres_of(star.movies), "movie_id"
    )
    grouped = partial_measures(
        joined,
        ["store_id", "store_name", "genre"],
        [F.count_distinct("customer_id").alias("unique_customers")],
    )
    per_store = Window.partitionBy("store_id")
    return grouped.select(
        "store_id",
        "store_name",
        "genre",
        F.col("n").alias("rental_count"),
        "unique_customers",
        _money("amt_sum").alias("genre_revenue"),
        mean2("amt_sum", "n").alias("avg_value_per_rental"),
        F.rank().over(per_store.orderBy(F.desc_nulls_last("amt_sum"))).alias("revenue_rank"),
        F.rank().over(per_store.orderBy(F.desc("n"))).alias("popularity_rank"),
        pct2("amt_sum", F.sum("amt_sum").over(per_store), money=True).alias("store_genre_share"),
    ).orderBy("store_name", "revenue_rank", "store_id", "genre")
