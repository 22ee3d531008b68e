"""Analytical views for dashboards: customer value, store performance, movie popularity.

Each view keeps every dimension row; an entity without rentals has zero counts
and NULL sums, dates and means.  Breadth measures that depend on another
dimension (genres a customer rented, stores they used) are counted on the
dimension side, from distinct key pairs, so a repeated catalogue key never
inflates a count of rentals.

Plan shape: every per-entity aggregate is keyed by the entity's id and
computed with partial (map-side) aggregation, then left-joined from the
dimension.  Aggregates keyed by the same column share one hash partitioning,
so joining them adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import (
    MONEY_TOTAL,
    as_date,
    date_lit,
    fractional_days,
    full_name,
    mean2,
    midnight,
    pct2,
    ratio2,
)
from starlens.model import Star, as_star
from starlens.operators.fact import customer_totals, movie_totals, one_row_each, store_list, store_totals
from starlens.operators.reports import DEFAULT_AS_OF

NEVER_RENTED = "Never Rented"


def customer_value(src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value, breadth and recency for every customer, including those who never rented.

    Recency is fractional days from the last rental to midnight of ``as_of``
    and may be negative.  Unknown movie or store keys add revenue but not
    breadth.
    """
    star = as_star(src, root)
    rentals = star.rentals
    totals = customer_totals(star)
    genres = (
        rentals.select("customer_id", "movie_id")
        .distinct()
        .join(star.movies.select("movie_id", "genre").filter(F.col("genre").isNotNull()), "movie_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("genre").alias("genres_rented"))
    )
    stores_used = (
        rentals.select("customer_id", "store_id")
        .join(store_list(star.stores.select("store_id")), "store_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count_distinct("store_id").alias("stores_used"))
    )
    customers = star.unique_customers()
    joined = (
        customers.join(totals, "customer_id", "left")
        .join(genres, "customer_id", "left")
        .join(stores_used, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        full_name().alias("customer_name"),
        "city",
        "state",
        "join_date",
        "loyalty_tier",
        F.coalesce("n", F.lit(0)).alias("total_rentals"),
        F.col("amt_sum").cast(MONEY_TOTAL).alias("lifetime_value"),
        F.coalesce("genres_rented", F.lit(0)).alias("genres_rented"),
        F.coalesce("stores_used", F.lit(0)).alias("stores_used"),
        "first_rental_date",
        "last_rental_date",
        fractional_days("last_rental_date", midnight(date_lit(as_of))).alias("days_since_last_rental"),
        mean2("amt_sum", "amt_n").alias("avg_transaction_value"),
        F.col("late_sum").cast(MONEY_TOTAL).alias("total_late_fees_paid"),
    )


def store_performance(src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals per store, late-fee share, and rentals and revenue annualized over days open.

    Annualized figures are ``365 * total / days open`` and NULL on the opening
    day or without an opening date.  Genres and movies count only rentals whose
    movie is in the catalogue; customers are counted from the fact.
    """
    star = as_star(src, root)
    rentals = star.rentals
    totals = store_totals(star)
    store_movies = rentals.select("store_id", "movie_id").distinct()
    catalogue = star.movies.select("movie_id", "genre")
    breadth = (
        store_movies.join(catalogue, "movie_id")
        .groupBy("store_id")
        .agg(
            F.count_distinct("genre").alias("unique_genres_offered"),
            F.count_distinct("movie_id").alias("unique_movies_rented"),
        )
    )
    days_open = f"datediff(DATE '{as_date(as_of).isoformat()}', opened_date)"
    joined = star.stores.join(totals, "store_id", "left").join(breadth, "store_id", "left")
    return joined.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        "opened_date",
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
        F.coalesce("n", F.lit(0)).alias("total_rentals"),
        F.col("amt_sum").cast(MONEY_TOTAL).alias("total_revenue"),
        F.col("late_sum").cast(MONEY_TOTAL).alias("late_fee_revenue"),
        F.coalesce("unique_genres_offered", F.lit(0)).alias("unique_genres_offered"),
        F.coalesce("unique_movies_rented", F.lit(0)).alias("unique_movies_rented"),
        mean2("amt_sum", "coalesce(n, 0)").alias("avg_transaction_value"),
        pct2("late_sum", "amt_sum", money=True).alias("late_fee_percentage"),
        ratio2("coalesce(n, 0) * 365", days_open).alias("annualized_rentals"),
        ratio2("amt_sum * 100 * 365", f"{days_open} * 100").alias("annualized_revenue"),
    )


def _days_label(first_rental, as_of) -> F.Column:
    """``'<days> days'`` with two decimals, or ``'Never Rented'``."""
    micros = F.timestamp_diff("MICROSECOND", first_rental, midnight(date_lit(as_of)))
    rounded = ratio2(micros, F.lit(86_400_000_000))
    text = rounded.cast("decimal(20,2)").cast("string")
    return F.when(first_rental.isNull(), F.lit(NEVER_RENTED)).otherwise(F.concat(text, F.lit(" days")))


def movie_popularity(src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Demand per catalogue row: rentals, customers, stores, revenue, dates, lateness and age.

    Unlike the store late-return report, the late rate divides by all rentals.
    Keyless catalogue rows match no rentals and show as never rented.
    """
    star = as_star(src, root)
    joined = star.movies.join(movie_totals(star), "movie_id", "left")
    total = F.coalesce("n", F.lit(0))
    return joined.select(
        "movie_id",
        "title",
        "genre",
        "release_year",
        "rating",
        "daily_rental_rate",
        "total_copies",
        total.alias("total_rentals"),
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
        F.coalesce("stores_available_in", F.lit(0)).alias("stores_available_in"),
        F.col("amt_sum").cast(MONEY_TOTAL).alias("total_revenue_generated"),
        "first_rental_date",
        "last_rental_date",
        F.coalesce("late_pos", F.lit(0)).alias("late_returns_count"),
        ratio2("coalesce(n, 0)", "total_copies").alias("rentals_per_copy"),
        mean2("amt_sum", "coalesce(n, 0)").alias("avg_revenue_per_rental"),
        _days_label(F.col("first_rental_date"), as_of).alias("days_since_first_rental"),
        pct2("coalesce(late_pos, 0)", "coalesce(n, 0)").alias("late_return_rate"),
    ).orderBy(F.desc("total_rentals"), F.asc_nulls_last("movie_id"))


def enrich_rentals(star: Star) -> DataFrame:
    """The fact with the main attributes of its four dimensions; one row per rental row.

    Unknown or NULL keys give NULL attributes and the rental is kept.  When the
    catalogue holds several rows for one key, the first by title, genre and
    rating (missing values last) supplies the attributes, so rentals are not
    multiplied.
    """
    movies = one_row_each(star.movies, "title", "genre", "rating")
    customers = star.unique_customers().select(
        "customer_id", full_name().alias("customer_name"), "loyalty_tier"
    )
    dates = F.broadcast(star.dates.select("date_id", "full_date", "year"))
    stores = store_list(star.stores.select("store_id", "store_name"))
    return (
        star.rentals.join(dates, "date_id", "left")
        .join(stores, "store_id", "left")
        .join(movies, "movie_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "rental_id",
            "date_id",
            "movie_id",
            "customer_id",
            "store_id",
            "rental_date",
            "return_date",
            "rental_fee",
            "late_fee",
            "payment_method",
            (F.col("rental_fee") + F.col("late_fee")).alias("amount"),
            "full_date",
            "year",
            "title",
            "genre",
            "rating",
            "customer_name",
            "loyalty_tier",
            "store_name",
        )
    )


VIEW_NAMES = ("customer_value", "store_performance", "movie_popularity")


def register_views(star: Star, *, as_of=DEFAULT_AS_OF) -> list[str]:
    """Name the three views for SQL use in the session; a name already registered is kept.

    The views stay lazy: each SQL query over them re-reads the current tables.
    Returns the names registered by this call.
    """
    builders = {"customer_value": customer_value, "store_performance": store_performance, "movie_popularity": movie_popularity}
    added = []
    for name in VIEW_NAMES:
        if not star.spark.catalog.tableExists(name):
            builders[name](star, as_of=as_of).createTempView(name)
            added.append(name)
    return added
