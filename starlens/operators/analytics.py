"""Operational analytics over the rental star: time series, mixes, cohorts, scores and rankings.

These extend the fourteen standard reports with the questions a rental
business asks next: daily revenue per store, subtotal roll-ups, payment mix,
recency/frequency/monetary scores, cohort retention curves, lateness by hour,
co-rental affinity, visit gaps, first-time versus returning customers,
year-over-year growth, overdue rentals and customer/title de-duplication.

All are built from Spark built-ins with the same conventions as the reports:
rentals count as they stand, amounts are ``rental_fee + late_fee`` (NULL if
either is), money is exact DECIMAL and ratios are rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import (
    MONEY_TOTAL,
    amount,
    as_timestamp,
    cents,
    date_lit,
    fractional_days,
    mean2,
    money_sum,
    pct2,
    ratio2,
    standard_label,
    tidy_key,
    timestamp_lit,
)
from starlens.model import Star, as_star, read_table
from starlens.operators.fact import calendar, genres_of, merge_measures, partial_measures, store_list
from starlens.operators.ordering import lower_median, positions_of, running_sum
from starlens.operators.reports import DEFAULT_AS_OF
from starlens.session import written

DEFAULT_AS_OF_TS = dt.datetime(2026, 1, 1)
EPOCH = dt.datetime(1970, 1, 1)

# Standardized payment methods, one output column each.
PAYMENT_METHODS = ("credit_card", "debit_card", "cash", "gift_card", "mobile_wallet")


def daily_store_revenue(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Rentals, revenue and late-fee revenue per store and rental day (the timestamp's day)."""
    star = as_star(src, root)
    rows = star.rentals.filter(F.col("store_id").isNotNull() & F.col("rental_date").isNotNull())
    return rows.groupBy("store_id", F.to_date("rental_date").alias("rental_day")).agg(
        F.count(F.lit(1)).alias("rental_count"),
        money_sum(amount()).alias("revenue"),
        money_sum("late_fee").alias("late_fee_revenue"),
    )


def genre_month_rollup(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Rentals and revenue by genre, year and month, with subtotals and a grand total.

    ``level`` tells detail rows (0) from subtotals per genre and year (1), per
    genre (2) and the grand total (3), so a NULL genre or month in the data is
    never confused with a subtotal.
    """
    star = as_star(src, root)
    dated = star.rentals.join(calendar(star.dates.select("date_id", "year", "month")), "date_id")
    per_movie = partial_measures(dated, ["movie_id", "year", "month"])
    joined = per_movie.join(genres_of(star.movies), "movie_id")
    rolled = joined.rollup("genre", "year", "month").agg(
        F.grouping_id().alias("_gid"), F.sum("n").alias("rental_count"), F.sum("amt_sum").alias("amt")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("level"),
        "genre",
        "year",
        "month",
        "rental_count",
        F.col("amt").cast(MONEY_TOTAL).alias("total_revenue"),
    )


def standard_payment(c: "F.Column | str" = "payment_method") -> F.Column:
    """Payment method trimmed, lower-cased, inner spaces as underscores; empty is NULL."""
    text = F.regexp_replace(standard_label(c), " ", "_")
    return F.when(text != "", text)


def store_payment_mix(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per store, rentals by standardized payment method, one column per method.

    Rows are first counted per (store, standardized method), so the text
    clean-up runs once per row and the per-store pivot works on a handful of
    counts.
    """
    star = as_star(src, root)
    per_method = (
        star.rentals.filter(F.col("store_id").isNotNull())
        .select("store_id", standard_payment().alias("method"))
        .groupBy("store_id", "method")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    method = F.col("method")

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return per_method.groupBy("store_id").agg(
        *[rows_where(method == name).alias(name) for name in PAYMENT_METHODS],
        rows_where(method.isNotNull() & ~method.isin(*PAYMENT_METHODS)).alias("other"),
        rows_where(method.isNull()).alias("missing"),
        F.sum("n").alias("total_rentals"),
    )


def customer_rfm_scores(src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per renting customer, each scored 1 (worst) to 5 (best).

    Customers are sorted worst to best (most days since renting, fewest
    rentals, least money), ties by customer_id; position p of n scores
    ``floor(5 * (p - 1) / n) + 1``.  Positions are counted with
    :func:`~starlens.operators.ordering.positions_of`, never in one task.
    """
    star = as_star(src, root)
    per_customer = star.rentals.groupBy("customer_id").agg(
        F.max("rental_date").alias("last_rental"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(amount()), F.lit(0)).cast(MONEY_TOTAL).alias("monetary"),
    )
    known = star.unique_customers().select("customer_id")
    scored = per_customer.filter(F.col("last_rental").isNotNull()).join(known, "customer_id").select(
        "customer_id",
        F.datediff(date_lit(as_of), F.to_date("last_rental")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    scored = positions_of(
        scored,
        "customer_id",
        {"p_r": -F.col("recency_days"), "p_f": F.col("frequency"), "p_m": F.col("monetary")},
    )
    # The number of scored customers, as a scalar subquery evaluated once.
    counted = scored.withColumn("n", scored.agg(F.count(F.lit(1))).scalar())

    def score(p: str) -> F.Column:
        return (F.floor((F.col(p) - 1) * 5 / F.col("n")) + 1).cast("int")

    return counted.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("p_r").alias("r_score"),
        score("p_f").alias("f_score"),
        score("p_m").alias("m_score"),
    )


def join_cohort_activity(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Activity of join-month cohorts over the months since joining, for retention curves."""
    star = as_star(src, root)
    members = (
        star.unique_customers()
        .filter(F.col("join_date").isNotNull())
        .select(
            "customer_id",
            F.trunc("join_date", "month").alias("cohort_month"),
            (F.year("join_date") * 12 + F.month("join_date")).alias("join_index"),
        )
    )
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = partial_measures(
        star.rentals.filter(F.col("rental_date").isNotNull()).withColumn(
            "rental_index", F.year("rental_date") * 12 + F.month("rental_date")
        ),
        ["customer_id", "rental_index"],
    )
    activity = (
        monthly.join(members, "customer_id")
        .groupBy("cohort_month", (F.col("rental_index") - F.col("join_index")).alias("months_since_join"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("n").alias("rental_count"),
            F.sum("amt_sum").cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    return activity.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        F.col("months_since_join").cast("int").alias("months_since_join"),
        "cohort_size",
        "active_customers",
        "rental_count",
        "revenue",
    )


def rental_duration_by_genre(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """How long returned rentals stay out per genre: mean, lower median, maximum and share over 72 hours.

    Rentals are first counted per (movie, duration), so a popular title is one
    row per distinct duration before the join with the catalogue.
    """
    star = as_star(src, root)
    micros = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date"))
    per_movie = (
        star.rentals.filter(
            F.col("rental_date").isNotNull()
            & F.col("return_date").isNotNull()
            & (F.col("return_date") >= F.col("rental_date"))
        )
        .groupBy("movie_id", micros.alias("us"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    returned = per_movie.join(genres_of(star.movies), "movie_id")
    hour = 3_600_000_000
    stats = returned.groupBy("genre").agg(
        F.sum("n").alias("returned_count"),
        (F.sum(F.col("us").cast("double") * F.col("n")) / F.sum("n") / hour).alias("avg_hours"),
        (F.max("us") / hour).alias("max_hours"),
        F.sum(F.when(F.col("us") > 72 * hour, F.col("n")).otherwise(F.lit(0))).alias("_over"),
    )
    median = lower_median(returned, ["genre"], "us", "_median_us", weight="n")
    return stats.join(median, stats["genre"].eqNullSafe(median["genre"])).select(
        stats["genre"],
        "returned_count",
        "avg_hours",
        (F.col("_median_us") / hour).alias("median_hours"),
        "max_hours",
        pct2("_over", "returned_count").alias("share_over_72h"),
    )


def late_rate_by_weekday_hour(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Share of rentals with a late fee by ISO weekday (1 = Monday) and hour of the rental."""
    star = as_star(src, root)
    rows = star.rentals.filter(F.col("rental_date").isNotNull() & F.col("late_fee").isNotNull())
    weekday = ((F.dayofweek("rental_date") + 5) % 7 + 1).alias("weekday")
    grouped = rows.groupBy(weekday, F.hour("rental_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("rental_count"), F.count_if(F.col("late_fee") > 0).alias("late_count")
    )
    return grouped.select("weekday", "hour", "rental_count", "late_count", pct2("late_count", "rental_count").alias("late_pct"))


def _one_title(movies: DataFrame) -> DataFrame:
    """One title per movie key (the smallest when the catalogue repeats a key)."""
    return movies.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min("title").alias("title"))


def top_movies_per_store(src: "Star | SparkSession", root: str | None = None, *, k: int = 3) -> DataFrame:
    """The ``k`` most-rented catalogue movies within each store; ties go to the lower movie_id."""
    star = as_star(src, root)
    known_movies = star.movies.select("movie_id").filter(F.col("movie_id").isNotNull()).distinct()
    counts = (
        star.rentals.join(store_list(star.stores.select("store_id")), "store_id", "left_semi")
        .join(known_movies, "movie_id", "left_semi")
        .groupBy("store_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )
    # One row per (store, movie): the per-store window is bounded by the catalogue size.
    ranked = counts.withColumn(
        "movie_rank",
        F.row_number().over(Window.partitionBy("store_id").orderBy(F.desc("rental_count"), "movie_id")),
    ).filter(F.col("movie_rank") <= k)
    return ranked.join(_one_title(star.movies), "movie_id").select(
        "store_id", "movie_rank", "movie_id", "title", "rental_count"
    )


# Pairs that one task makes and counts.  A basket of HOT_BASKET movies has as many; larger ones are spread over several tasks.
PAIRS_A_TASK = 2_000_000
HOT_BASKET = 2000


def movie_co_rental_pairs(
    src: "Star | SparkSession", root: str | None = None, *, min_customers: int = 5, hot_basket: int = HOT_BASKET
) -> DataFrame:
    """Pairs of movies rented by at least ``min_customers`` of the same customers, with Jaccard similarity.

    Only movies with at least ``min_customers`` customers can form such a
    pair, so the others are dropped before the customer self-join.  Pairs grow
    with the square of a basket, so the join gets tasks by their number rather
    than by the baskets' bytes, and no task holds more counts than fit in its
    memory.  A customer with more than ``hot_basket`` such movies is salted: one
    side of the self-join spreads the basket over salt values and the other side
    is copied once per salt, so each pair is still produced exactly once.
    """
    star = as_star(src, root)
    pairs = (
        star.rentals.filter(F.col("customer_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("customer_id", "movie_id")
        .distinct()
    )
    audience = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("customers"))
    basket = pairs.join(audience.filter(F.col("customers") >= min_customers), "movie_id", "left_semi")
    sized = written(basket.join(basket.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size")), "customer_id"))
    made = (sized.agg(F.sum("size")).first()[0] or 0) / 2
    tasks = max(int(star.spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(made / PAIRS_A_TASK))
    salts = F.least("size", F.ceil(F.pow(F.col("size") / hot_basket, F.lit(2))))
    a = sized.select("customer_id", F.col("movie_id").alias("movie_id_a"), F.pmod(F.xxhash64("movie_id"), salts).alias("salt"))
    b = sized.select("customer_id", F.col("movie_id").alias("movie_id_b"), F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)).alias("salt"))
    shared = (
        a.repartition(tasks, "customer_id", "salt")
        .join(b.repartition(tasks, "customer_id", "salt"), ["customer_id", "salt"])
        .filter(F.col("movie_id_a") < F.col("movie_id_b"))
        .groupBy("movie_id_a", "movie_id_b")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
        .filter(F.col("shared_customers") >= min_customers)
    )
    # All customers of a movie that is left are still there.
    ca = sized.groupBy(F.col("movie_id").alias("movie_id_a")).agg(F.count(F.lit(1)).alias("customers_a"))
    cb = ca.toDF("movie_id_b", "customers_b")
    joined = shared.join(ca, "movie_id_a").join(cb, "movie_id_b")
    return joined.select(
        "movie_id_a",
        "movie_id_b",
        "shared_customers",
        "customers_a",
        "customers_b",
        (F.col("shared_customers") / (F.col("customers_a") + F.col("customers_b") - F.col("shared_customers"))).alias(
            "jaccard"
        ),
    )


def customer_rental_gaps(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per customer: rentals, first and last, mean and longest gap in days between consecutive rentals.

    The longest gap is found per (customer, month) and between consecutive
    months, so a heavy customer's history is never ordered in a single task.
    """
    star = as_star(src, root)
    rows = star.rentals.filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()).distinct()
    totals = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    stamps = rows.select("customer_id", "rental_date").distinct().withColumn("month", F.trunc("rental_date", "month"))
    inside = Window.partitionBy("customer_id", "month").orderBy("rental_date")
    within = (
        stamps.withColumn("gap", fractional_days(F.lag("rental_date").over(inside), F.col("rental_date")))
        .groupBy("customer_id")
        .agg(F.max("gap").alias("gap_inside"))
    )
    edges = stamps.groupBy("customer_id", "month").agg(F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    across = (
        edges.withColumn("gap", fractional_days(F.lag("hi").over(by_month), F.col("lo")))
        .groupBy("customer_id")
        .agg(F.max("gap").alias("gap_across"))
    )
    joined = totals.join(within, "customer_id").join(across, "customer_id")
    several = F.col("rental_count") > 1
    return joined.select(
        "customer_id",
        "rental_count",
        "first_rental",
        "last_rental",
        F.when(several, fractional_days("first_rental", "last_rental") / (F.col("rental_count") - 1)).alias(
            "mean_gap_days"
        ),
        F.when(several, F.coalesce(F.greatest("gap_inside", "gap_across"), F.lit(0.0))).alias("max_gap_days"),
    )


def new_vs_returning_monthly(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per calendar month of rental_date: first-time versus returning customers and their revenue."""
    star = as_star(src, root)
    rows = star.rentals.filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull())
    monthly = partial_measures(
        rows.withColumn("year", F.year("rental_date")).withColumn("month", F.month("rental_date")),
        ["customer_id", "year", "month"],
    )
    first = rows.groupBy("customer_id").agg(F.min("rental_date").alias("first_rental"))
    tagged = monthly.join(first, "customer_id").withColumn(
        "is_new", (F.year("first_rental") == F.col("year")) & (F.month("first_rental") == F.col("month"))
    )
    grouped = tagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if("is_new").alias("new_customers"),
        F.sum(F.when(F.col("is_new"), F.col("amt_sum"))).cast(MONEY_TOTAL).alias("new_revenue"),
        F.sum(F.when(~F.col("is_new"), F.col("amt_sum"))).cast(MONEY_TOTAL).alias("returning_revenue"),
    )
    return grouped.select(
        "year",
        "month",
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        "new_revenue",
        "returning_revenue",
    )


def genre_revenue_yoy(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Revenue per genre and calendar year with the previous year's revenue and growth."""
    star = as_star(src, root)
    dated = star.rentals.join(
        calendar(star.dates.filter(F.col("year").isNotNull()).select("date_id", "year")), "date_id"
    )
    per_movie = partial_measures(dated, ["movie_id", "year"])
    yearly = merge_measures(per_movie.join(genres_of(star.movies), "movie_id"), ["genre", "year"])
    by_year = Window.partitionBy("genre").orderBy("year")
    prior_year = F.lag("year").over(by_year)
    prior = F.when(prior_year == F.col("year") - 1, F.lag("amt_sum").over(by_year))
    staged = yearly.select("genre", "year", F.col("amt_sum").cast(MONEY_TOTAL).alias("revenue"), prior.cast(MONEY_TOTAL).alias("prev_revenue"))
    return staged.select(
        "genre",
        "year",
        "revenue",
        "prev_revenue",
        ratio2((cents("revenue") - cents("prev_revenue")) * 100, cents("prev_revenue")).alias("growth_pct"),
    )


def store_monthly_rank(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Stores ranked by revenue within each calendar month; equal revenues share a rank, no gaps."""
    star = as_star(src, root)
    dated = star.rentals.join(store_list(star.stores.select("store_id")), "store_id", "left_semi").join(
        calendar(
            star.dates.filter(F.col("year").isNotNull() & F.col("month").isNotNull()).select("date_id", "year", "month")
        ),
        "date_id",
    )
    monthly = dated.groupBy("year", "month", "store_id").agg(money_sum(amount()).alias("revenue"))
    in_month = Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("revenue"))
    return monthly.select("year", "month", "store_id", "revenue", F.dense_rank().over(in_month).alias("revenue_rank"))


def late_return_without_fee(src: "Star | SparkSession", root: str | None = None, *, terms: DataFrame | None = None) -> DataFrame:
    """Returned rentals kept beyond the agreed days for which no version of the rental carries a late fee.

    The greatest number of agreed days counts, as extensions add rows.  Rentals
    without agreed days are left out, and repeated rows are listed once.
    """
    star = as_star(src, root)
    terms = read_table(star.spark, root, "rental_terms") if terms is None else terms
    agreed = terms.filter(F.col("rental_days").isNotNull()).groupBy("rental_id").agg(F.max("rental_days").alias("rental_days"))
    charged = star.rentals.filter(F.col("late_fee") > 0).select("rental_id")
    day = 86_400_000_000
    overdue = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")) - F.col("rental_days").cast("long") * day
    late = star.rentals.join(agreed, "rental_id").withColumn("overdue", overdue).filter(F.col("overdue") > 0).distinct()
    return late.join(charged, "rental_id", "left_anti").select(
        "rental_id",
        "customer_id",
        "movie_id",
        "store_id",
        "rental_date",
        "return_date",
        "late_fee",
        "rental_days",
        (F.col("overdue") / day).alias("overdue_days"),
    )


def overdue_open_rentals(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF_TS, days: int = 7
) -> DataFrame:
    """Rentals still out at ``as_of`` that were taken at least ``days`` earlier.

    A rental id that any row shows as returned is not overdue.
    """
    star = as_star(src, root)
    cutoff = as_timestamp(as_of) - dt.timedelta(days=days)
    returned = star.rentals.filter(F.col("return_date").isNotNull()).select("rental_id").distinct()
    open_rows = (
        star.rentals.filter(
            F.col("return_date").isNull()
            & F.col("rental_date").isNotNull()
            & (F.col("rental_date") <= timestamp_lit(cutoff))
        )
        .distinct()
        .join(returned, "rental_id", "left_anti")
    )
    return open_rows.select(
        "rental_id",
        "customer_id",
        "movie_id",
        "store_id",
        "rental_date",
        fractional_days("rental_date", timestamp_lit(as_of)).alias("days_out"),
    )


def revenue_by_customer_state(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Rentals, renting customers and revenue by the customer's home state."""
    star = as_star(src, root)
    per_customer = partial_measures(star.rentals, ["customer_id"])
    joined = per_customer.join(star.unique_customers().select("customer_id", "state"), "customer_id")
    grouped = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers_renting"),
        F.sum("n").alias("rental_count"),
        F.sum("amt_sum").cast(MONEY_TOTAL).alias("revenue"),
    )
    return grouped.select(
        "state", "customers_renting", "rental_count", "revenue", mean2("revenue", "customers_renting").alias("revenue_per_customer")
    )


def customer_store_spread(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Per customer: stores used, rentals, main store (most rentals, lower id on ties) and its share."""
    star = as_star(src, root)
    per_store = (
        star.rentals.filter(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("customer_id", "store_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_store.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stores_used"),
        F.sum("n").alias("rental_count"),
        F.max(F.struct(F.col("n"), (-F.col("store_id")).alias("neg_store"))).alias("main"),
    )
    return grouped.select(
        "customer_id",
        "stores_used",
        "rental_count",
        (-F.col("main.neg_store")).alias("main_store_id"),
        pct2("main.n", "rental_count").alias("main_store_share"),
    )


def tier_revenue_summary(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Customers, renting customers and revenue per loyalty tier, labels standardized."""
    star = as_star(src, root)
    label = standard_label("loyalty_tier")
    customers = star.unique_customers().select(
        "customer_id", F.when(label.isNull() | (label == ""), F.lit("unknown")).otherwise(label).alias("tier")
    )
    per_customer = partial_measures(star.rentals, ["customer_id"])
    joined = customers.join(per_customer, "customer_id", "left")
    grouped = joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("n").alias("active_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rental_count"),
        F.sum("amt_sum").cast(MONEY_TOTAL).alias("revenue"),
    )
    return grouped.select(
        "tier",
        "customers",
        "active_customers",
        "rental_count",
        "revenue",
        mean2("revenue", "active_customers").alias("revenue_per_active"),
    )


def customer_email_groups(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Customers sharing an email once case, surrounding space and Unicode form are ignored."""
    star = as_star(src, root)
    keyed = star.unique_customers().select("customer_id", tidy_key("email").alias("email_key"))
    grouped = (
        keyed.filter(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.count_distinct("customer_id").alias("customer_count"), F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    )
    return grouped.filter(F.col("customer_count") >= 2)


def title_duplicates(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Titles shared by several movie keys once case, spacing and Unicode form are ignored."""
    star = as_star(src, root)
    keyed = star.movies.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull()).select(
        "movie_id", tidy_key("title", collapse_spaces=True, keep_empty=True).alias("title_key")
    )
    grouped = keyed.groupBy("title_key").agg(
        F.count_distinct("movie_id").alias("movie_count"), F.array_sort(F.collect_set("movie_id")).alias("movie_ids")
    )
    return grouped.filter(F.col("movie_count") >= 2)


def date_key_mismatches(src: "Star | SparkSession", root: str | None = None) -> DataFrame:
    """Rentals whose calendar key names another day than their rental timestamp."""
    star = as_star(src, root)
    days = calendar(
        star.dates.filter(F.col("full_date").isNotNull()).select("date_id", F.col("full_date").alias("calendar_day"))
    )
    # Only rentals that disagree with the calendar are shuffled to drop repeats.
    other_day = (F.col("date_id") == F.col("key")) & (F.col("day") != F.to_date("rental_date"))
    rows = star.rentals.join(days.toDF("key", "day"), other_day, "left_semi").distinct()
    joined = rows.join(days, "date_id").withColumn("rental_day", F.to_date("rental_date"))
    return joined.filter(F.col("calendar_day") != F.col("rental_day")).select(
        "rental_id",
        "date_id",
        "rental_day",
        "calendar_day",
        F.datediff("calendar_day", "rental_day").alias("day_offset"),
    )


def movie_peak_concurrency(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF_TS
) -> DataFrame:
    """Per movie: the most copies out at once, when that first happened, and whether it beat the copies owned.

    Periods are half-open ``[rental_date, return_date)`` (``as_of`` for open
    rentals), so a return and a new rental at the same instant do not overlap.
    The count of rentals out is a running sum of +1/-1 events, computed per
    (movie, day) with day offsets, so a popular title's history is never
    ordered in one task.
    """
    star = as_star(src, root)
    end = F.coalesce(F.col("return_date"), timestamp_lit(as_of))
    periods = (
        star.rentals.filter(F.col("movie_id").isNotNull() & F.col("rental_date").isNotNull())
        .distinct()
        .select("movie_id", F.col("rental_date").alias("start"), end.alias("end"))
        .filter(F.col("end") > F.col("start"))
    )
    # +1 when a copy goes out, -1 when it comes back; events at one instant are
    # added together by the running sum's RANGE frame, so a return and a new
    # rental at the same instant cancel before the count is read.
    events = periods.select("movie_id", F.col("start").alias("t"), F.lit(1).alias("d")).unionByName(
        periods.select("movie_id", F.col("end").alias("t"), F.lit(-1).alias("d"))
    )
    counted = running_sum(events, ["movie_id"], F.to_date("t"), [F.col("t")], "d", "out")
    # Highest count first, then the earliest instant: one aggregate per movie.
    earliest_first = F.struct(F.col("out"), (-F.timestamp_diff("MICROSECOND", timestamp_lit(EPOCH), F.col("t"))).alias("neg_t"))
    first_peak = counted.groupBy("movie_id").agg(
        F.max("out").alias("peak_out"), F.max_by("t", earliest_first).alias("peak_start")
    )
    movies = star.movies.filter(F.col("movie_id").isNotNull()).select("movie_id", "total_copies")
    joined = movies.join(first_peak, "movie_id", "left")
    peak = F.coalesce("peak_out", F.lit(0)).cast("long")
    return joined.select(
        "movie_id",
        "total_copies",
        peak.alias("peak_out"),
        "peak_start",
        (peak > F.col("total_copies")).alias("over_capacity"),
    )
