"""Building blocks over the rentals fact.

``partial_measures`` reduces rental rows to one row per group key with additive
partial aggregates (row count, sums and non-null counts of each fee and of the
amount).  Reports that group by a dimension attribute (genre, customer state)
first reduce the fact to the dimension's key, then join the much smaller result
to the dimension and re-add the partials with ``merge_measures``.  This keeps
the shuffle proportional to the number of groups rather than the number of
rentals when the dimension is too large to broadcast.

``customer_totals``, ``movie_totals`` and ``store_totals`` hold one row per key
with what several queries ask of it.  Spark leaves out the columns that a query
doesn't use; queries run together on a star that keeps results share the rows.

``calendar`` and ``store_list`` mark the two dimensions whose size has a fixed
bound (one row per day, one per store) for broadcasting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.model import Star


# Partial aggregates of a group of rentals, as SQL; ``late_pos`` counts late returns.
_PARTIAL_SQL = {
    "n": "count(1)",
    "amt_sum": "sum(rental_fee + late_fee)",
    "amt_n": "count(rental_fee + late_fee)",
    "fee_sum": "sum(rental_fee)",
    "fee_n": "count(rental_fee)",
    "late_sum": "sum(late_fee)",
    "late_n": "count(late_fee)",
    "late_pos": "count_if(late_fee > 0)",
}


def partial_exprs() -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in _PARTIAL_SQL.items()]


def partial_measures(rentals: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """One row per ``keys`` with additive partial measures of its rentals."""
    return rentals.groupBy(*keys).agg(*partial_exprs(), *(extra or []))


def merge_exprs() -> list[Column]:
    """Re-add partial measures after a join; sums stay NULL when all parts are."""
    return [F.expr(f"sum({c}) AS {c}") for c in _PARTIAL_SQL]


def merge_measures(df: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(*merge_exprs(), *(extra or []))


def _first_and_last() -> list[Column]:
    return [F.min("rental_date").alias("first_rental_date"), F.max("rental_date").alias("last_rental_date")]


def customer_totals(star: Star) -> DataFrame:
    """Rentals, money, first and last rental of each customer key in the fact."""
    used = ["customer_id", "n", "amt_sum", "amt_n", "late_sum", "first_rental_date", "last_rental_date"]
    return star.shared("customer_totals", lambda: partial_measures(star.rentals, ["customer_id"], _first_and_last()).select(*used))


def movie_totals(star: Star) -> DataFrame:
    """Rentals, money, customers, stores, first and last rental of each movie key in the fact."""
    reach = [F.count_distinct("customer_id").alias("unique_customers"), F.count_distinct("store_id").alias("stores_available_in")]
    used = ["movie_id", "n", "amt_sum", "late_pos", "unique_customers", "stores_available_in", "first_rental_date", "last_rental_date"]
    return star.shared("movie_totals", lambda: partial_measures(star.rentals, ["movie_id"], [*reach, *_first_and_last()]).select(*used))


def store_totals(star: Star) -> DataFrame:
    """Rentals, money and customers of each store key in the fact."""
    customers = F.count_distinct("customer_id").alias("unique_customers")
    used = ["store_id", "n", "amt_sum", "late_sum", "unique_customers"]
    return star.shared("store_totals", lambda: partial_measures(star.rentals, ["store_id"], [customers]).select(*used))


def one_row_each(movies: DataFrame, *attributes: str) -> DataFrame:
    """The catalogue with one row per ``movie_id``: the first by ``attributes`` where a key is listed twice, missing values last."""
    order = F.struct(*[c for a in attributes for c in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))])
    first = movies.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min(order).alias("first"))
    return first.select("movie_id", *[f"first.{a}" for a in attributes])


def genres_of(movies: DataFrame) -> DataFrame:
    """Each (movie_id, genre) of the catalogue once, so that a title listed twice doesn't count its rentals twice."""
    return movies.select("movie_id", "genre").distinct()


def calendar(dates: DataFrame) -> DataFrame:
    """The calendar, broadcast: one row per day, so its size has a fixed bound."""
    return F.broadcast(dates)


def store_list(stores: DataFrame) -> DataFrame:
    """The store list, one row per store.  It grows with the business, so Spark decides by its size whether to broadcast it."""
    return stores
