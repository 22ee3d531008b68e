"""Cheap, refreshable estimates over the whole fact: distinct counts, quantiles, heavy hitters, samples.

* ``approx_store_unique_customers``: HyperLogLog++ (1% relative standard
  error) per store, replaced by an exact distinct count for stores whose
  estimate is small, so small stores are exact and large ones cost a sketch.
* ``approx_amount_quantiles_by_genre``: Greenwald-Khanna style
  ``percentile_approx`` with rank error at most ``n / accuracy``.
* ``approx_heavy_hitter_movies``: counts with map-side combine in one pass
  over the fact; only movies above the share threshold are kept.
* ``stratified_rental_sample``: independent Bernoulli draws per row; with the
  same fraction in every store the draw is stratified by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import amount
from starlens.model import Star, as_star
from starlens.operators.fact import genres_of

# Stores whose estimate is below this many customers get an exact count; with a 1% relative
# standard error an estimate of 200 cannot come from a true count below 100.
EXACT_BELOW = 200


def approx_store_unique_customers(
    src: "Star | SparkSession", root: str | None = None, *, rsd: float = 0.01, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Per store: estimated distinct customers and the exact number of rentals."""
    star = as_star(src, root)
    rows = star.rentals.filter(F.col("store_id").isNotNull())
    sketch = rows.groupBy("store_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("estimate"), F.count(F.lit(1)).alias("exact_rentals")
    )
    small = sketch.filter(F.col("estimate") < exact_below).select("store_id")
    exact = (
        rows.join(small, "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    return sketch.join(exact, "store_id", "left").select(
        "store_id",
        F.coalesce("exact", "estimate").cast("long").alias("approx_customers"),
        "exact_rentals",
    )


def approx_amount_quantiles_by_genre(
    src: "Star | SparkSession", root: str | None = None, *, accuracy: int = 1000
) -> DataFrame:
    """Per genre: the number of amounts and approximate 50th, 90th and 99th percentiles.

    Each returned percentile is an amount of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    star = as_star(src, root)
    priced = (
        star.rentals.select("movie_id", amount().alias("amount"))
        .filter(F.col("amount").isNotNull())
        .join(genres_of(star.movies), "movie_id")
    )
    grouped = priced.groupBy("genre").agg(
        F.count(F.lit(1)).alias("amount_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return grouped.select(
        "genre",
        "amount_count",
        *[F.col("q")[i].cast("decimal(6,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_hitter_movies(
    src: "Star | SparkSession", root: str | None = None, *, min_share: float = 0.01
) -> DataFrame:
    """Movies that each hold at least ``min_share`` of the rentals with a movie key."""
    star = as_star(src, root)
    counts = star.rentals.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    # The number of rentals with a movie key, as a scalar subquery evaluated once.
    joined = counts.withColumn("n", counts.agg(F.sum("est_count")).scalar())
    return joined.filter(F.col("est_count") >= F.col("n") * min_share).select(
        "movie_id", "est_count", (F.col("est_count") * 100.0 / F.col("n")).alias("est_share")
    )


def stratified_rental_sample(
    src: "Star | SparkSession", root: str | None = None, *, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A reproducible sample keeping each rental with probability ``fraction`` within its store.

    The draws are independent per row, so every store (NULL included) is
    sampled at the same rate.  A draw is a hash of the seed and the row's place
    in its Parquet file, so the same seed over the same files gives the same
    rows, however the files are split into tasks.
    """
    star = as_star(src, root)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return star.rentals.filter(F.pmod(place, F.lit(1 << 53)) < int(fraction * (1 << 53)))
