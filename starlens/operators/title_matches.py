"""Titles that differ by a few characters, found without comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.measures import tidy_key
from starlens.model import Star, as_star
from starlens.sources import sheets


def near_keys(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """(left_key, right_key, edits) for all pairs of the two tables' ``key`` at most ``max_edits`` single-character edits apart.

    Cut into one piece more than there may be edits, a key keeps some piece
    whole, moved by ``max_edits`` places at most.  So right keys are filed under
    their length and each of their pieces, and left keys are looked up with the
    pieces they can share; only such pairs are compared.
    """
    pieces = F.sequence(F.lit(0), F.lit(max_edits))
    begin = lambda length, k: F.floor(k * length / (max_edits + 1)).cast("int")
    size = lambda length, k: begin(length, k + 1) - begin(length, k)
    filed = right.select(F.col("key").alias("right_key"), F.length("key").alias("length")).distinct()
    filed = filed.withColumn("k", F.explode(pieces))
    filed = filed.withColumn("piece", F.expr("right_key").substr(begin(F.col("length"), F.col("k")) + 1, size(F.col("length"), F.col("k"))))
    asked = left.select(F.col("key").alias("left_key")).distinct()
    shifts = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    asked = asked.withColumn("length", F.explode(F.transform(shifts, lambda d: F.length("left_key") + d))).filter("length > 0")
    asked = asked.withColumn("k", F.explode(pieces)).withColumn("shift", F.explode(shifts))
    at = begin(F.col("length"), F.col("k")) + F.col("shift")
    asked = asked.withColumn("at", at).filter("at >= 0").withColumn("piece", F.expr("left_key").substr(F.col("at") + 1, size(F.col("length"), F.col("k"))))
    pairs = asked.select("left_key", "length", "k", "piece").distinct().join(filed, ["length", "k", "piece"])
    edits = F.levenshtein("left_key", "right_key", max_edits)
    return pairs.select("left_key", "right_key", edits.alias("edits")).filter("edits >= 0").distinct()


def match_new_movies(src: "Star | SparkSession", root: str | None = None, *, sheet: DataFrame | None = None, max_edits: int = 2) -> DataFrame:
    """Movies of next season's sheet that the catalogue already holds under another key, misspelled titles included.

    Titles are compared without regard to case, spacing and Unicode form; a
    title left empty by that matches nothing.  ``sheet`` holds the new movies
    and is otherwise read from the sheet exports in ``root``.
    """
    star = as_star(src, root)
    new = sheet if sheet is not None else sheets.ingest_movie_sheet(star.spark, root)
    keyed = lambda movies: movies.filter("movie_id IS NOT NULL").withColumn("key", tidy_key("title", collapse_spaces=True)).filter("key IS NOT NULL")
    new, old = keyed(new), keyed(star.movies)
    found = near_keys(new, old, max_edits)
    new = new.select(F.col("key").alias("left_key"), F.col("movie_id").alias("new_movie_id"), F.col("title").alias("new_title"), F.col("release_year").alias("new_release_year"))
    old = old.select(F.col("key").alias("right_key"), "movie_id", "title", "release_year")
    columns = ("new_movie_id", "new_title", "new_release_year", "movie_id", "title", "release_year", "edits")
    return found.join(new, "left_key").join(old, "right_key").select(*columns).distinct()
