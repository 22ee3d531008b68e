"""Jobs that reshape the fact for downstream use: de-duplication, quarantine, wide table, calendar.

Each job builds a lazy DataFrame, writes it to a :class:`TableStore` and
returns the stored rows read back, so later jobs start from the written table
rather than from the lineage that produced it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import RENTAL_COLUMNS, Star, as_star, read_table
from starlens.operators.quality import invalid_fee, null_date, return_before_rental
from starlens.operators.views import enrich_rentals
from starlens.plans.store import TableStore, run_folder
from starlens.sources import calendar

log = logging.getLogger("starlens.jobs")


def latest_versions(rentals: DataFrame) -> DataFrame:
    """One row per rental_id: the most complete version of the rental.

    Preference: returned before not returned, then the latest return, the
    highest late fee, the highest rental fee (NULL fees lowest).  It is an
    aggregate (``max_by``), so a key repeated many times is reduced map-side.
    """
    preference = F.struct(
        F.col("return_date").isNotNull(), F.col("return_date"), F.col("late_fee"), F.col("rental_fee")
    )
    chosen = rentals.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), preference).alias("r"))
    return chosen.select("r.*")


def _dimension_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def quarantine_reasons(star: Star) -> DataFrame:
    """Distinct rentals rows with the sorted list of rules each breaks (possibly empty)."""
    rows = star.rentals.distinct()
    versions = rows.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_versions"))
    flagged = (
        rows.join(F.broadcast(_dimension_keys(star.dates, "date_id", "_d")), "date_id", "left")
        .join(_dimension_keys(star.movies, "movie_id", "_m"), "movie_id", "left")
        .join(_dimension_keys(star.customers, "customer_id", "_c"), "customer_id", "left")
        .join(_dimension_keys(star.stores, "store_id", "_s"), "store_id", "left")
        .join(versions, "rental_id")
    )

    def orphan(key: str, flag: str) -> Column:
        return F.col(key).isNotNull() & F.col(flag).isNull()

    rules = [
        ("invalid_fee", invalid_fee()),
        ("null_date", null_date()),
        ("orphan_customer", orphan("customer_id", "_c")),
        ("orphan_date", orphan("date_id", "_d")),
        ("orphan_movie", orphan("movie_id", "_m")),
        ("orphan_store", orphan("store_id", "_s")),
        ("repeated_key", F.col("_versions") > 1),
        ("return_before_rental", return_before_rental()),
    ]
    names = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules])
    reasons = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return flagged.select(*RENTAL_COLUMNS, reasons.alias("reasons"))


def deduplicate_rentals(src: "Star | SparkSession", root: str | None = None, *, store: TableStore | None = None) -> DataFrame:
    """Rentals reduced to one row per rental_id, written for downstream jobs and read back."""
    star = as_star(src, root)
    store = store or TableStore(star.spark, run_folder(star.spark, "dedupe"))
    store.write("rentals_dedup", latest_versions(star.rentals))
    return store.read("rentals_dedup")


def rental_quarantine(src: "Star | SparkSession", root: str | None = None, *, store: TableStore | None = None) -> DataFrame:
    """Quarantined rentals with every rule each breaks; the rest is written as the clean table.

    Both tables are committed together, so a reader never sees one without
    the other.
    """
    star = as_star(src, root)
    store = store or TableStore(star.spark, run_folder(star.spark, "quarantine"))
    tagged = quarantine_reasons(star)
    bad = store.stage("rentals_quarantine", tagged.filter(F.size("reasons") > 0))
    good = store.stage("rentals_clean", tagged.filter(F.size("reasons") == 0).drop("reasons"))
    store.commit(bad, good)
    return store.read("rentals_quarantine")


def rentals_enriched(src: "Star | SparkSession", root: str | None = None, *, store: TableStore | None = None) -> DataFrame:
    """The fact with dimension attributes as one wide table, written for ad-hoc analysis."""
    star = as_star(src, root)
    store = store or TableStore(star.spark, run_folder(star.spark, "enriched"))
    store.write("rentals_enriched", enrich_rentals(star))
    return store.read("rentals_enriched")


def repair_calendar(src: SparkSession, root: str | None = None, *, store: TableStore | None = None) -> DataFrame:
    """Repair the loaded calendar, log what changed, store it as the dates table and read it back."""
    store = store or TableStore(src, run_folder(src, "calendar-repair"))
    loaded = read_table(src, root, "dates")
    report = calendar.calendar_repair_report(loaded).collect()[0].asDict()
    log.info("calendar repair: %s", report)
    store.write("dates", calendar.repair_calendar(src, dates=loaded))
    return store.read("dates")


def build_calendar(src: SparkSession, root: str | None = None, *, start=None, end=None, store: TableStore | None = None) -> DataFrame:
    """Generate the calendar and store it as the dates table, replacing the previous one."""
    store = store or TableStore(src, run_folder(src, "calendar"))
    rentals = read_table(src, root, "rentals") if root is not None else None
    store.write("dates", calendar.build_calendar(src, root, start=start, end=end, rentals=rentals))
    return store.read("dates")
