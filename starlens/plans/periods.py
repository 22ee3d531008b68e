"""Tables kept by month, so that a run replaces only the months that it changes."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import MONEY_TOTAL, amount, date_lit, midnight
from starlens.model import Star, as_star
from starlens.plans.feed_jobs import feed_winners, stage_merge
from starlens.plans.store import TableStore, run_folder
from starlens.plans.warehouse import DEFAULT_AS_OF, ensure_tables
from starlens.sources import feed

log = logging.getLogger("starlens.jobs")

DAY = ["store_id", "rental_day"]


def _month(day: str):
    return F.date_format(day, "yyyy-MM")


def daily_revenue(rentals: DataFrame) -> DataFrame:
    """Rentals, amounts and revenue per store and rental day; ``amount_count`` tells no revenue from none known."""
    rows = rentals.filter("store_id IS NOT NULL AND rental_date IS NOT NULL")
    return rows.groupBy("store_id", F.to_date("rental_date").alias("rental_day")).agg(
        F.count(F.lit(1)).alias("rental_count"), F.count(amount()).alias("amount_count"), F.sum(amount()).cast(MONEY_TOTAL).alias("revenue")
    )


def restate_daily_revenue(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Merge the store feed into rentals, bring the stored daily revenue up to date, and list the store days that it changed.

    Only rentals that the feed carries are looked at: their old versions are
    taken out of their days and the new ones added.  Of the stored table, which
    the first run builds, only months with such days are written again.  Merge
    and restatement become visible together, so a rerun finds nothing to change.
    """
    store = store or TableStore(spark, run_folder(spark, "restate"))
    ensure_tables(spark, root, store, "rentals")
    rentals, lines = store.read("rentals"), feed.read_feed(spark, root)
    if store.read_parts("daily_revenue") is None:
        store.commit(*store.stage_parts("daily_revenue", daily_revenue(rentals), _month("rental_day")))
    newest = feed_winners(feed.valid_feed_records(lines))
    outdated = daily_revenue(rentals.join(newest.select("rental_id"), "rental_id", "left_semi"))
    minus = [(-F.col(c)).alias(c) for c in ("rental_count", "amount_count", "revenue")]
    change = daily_revenue(newest).union(outdated.select(*DAY, *minus)).groupBy(*DAY).agg(
        *[F.sum(c).alias(f"{c}_change") for c in ("rental_count", "amount_count", "revenue")]
    )
    store.write("revenue_changes", change.filter("rental_count_change <> 0 OR amount_count_change <> 0 OR revenue_change <> 0"))
    change = store.read("revenue_changes")
    months = [r[0] for r in change.select(_month("rental_day")).distinct().collect()]
    known = store.read_parts("daily_revenue", months)
    if known is None:
        known = spark.createDataFrame([], daily_revenue(rentals).schema)
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_change", F.lit(0))
    both = known.join(change, DAY, "full").select(
        *DAY,
        F.coalesce("rental_count", F.lit(0)).alias("old_count"),
        total("rental_count").alias("new_count"),
        F.col("revenue").alias("old_revenue"),
        total("amount_count").alias("amount_count"),
        F.when(total("amount_count") > 0, total("revenue")).cast(MONEY_TOTAL).alias("new_revenue"),
    )
    changed = both.filter("old_count <> new_count OR NOT old_revenue <=> new_revenue").drop("amount_count")
    current = both.filter("new_count > 0").select(*DAY, F.col("new_count").alias("rental_count"), "amount_count", F.col("new_revenue").alias("revenue"))
    parts = store.stage_parts("daily_revenue", current, _month("rental_day"), months)
    report = store.stage("restated_days", changed.select(*DAY, "old_count", "new_count", "old_revenue", "new_revenue"))
    store.commit(stage_merge(store, lines), report, *parts)
    log.info("restatement: %d store days changed in %d months", report.row_count, len(months))
    return store.read("restated_days")


def customer_months(rentals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per customer and month, from the first rental's month to the last full month before ``as_of``."""
    end = F.trunc(date_lit(as_of), "month")
    rows = rentals.filter(F.col("customer_id").isNotNull() & (F.col("rental_date") < midnight(end)))
    active = rows.groupBy("customer_id", F.trunc("rental_date", "month").alias("active")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount()).alias("sum")
    )
    by_month = Window.partitionBy("customer_id").orderBy("active")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = active.select(
        "*",
        F.sum("n").over(so_far).alias("rentals_to_date"),
        F.sum("sum").over(so_far).cast(MONEY_TOTAL).alias("revenue_to_date"),
        F.add_months(F.coalesce(F.lead("active").over(by_month), end), -1).alias("last"),
    )
    # Idle months follow the active one before them.
    months = spans.withColumn("month", F.explode(F.sequence("active", "last", F.expr("INTERVAL 1 MONTH"))))
    rented = F.col("month") == F.col("active")
    return months.select(
        "customer_id",
        "month",
        F.when(rented, F.col("n")).otherwise(0).alias("rental_count"),
        F.when(rented, F.col("sum")).cast(MONEY_TOTAL).alias("revenue"),
        "rentals_to_date",
        "revenue_to_date",
        F.months_between("month", "active").cast("int").alias("months_since_last_rental"),
    )


def customer_monthly_snapshot(
    src: "Star | SparkSession", root: str | None = None, *, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Monthly history of every renting customer, idle months included, stored so that a month can be read or replaced alone."""
    star = as_star(src, root)
    store = store or TableStore(star.spark, run_folder(star.spark, "snapshot"))
    months = customer_months(star.rentals, as_of)
    store.commit(*store.stage_parts("customer_months", months, _month("month")))
    stored = store.read_parts("customer_months")
    return months if stored is None else stored
