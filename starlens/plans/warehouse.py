"""Warehouse jobs: load the star, lay out the fact, materialize views, run the daily reports.

All of them write through a :class:`~starlens.plans.store.TableStore`, so each
result becomes visible in one commit and a rerun after a stop picks up where
the previous run ended.  Passing ``store`` reuses a warehouse; without it each
call works in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import STAR_TABLES, Star, load_star, read_table
from starlens.operators import quality, reports, views
from starlens.plans.store import TableStore, run_folder
from starlens.session import written

log = logging.getLogger("starlens.jobs")

DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Drop order: the fact first, as its keys refer to the dimensions.
DROP_ORDER = ("rentals", "dates", "movies", "customers", "stores")


def _count_rows(store: TableStore, names: tuple[str, ...], label: str) -> DataFrame:
    counts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_counts(star: Star) -> DataFrame:
    """Rows per star table, to verify a load: one count per table, unioned into one result."""
    counts = [
        getattr(star, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_star_tables(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Drop and recreate the five star tables from the source folder, then count their rows.

    Every source row is written unchanged under the declared schema (no
    dedupe, no repair, keys not enforced).  The drops are committed first, then
    all new versions together.
    """
    store = store or TableStore(spark, run_folder(spark, "star"))
    store.commit(*[store.stage_drop(t) for t in DROP_ORDER])
    staged = [store.stage(t, read_table(spark, root, t)) for t in STAR_TABLES]
    store.commit(*staged)
    return _count_rows(store, STAR_TABLES, "table_name")


def ensure_tables(spark: SparkSession, root: str, store: TableStore, *names: str) -> None:
    """Load those of the named tables that ``store`` lacks from ``root``."""
    store.commit(*[store.stage(t, read_table(spark, root, t)) for t in names if not store.exists(t)])


def rentals_layout(rentals: DataFrame, files: int | None = None) -> DataFrame:
    """The fact arranged for date filters and joins.

    Rows are range-partitioned on ``date_id`` and ``rental_date``, so each file
    covers a narrow key range (Parquet min/max statistics then let a
    ``date_id`` filter skip files) while a busy day can fill several files.
    Inside each file rows are ordered by ``rental_date``.
    """
    key = ("date_id", "rental_date")
    ranged = rentals.repartitionByRange(files, *key) if files else rentals.repartitionByRange(*key)
    return ranged.sortWithinPartitions("rental_date")


def write_rentals_layout(spark: SparkSession, root: str, *, store: TableStore | None = None, files: int | None = None) -> DataFrame:
    """Rewrite the rentals table in the date layout, replace it atomically and read it back."""
    store = store or TableStore(spark, run_folder(spark, "layout"))
    source = store.read("rentals") if store.exists("rentals") else read_table(spark, root, "rentals")
    store.write("rentals", rentals_layout(source, files), "rewrite")
    return store.read("rentals")


VIEW_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "customer_value": views.customer_value,
    "store_performance": views.store_performance,
    "movie_popularity": views.movie_popularity,
}


def materialize_views(spark: SparkSession, root: str, *, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Store the three dashboard views for ``as_of`` as tables and register them by name.

    Each view replaces its previous version in one commit.  A name that this
    warehouse registered before moves on to the new version, as its table has;
    a name that stands for anything else keeps its registration.
    """
    store = store or TableStore(spark, run_folder(spark, "views"))
    star = load_star(spark, root)
    staged = [store.stage(name, build(star, as_of=as_of)) for name, build in VIEW_BUILDERS.items()]
    store.commit(*staged)
    for name in VIEW_BUILDERS:
        if not spark.catalog.tableExists(name) or store.holds(spark.table(name), name):
            store.read(name).createOrReplaceTempView(name)
    return _count_rows(store, tuple(VIEW_BUILDERS), "view_name")


def daily_jobs(as_of) -> dict[str, Callable[[Star], DataFrame]]:
    """Every report, view and quality check of the daily run, by name."""
    jobs: dict[str, Callable[[Star], DataFrame]] = {
        "store_recent_rentals": lambda s: reports.store_recent_rentals(s, as_of=as_of),
        "top_movies_of_year": reports.top_movies_of_year,
        "genre_monthly_revenue": reports.genre_monthly_revenue,
        "store_active_customers": lambda s: reports.store_active_customers(s, as_of=as_of),
        "store_late_returns": reports.store_late_returns,
        "genre_average_fees": reports.genre_average_fees,
        "monthly_revenue_trend": reports.monthly_revenue_trend,
        "top_customers_of_year": reports.top_customers_of_year,
        "repeat_rentals": reports.repeat_rentals,
        "movie_utilization": reports.movie_utilization,
        "store_revenue_share": reports.store_revenue_share,
        "customer_retention": reports.customer_retention,
        "quarterly_genre_share": reports.quarterly_genre_share,
        "store_genre_ranking": reports.store_genre_ranking,
    }
    for name, build in VIEW_BUILDERS.items():
        jobs[name] = lambda s, build=build: build(s, as_of=as_of)
    for name, check in quality.CHECKS.items():
        jobs[name] = check.run
    jobs["quality_summary"] = quality.quality_summary
    return jobs


def run_daily_reports(
    spark: SparkSession, root: str, *, as_of=DEFAULT_AS_OF, store: TableStore | None = None, parallel: int = 4
) -> DataFrame:
    """Run every report, view and check for ``as_of``, store each result, resume after a stop.

    Results go to their own tables under the ``as_of`` date.  A job whose
    result is already committed is skipped, so a rerun after a stop does only
    the missing work and returns the same rows.  Up to ``parallel`` jobs run
    at once (Spark schedules concurrent jobs from separate threads); each
    result is committed on its own.  What several jobs need, such as totals per
    customer, is worked out once in a run and stored.  One status line per job goes to the
    ``starlens.jobs`` logger.
    """
    store = store or TableStore(spark, run_folder(spark, "daily"))
    day = dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of
    star = load_star(spark, root, keep=written)
    done = {
        r.table_name
        for r in store.manifest().filter(F.col("table_name").startswith(f"{day.isoformat()}/")).select("table_name").collect()
    }
    names = []
    todo = []
    for name, build in daily_jobs(day).items():
        table = f"{day.isoformat()}/{name}"
        names.append(table)
        if table in done:
            log.info("daily %s %s: already complete", day, name)
        else:
            todo.append((name, table, build))

    def run(job: tuple) -> None:
        name, table, build = job
        pending = store.write(table, build(star))
        log.info("daily %s %s: written, %d rows", day, name, pending.row_count)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(run, todo))  # re-raises the first failure
    latest = store.manifest().filter(F.col("table_name").isin(names))
    top = latest.groupBy("table_name").agg(F.max("version").alias("version"))
    return latest.join(top, ["table_name", "version"]).select(
        F.substring_index("table_name", "/", -1).alias("job_name"),
        "row_count",
        F.col("schema_json").isNotNull().alias("written"),
    )
