"""Jobs that bring export files into the warehouse: feed ingestion, append, merge, sheet refresh.

Every job is file-incremental: the input files a table has absorbed are
recorded in the same commit as the rows they produced, and each run only
reads files not yet recorded.  A job stopped at any point therefore loads
each file exactly once when rerun.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import RENTAL_COLUMNS
from starlens.plans.store import Pending, TableStore, run_folder
from starlens.plans.warehouse import ensure_tables
from starlens.sources import feed, sheets

log = logging.getLogger("starlens.jobs")

DIMENSIONS = ("stores", "customers", "movies", "dates")


def _new_lines(store: TableStore, table: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of files ``table`` has not absorbed yet, and the names of those files."""
    fresh = lines.join(store.source_files(table), "file_name", "left_anti")
    return fresh, fresh.select("file_name").distinct()


def ingest_feed(store: TableStore, lines: DataFrame) -> dict[str, int]:
    """Parse new feed files into staging, quarantine and per-file counts, committed together."""
    fresh, files = _new_lines(store, "feed_staging", lines)
    new_files = files.count()
    if not new_files and store.exists("feed_staging"):
        return {"files": 0, "valid": 0, "quarantined": 0}
    valid = store.stage("feed_staging", feed.valid_feed_records(fresh), "append", files)
    bad = store.stage("feed_quarantine", feed.feed_quarantine(fresh), "append")
    counts = store.stage("feed_file_counts", feed.feed_line_counts(fresh), "append")
    store.commit(valid, bad, counts)
    log.info("feed: %d files, %d valid records, %d quarantined lines", new_files, valid.new_rows, bad.new_rows)
    return {"files": new_files, "valid": valid.new_rows, "quarantined": bad.new_rows}


def ingest_rental_feed(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Typed rental records parsed from the raw feed lines, as stored in the staging table."""
    store = store or TableStore(spark, run_folder(spark, "feed"))
    ingest_feed(store, feed.read_feed(spark, root))
    return store.read("feed_staging")


def append_feed_to_rentals(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Append valid feed records of files not yet appended to the stored rentals, keys not enforced."""
    store = store or TableStore(spark, run_folder(spark, "append"))
    ensure_tables(spark, root, store, "rentals")
    fresh, files = _new_lines(store, "rentals", feed.read_feed(spark, root))
    if not files.isEmpty():
        records = feed.valid_feed_records(fresh).select(*RENTAL_COLUMNS)
        pending = store.write("rentals", records, "append", files)
        log.info("append: %d rentals", pending.new_rows)
    return store.read("rentals")


def feed_winners(records: DataFrame) -> DataFrame:
    """Per rental_id the feed record with the greatest file_name, then line_no (an aggregate, skew-safe)."""
    order = F.struct("file_name", "line_no")
    best = records.groupBy("rental_id").agg(F.max_by(F.struct(*RENTAL_COLUMNS), order).alias("r"))
    return best.select("r.*")


def merge_rentals(rentals: DataFrame, records: DataFrame) -> DataFrame:
    """Rentals where every key the feed carries holds the feed's newest version, others untouched."""
    winners = feed_winners(records)
    kept = rentals.join(winners.select("rental_id"), "rental_id", "left_anti")
    return kept.select(*RENTAL_COLUMNS).unionByName(winners.select(*RENTAL_COLUMNS))


def merge_report(rentals: DataFrame, records: DataFrame) -> DataFrame:
    """Keys the merge inserts (new) and updates (already in rentals)."""
    keys = records.select("rental_id").distinct()
    known = rentals.select("rental_id").join(keys, "rental_id", "left_semi").distinct().withColumn("known", F.lit(True))
    tagged = keys.join(known, "rental_id", "left")
    return tagged.agg(
        F.count_if(F.col("known").isNull()).alias("inserted_keys"),
        F.count_if(F.col("known")).alias("updated_keys"),
    )


def merge_feed_into_rentals(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Upsert the valid feed records into the stored rentals and replace the table atomically.

    Rerunning with the same feed leaves the table unchanged: the winners
    already hold their keys and replace themselves.  The feed's files count as
    loaded afterwards, so a later append leaves them out.
    """
    store = store or TableStore(spark, run_folder(spark, "merge"))
    ensure_tables(spark, root, store, "rentals")
    store.commit(stage_merge(store, feed.read_feed(spark, root)))
    return store.read("rentals")


def stage_merge(store: TableStore, lines: DataFrame) -> Pending:
    """Write the merged rentals without making them visible yet."""
    rentals, records = store.read("rentals"), feed.valid_feed_records(lines)
    report = merge_report(rentals, records).collect()[0]
    log.info("merge: %d keys inserted, %d keys updated", report.inserted_keys, report.updated_keys)
    return store.stage("rentals", merge_rentals(rentals, records), "rewrite", _new_lines(store, "rentals", lines)[1])


def refresh_dimensions_from_sheets(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Append rows ingested from new sheet files to the four dimensions and report what each gained."""
    store = store or TableStore(spark, run_folder(spark, "refresh"))
    ensure_tables(spark, root, store, *DIMENSIONS)
    lines = sheets.read_sheets(spark, root)
    staged, gained = [], {}
    for table in DIMENSIONS:
        previous = store.row_count(table)
        fresh, files = _new_lines(store, table, lines.filter(F.col("file_name").startswith(sheets.SHEET_PREFIXES[table])))
        if not files.isEmpty():
            rows = sheets.sheet_rows(fresh, table).drop("file_name", "line_no")
            pending = store.stage(table, rows, "append", files)
            staged.append(pending)
            gained[table] = (pending.new_rows, previous + pending.new_rows)
        else:
            gained[table] = (0, previous)
    store.commit(*staged)
    for table, (added, total) in gained.items():
        log.info("refresh %s: %d rows appended, %d in total", table, added, total)
    report = [
        store.read(t).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(t).alias("table_name"), F.lit(gained[t][0]).cast("long").alias("appended_rows"), "total_rows"
        )
        for t in DIMENSIONS
    ]
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out


def ingest_sheet(spark: SparkSession, root: str, table: str, *, store: TableStore | None = None) -> DataFrame:
    """Parse one kind of sheet export into typed rows and a quarantine, committed together.

    Logs the valid and quarantined line counts, and for customers the cells
    turned NULL per column, for the calendar the dates that did not parse.
    Returns the stored rows.
    """
    store = store or TableStore(spark, run_folder(spark, f"sheet-{table}"))
    lines = sheets.read_sheets(spark, root)
    rows = store.stage(f"sheet_{table}", sheets.sheet_rows(lines, table))
    bad = store.stage(f"sheet_{table}_quarantine", sheets.sheet_quarantine(lines, table))
    store.commit(rows, bad)
    log.info("sheet %s: %d rows, %d lines quarantined", table, rows.new_rows, bad.new_rows)
    if table == "customers":
        nulled = sheets.customer_nulled_cells(lines).collect()[0].asDict()
        log.info("sheet customers: cells turned NULL per column %s", nulled)
    if table == "dates":
        unparsed = sheets.calendar_unparsed_dates(lines).collect()[0].unparsed_dates
        log.info("sheet dates: %d dates did not parse", unparsed)
    return store.read(f"sheet_{table}")


def ingest_store_sheet(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Store rows from the store sheet export, with its quarantine stored beside them."""
    return ingest_sheet(spark, root, "stores", store=store)


def ingest_customer_sheet(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Customer rows from the quoted-line customer sheet export, with quarantine and NULL-cell counts."""
    return ingest_sheet(spark, root, "customers", store=store)


def ingest_movie_sheet(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Movie rows from the headerless movie sheet export, with its quarantine."""
    return ingest_sheet(spark, root, "movies", store=store)


def ingest_calendar_sheet(spark: SparkSession, root: str, *, store: TableStore | None = None) -> DataFrame:
    """Calendar rows from the calendar sheet export, with quarantine and the count of unparsed dates."""
    return ingest_sheet(spark, root, "dates", store=store)
