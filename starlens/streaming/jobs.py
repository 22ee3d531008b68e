"""Structured Streaming jobs over arriving rentals and export files.

Every job reads a folder of Parquet files as a stream (a single table file
is read through its folder with a file-name filter), keeps its progress and
state in a checkpoint under ``out``, and writes a sink that stays correct
across stops and restarts:

* append-only results use the Parquet file sink, whose commit log makes each
  micro-batch's output visible exactly once;
* results that change as rows arrive are written by ``foreachBatch`` into a
  folder per batch id, overwritten when a batch is replayed after a failure,
  and read back as "latest version per key".

``trigger(availableNow=True)`` processes whatever has arrived and stops, so
the jobs can run on a schedule or be left running with a processing-time
trigger; each returns the final result as a batch DataFrame.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.measures import MONEY_TOTAL, amount, hour_start
from starlens.model import LINES_SCHEMA, RENTALS_SCHEMA
from starlens.operators.intervals import VISIT_GAP_MINUTES
from starlens.operators.quality import invalid_fee, null_date, return_before_rental
from starlens.plans.store import run_folder
from starlens.sources.feed import FEED_COLUMNS, parse_feed_lines



def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``path``, subfolders included.

    A table named ``*.parquet`` can be one file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # Written as a pattern, the name may stand for one file or for a folder of files, in any file system.
        return reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows written per batch under ``folder/batch=<id>``; empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", folder).parquet(f"{folder}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], full)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _latest_per_key(versions: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of the highest batch for each key (an aggregate, so no key is sorted in one task)."""
    best = versions.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns])


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out or run_folder(spark, purpose)


def stream_feed_ingest(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """Continuously parse arriving feed lines into typed records and a quarantine.

    A (file_name, line_no) seen before is dropped by checkpointed streaming
    state, so a redelivered file adds nothing, across restarts too.  Each
    micro-batch parses its new lines and writes valid records and invalid
    lines (with a reason) into its own batch folder, overwritten if the batch
    is replayed.
    """
    out = _out(spark, out, "stream-feed")
    lines = stream_source(spark, source or f"{root}/rental_feed.parquet", LINES_SCHEMA)
    new_lines = lines.dropDuplicates(["file_name", "line_no"])
    valid_dir, bad_dir = f"{out}/records", f"{out}/quarantine"
    record_schema = parse_feed_lines(spark.createDataFrame([], LINES_SCHEMA)).select(*FEED_COLUMNS).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines(batch).filter(F.col("status") != "skipped").cache()
        _write_batch(parsed.filter(F.col("status") == "valid").select(*FEED_COLUMNS), valid_dir, batch_id)
        _write_batch(parsed.filter(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason"), bad_dir, batch_id)
        parsed.unpersist()

    _run(new_lines.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return _read_batches(spark, valid_dir, record_schema).drop("batch")


def stream_store_hourly_revenue(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """Rentals and revenue per store and hour of rental time, updated as rentals arrive.

    The hourly aggregate keeps its state in the checkpoint and has no
    watermark, so a rental counts however late it arrives; each batch writes
    the windows it changed, and the result is the latest version per window.
    """
    out = _out(spark, out, "stream-hourly")
    rentals = stream_source(spark, source or f"{root}/rentals.parquet", RENTALS_SCHEMA)
    hourly = (
        rentals.filter(F.col("store_id").isNotNull() & F.col("rental_date").isNotNull())
        .groupBy("store_id", hour_start("rental_date").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rental_count"), F.sum(amount()).cast(MONEY_TOTAL).alias("revenue"))
    )
    updates = f"{out}/updates"
    _run(
        hourly.writeStream.outputMode("update").foreachBatch(lambda df, bid: _write_batch(df, updates, bid)),
        f"{out}/_checkpoint",
    )
    schema = T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("rental_count", T.LongType()),
            T.StructField("revenue", T.DecimalType(18, 2)),
        ]
    )
    latest = _latest_per_key(_read_batches(spark, updates, schema), ["store_id", "window_start"], ["rental_count", "revenue"])
    return latest.select(
        "store_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rental_count",
        "revenue",
    )


def stream_rental_dedupe(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """Pass each rental_id on once, the first arrival winning; seen keys live in checkpointed state."""
    out = _out(spark, out, "stream-dedupe")
    rentals = stream_source(spark, source or f"{root}/rentals.parquet", RENTALS_SCHEMA)
    first = rentals.dropDuplicates(["rental_id"])
    _run(first.writeStream.format("parquet").option("path", f"{out}/rentals"), f"{out}/_checkpoint")
    return spark.read.schema(RENTALS_SCHEMA).parquet(f"{out}/rentals")


def alert_reasons() -> Column:
    """Sorted names of the row-level rules a rental breaks (empty when none)."""
    rules = [
        ("invalid_fee", invalid_fee()),
        ("null_date", null_date()),
        ("return_before_rental", return_before_rental()),
    ]
    names = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def stream_invalid_rental_alerts(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """One alert per arriving rental that breaks a row-level rule, to an append-only sink."""
    out = _out(spark, out, "stream-alerts")
    rentals = stream_source(spark, source or f"{root}/rentals.parquet", RENTALS_SCHEMA)
    alerts = rentals.select("rental_id", "store_id", alert_reasons().alias("reasons")).filter(F.size("reasons") > 0)
    _run(alerts.writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/alerts")


VISIT_COLUMNS = ["visit_start", "visit_end", "rental_count", "revenue"]
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("visit_start", T.TimestampNTZType()),
        T.StructField("visit_end", T.TimestampNTZType()),
        T.StructField("rental_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("op", T.StringType()),
    ]
)


def merge_visits(items: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Merge time intervals of one customer into visits: a gap over ``gap_minutes`` starts a new visit.

    ``items`` holds customer_id, visit_start, visit_end, rental_count and
    revenue; a single rental is an interval of one instant.  Sorted by start,
    an item joins the current visit unless it starts more than the gap after
    the latest end seen so far.
    """
    by_start = Window.partitionBy("customer_id").orderBy("visit_start", "visit_end")
    latest_end = F.max("visit_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", latest_end, F.col("visit_start"))
    flagged = items.withColumn("_new", F.when(latest_end.isNull() | (gap > gap_minutes * 60_000_000), 1).otherwise(0))
    numbered = flagged.withColumn("_visit", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("rental_count").alias("rental_count"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
    ).drop("_visit")


def _current_visits(changes: DataFrame) -> DataFrame:
    """Visits standing after a log of removals and additions: the newest entry per visit, if an addition."""
    ranked = changes.withColumn("_rank", F.struct(F.col("batch"), (F.col("op") == "add").alias("_add")))
    latest = ranked.groupBy("customer_id", "visit_start").agg(
        F.max_by(F.struct("visit_end", "rental_count", "revenue", "op"), F.col("_rank")).alias("r")
    )
    return latest.filter(F.col("r.op") == "add").select(
        "customer_id", "visit_start", "r.visit_end", "r.rental_count", "r.revenue"
    )


def stream_customer_visits(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """Visits per customer (gaps over 30 minutes split them), kept right as late rows arrive.

    Exact repeats are dropped by checkpointed streaming state.  Each batch
    merges its rentals with the stored visits lying within 30 minutes of them
    (a late rental can only extend or join visits), then logs the replaced
    visits as removals and the merged ones as additions.  No customer's full
    history is re-read.
    """
    out = _out(spark, out, "stream-visits")
    rentals = stream_source(spark, source or f"{root}/rentals.parquet", RENTALS_SCHEMA)
    first_arrivals = rentals.filter(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()).dropDuplicates()
    changes_dir = f"{out}/changes"
    margin = F.expr(f"INTERVAL {VISIT_GAP_MINUTES} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(
            "customer_id",
            F.col("rental_date").alias("visit_start"),
            F.col("rental_date").alias("visit_end"),
            F.lit(1).cast("long").alias("rental_count"),
            (F.col("rental_fee") + F.col("late_fee")).cast("decimal(18,2)").alias("revenue"),
        )
        reach = fresh.groupBy("customer_id").agg(
            (F.min("visit_start") - margin).alias("lo"), (F.max("visit_end") + margin).alias("hi")
        )
        standing = _current_visits(_read_batches(spark, changes_dir, VISIT_SCHEMA).filter(F.col("batch") < batch_id))
        touched = (
            standing.join(reach, "customer_id")
            .filter((F.col("visit_end") >= F.col("lo")) & (F.col("visit_start") <= F.col("hi")))
            .select("customer_id", *VISIT_COLUMNS)
        )
        merged = merge_visits(touched.unionByName(fresh))
        log_rows = touched.withColumn("op", F.lit("remove")).unionByName(merged.withColumn("op", F.lit("add")))
        _write_batch(log_rows, changes_dir, batch_id)

    _run(first_arrivals.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return _current_visits(_read_batches(spark, changes_dir, VISIT_SCHEMA)).select("customer_id", *VISIT_COLUMNS)


def stream_store_running_totals(spark: SparkSession, root: str, *, source: str | None = None, out: str | None = None) -> DataFrame:
    """Per-store running totals served as a table that is replaced after every batch."""
    out = _out(spark, out, "stream-totals")
    rentals = stream_source(spark, source or f"{root}/rentals.parquet", RENTALS_SCHEMA)
    totals = rentals.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.sum(amount()).cast(MONEY_TOTAL).alias("revenue"),
        F.sum("late_fee").cast(MONEY_TOTAL).alias("late_fee_revenue"),
        F.max("rental_date").alias("last_rental_date"),
    )
    served = f"{out}/served"
    schema = T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("rental_count", T.LongType()),
            T.StructField("revenue", T.DecimalType(18, 2)),
            T.StructField("late_fee_revenue", T.DecimalType(18, 2)),
            T.StructField("last_rental_date", T.TimestampNTZType()),
        ]
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        # Every batch writes the whole served table, so the previous batch's folder is the current table.
        try:
            current = spark.read.schema(schema).parquet(f"{served}/batch={batch_id - 1}") if batch_id else None
        except AnalysisException:
            current = None
        if current is None:
            previous = _read_batches(spark, served, schema).filter(F.col("batch") < batch_id)
            newest = previous.agg(F.max("batch").alias("batch"))
            current = previous.join(newest, "batch").drop("batch")
        table = current.join(changed.select("store_id"), "store_id", "left_anti").unionByName(changed)
        _write_batch(table, served, batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(handle), f"{out}/_checkpoint")
    versions = _read_batches(spark, served, schema)
    newest = versions.agg(F.max("batch").alias("batch"))
    return versions.join(newest, "batch").drop("batch")
