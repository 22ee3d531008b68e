"""Streaming jobs: stop, late files and redelivery give the batch answer over everything delivered."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starlens.functions.measures import amount
from starlens.model import RENTALS_SCHEMA, read_table
from starlens.operators import intervals, quality
from starlens.sources import feed
from starlens.streaming import jobs


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


@pytest.fixture()
def landing(spark, sf001, tmp_path):
    """Rentals landed year by year, newest first, then the older years and one file again."""
    rentals = read_table(spark, sf001, "rentals")
    by_year = {y: rentals.filter(F.year("rental_date") == y) for y in (2022, 2023, 2024, 2025)}
    undated = rentals.filter(F.col("rental_date").isNull())
    src = str(tmp_path / "landing")
    _land(by_year[2025], src, "part-2025")
    _land(by_year[2023].unionByName(undated), src, "part-2023")
    later = [("part-2022", by_year[2022]), ("part-2024", by_year[2024]), ("part-2025-again", by_year[2025])]
    delivered = rentals.unionByName(by_year[2025])
    return src, later, delivered


def _run_twice(job, spark, landing, tmp_path):
    src, later, _ = landing
    out = str(tmp_path / "out")
    job(spark, "", source=src, out=out)
    for name, df in later:
        _land(df, src, name)
    return job(spark, "", source=src, out=out)


def test_hourly_revenue_survives_restart_and_late_files(spark, landing, tmp_path):
    got = _run_twice(jobs.stream_store_hourly_revenue, spark, landing, tmp_path)
    delivered = landing[2].filter("store_id is not null and rental_date is not null")
    expected = delivered.groupBy("store_id", F.to_timestamp_ntz(F.date_format("rental_date", "yyyy-MM-dd HH:00:00")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rental_count"), F.sum(amount()).cast("decimal(18,2)").alias("revenue")
    )
    expected = expected.select(
        "store_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rental_count", "revenue"
    )
    assert _multiset(got) == _multiset(expected)


def test_dedupe_emits_each_key_once(spark, landing, tmp_path):
    got = _run_twice(jobs.stream_rental_dedupe, spark, landing, tmp_path)
    delivered = landing[2]
    assert got.count() == delivered.select("rental_id").distinct().count()
    assert got.groupBy("rental_id").count().filter("count > 1").count() == 0
    assert got.subtract(delivered).count() == 0


def test_alerts_match_quality_checks(spark, landing, tmp_path):
    got = _run_twice(jobs.stream_invalid_rental_alerts, spark, landing, tmp_path)
    delivered = landing[2]
    counts = {r.reason: r["count"] for r in got.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    assert counts.get("null_date", 0) == delivered.filter(quality.null_date()).count()
    assert counts.get("invalid_fee", 0) == delivered.filter(quality.invalid_fee()).count()
    assert counts.get("return_before_rental", 0) == delivered.filter(quality.return_before_rental()).count()


def test_visits_regroup_when_late_rows_arrive(spark, landing, tmp_path):
    got = _run_twice(jobs.stream_customer_visits, spark, landing, tmp_path)
    assert _multiset(got) == _multiset(intervals.customer_visits(landing[2]))


def test_running_totals_count_every_delivery(spark, landing, tmp_path):
    got = _run_twice(jobs.stream_store_running_totals, spark, landing, tmp_path)
    expected = landing[2].filter("store_id is not null").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.sum(amount()).cast("decimal(18,2)").alias("revenue"),
        F.sum("late_fee").cast("decimal(18,2)").alias("late_fee_revenue"),
        F.max("rental_date").alias("last_rental_date"),
    )
    assert _multiset(got) == _multiset(expected)


def test_feed_stream_equals_batch_ingest(spark, sf001, tmp_path):
    lines = feed.read_feed(spark, sf001)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = files[: len(files) // 2]
    _land(lines.filter(F.col("file_name").isin(half)), src, "a")
    jobs.stream_feed_ingest(spark, "", source=src, out=out)
    _land(lines.filter(~F.col("file_name").isin(half)), src, "b")
    _land(lines.filter(F.col("file_name").isin(half[:3])), src, "a-again")
    got = jobs.stream_feed_ingest(spark, "", source=src, out=out)
    assert _multiset(got) == _multiset(feed.valid_feed_records(lines))


def test_visit_rule_on_made_up_rentals(spark):
    base = dt.datetime(2024, 3, 1, 10, 0)
    minutes = [0, 30, 61, 61, 200, 200]
    rows = [
        (i, 1, 1, 7, 1, base + dt.timedelta(minutes=m), None, None, None, None) for i, m in enumerate(minutes)
    ]
    rows.append((99, 1, 1, 7, 1, base + dt.timedelta(minutes=30), None, None, None, None))
    rentals = spark.createDataFrame(rows + [rows[0]], RENTALS_SCHEMA)
    visits = sorted((r.visit_start, r.rental_count) for r in intervals.customer_visits(rentals).collect())
    assert visits == [(base, 3), (base + dt.timedelta(minutes=61), 2), (base + dt.timedelta(minutes=200), 2)]


def test_late_rental_bridges_two_visits(spark, tmp_path):
    # Rentals made up for the test: visits at 10:00 and 11:00 are 60 minutes apart until 10:30 arrives.
    base = dt.datetime(2024, 3, 1, 10, 0)

    def rental(rid, minutes):
        return (rid, 1, 1, 7, 1, base + dt.timedelta(minutes=minutes), None, decimal.Decimal("2.00"), decimal.Decimal("0.50"), "cash")

    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark.createDataFrame([rental(1, 0), rental(2, 60)], RENTALS_SCHEMA), src, "a")
    first = sorted((r.visit_start, r.rental_count) for r in jobs.stream_customer_visits(spark, "", source=src, out=out).collect())
    assert first == [(base, 1), (base + dt.timedelta(minutes=60), 1)]
    _land(spark.createDataFrame([rental(3, 30), rental(1, 0)], RENTALS_SCHEMA), src, "b")
    merged = [tuple(r) for r in jobs.stream_customer_visits(spark, "", source=src, out=out).collect()]
    assert merged == [(7, base, base + dt.timedelta(minutes=60), 3, decimal.Decimal("7.50"))]


def test_a_table_is_streamed_whole_as_a_file_or_a_folder_by_path_or_uri(spark, sf0001, scratch):
    from starlens.streaming.jobs import stream_source

    table = spark.read.parquet(f"{sf0001}/stores.parquet")
    table.repartition(3).write.parquet(f"{scratch}/stores.parquet")
    for n, path in enumerate([f"{sf0001}/stores.parquet", f"{scratch}/stores.parquet", f"file://{scratch}/stores.parquet"]):
        writer = stream_source(spark, path, table.schema).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c{n}")
        writer.trigger(availableNow=True).start(f"{scratch}/out{n}").awaitTermination()
        assert spark.read.parquet(f"{scratch}/out{n}").count() == table.count()
