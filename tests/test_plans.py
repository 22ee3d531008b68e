"""Write-side jobs: atomic replaces, file-incremental loads and resumable runs."""

import pytest
from pyspark.sql import functions as F

from starlens.model import RENTAL_COLUMNS, STAR_TABLES, load_star, read_table
from starlens.plans import cleansing, feed_jobs, warehouse
from starlens.plans.store import TableStore
from starlens.sources import feed


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch)


def test_load_star_tables_counts_every_row(spark, data_dir, store):
    root = f"{data_dir}/odd"
    counts = {r.table_name: r.row_count for r in warehouse.load_star_tables(spark, root, store=store).collect()}
    assert counts == {t: read_table(spark, root, t).count() for t in STAR_TABLES}
    again = {r.table_name: r.row_count for r in warehouse.load_star_tables(spark, root, store=store).collect()}
    assert again == counts


def test_layout_keeps_rows_and_date_filters(spark, sf001, store):
    laid = warehouse.write_rentals_layout(spark, sf001, store=store, files=4)
    original = read_table(spark, sf001, "rentals")
    assert _multiset(laid) == _multiset(original)
    assert _multiset(laid.filter("date_id = 900")) == _multiset(original.filter("date_id = 900"))
    plan = laid.filter("date_id = 900")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date_id" in plan


def test_feed_ingest_is_exactly_once(spark, sf001, store):
    lines = feed.read_feed(spark, sf001)
    first = feed_jobs.ingest_feed(store, lines)
    assert first["files"] > 0
    again = feed_jobs.ingest_feed(store, lines.unionByName(lines))
    assert again["files"] == 0
    staged = store.read("feed_staging")
    assert _multiset(staged) == _multiset(feed.valid_feed_records(lines))
    counts = store.read("feed_file_counts").agg(F.sum("valid_lines")).collect()[0][0]
    assert counts == staged.count()


def test_append_then_rerun_appends_nothing(spark, sf001, store):
    appended = feed_jobs.append_feed_to_rentals(spark, sf001, store=store)
    valid = feed.valid_feed_records(feed.read_feed(spark, sf001)).count()
    assert appended.count() == read_table(spark, sf001, "rentals").count() + valid
    assert feed_jobs.append_feed_to_rentals(spark, sf001, store=store).count() == appended.count()


def test_loaded_files_stay_known_after_layout_and_merge(spark, sf0001, store, scratch):
    appended = feed_jobs.append_feed_to_rentals(spark, sf0001, store=store).count()
    warehouse.write_rentals_layout(spark, sf0001, store=store, files=2)
    assert feed_jobs.append_feed_to_rentals(spark, sf0001, store=store).count() == appended
    other = TableStore(spark, f"{scratch}/other")
    merged = feed_jobs.merge_feed_into_rentals(spark, sf0001, store=other).count()
    assert feed_jobs.append_feed_to_rentals(spark, sf0001, store=other).count() == merged
    assert not other.exists("movies")


def test_merge_is_idempotent_and_keeps_other_rows(spark, sf001, store):
    merged = feed_jobs.merge_feed_into_rentals(spark, sf001, store=store)
    records = feed.valid_feed_records(feed.read_feed(spark, sf001))
    keys = records.select("rental_id").distinct()
    assert merged.join(keys, "rental_id").groupBy("rental_id").count().filter("count > 1").count() == 0
    untouched = read_table(spark, sf001, "rentals").join(keys, "rental_id", "left_anti")
    assert _multiset(merged.join(keys, "rental_id", "left_anti")) == _multiset(untouched)
    winners = feed_jobs.feed_winners(records)
    assert _multiset(merged.join(keys, "rental_id", "left_semi")) == _multiset(winners.select(*RENTAL_COLUMNS))
    again = feed_jobs.merge_feed_into_rentals(spark, sf001, store=store)
    assert _multiset(again) == _multiset(merged)


def test_refresh_dimensions_reports_and_reruns(spark, sf001, store):
    first = {r.table_name: (r.appended_rows, r.total_rows) for r in feed_jobs.refresh_dimensions_from_sheets(spark, sf001, store=store).collect()}
    for table, (added, total) in first.items():
        assert total == read_table(spark, sf001, table).count() + added
    assert first["dates"][0] > 0
    second = {r.table_name: r for r in feed_jobs.refresh_dimensions_from_sheets(spark, sf001, store=store).collect()}
    assert all(second[t].appended_rows == 0 and second[t].total_rows == first[t][1] for t in first)


def test_daily_reports_resume(spark, sf0001, store):
    first = {r.job_name: r.row_count for r in warehouse.run_daily_reports(spark, sf0001, store=store).collect()}
    assert len(first) == 31 and all(r.written for r in warehouse.run_daily_reports(spark, sf0001, store=store).collect())
    second = {r.job_name: r.row_count for r in warehouse.run_daily_reports(spark, sf0001, store=store).collect()}
    assert second == first


def test_materialize_views_registers_names(spark, sf0001, store):
    out = {r.view_name: r.row_count for r in warehouse.materialize_views(spark, sf0001, store=store).collect()}
    star = load_star(spark, sf0001)
    assert out["store_performance"] == star.stores.count()
    assert out["movie_popularity"] == star.movies.count()
    assert out["customer_value"] == star.customers.select("customer_id").distinct().count()
    assert spark.sql("select count(*) from store_performance").collect()[0][0] == out["store_performance"]


def test_view_names_follow_the_stored_tables_but_leave_other_views_alone(spark, sf0001, store):
    for name in warehouse.VIEW_BUILDERS:
        spark.catalog.dropTempView(name)
    spark.range(3).createOrReplaceTempView("movie_popularity")
    days = "select max(days_since_last_rental) from customer_value"
    warehouse.materialize_views(spark, sf0001, as_of="2026-01-01", store=store)
    before = spark.sql(days).collect()[0][0]
    warehouse.materialize_views(spark, sf0001, as_of="2026-01-11", store=store)
    assert spark.sql(days).collect()[0][0] == before + 10
    assert spark.table("movie_popularity").columns == ["id"]
    for name in warehouse.VIEW_BUILDERS:
        spark.catalog.dropTempView(name)


def test_deduplicate_keeps_most_complete_version(spark, data_dir, store):
    root = f"{data_dir}/odd"
    rentals = read_table(spark, root, "rentals")
    dedup = cleansing.deduplicate_rentals(spark, root, store=store)
    assert dedup.count() == rentals.select("rental_id").distinct().count()
    returned_ids = rentals.filter("return_date is not null").select("rental_id").distinct()
    assert dedup.join(returned_ids, "rental_id", "left_semi").filter("return_date is null").count() == 0


def test_quarantine_splits_distinct_rows(spark, data_dir, store):
    root = f"{data_dir}/odd"
    bad = cleansing.rental_quarantine(spark, root, store=store)
    good = store.read("rentals_clean")
    distinct = read_table(spark, root, "rentals").distinct().count()
    assert bad.count() + good.count() == distinct
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert bad.filter(F.array_contains("reasons", "null_date")).count() == bad.filter("date_id is null or rental_date is null").count()


def test_enriched_keeps_every_rental(spark, data_dir, store):
    root = f"{data_dir}/odd"
    wide = cleansing.rentals_enriched(spark, root, store=store)
    assert wide.count() == read_table(spark, root, "rentals").count()


def test_table_counts_and_view_registration(spark, sf0001):
    from starlens.operators import views

    star = load_star(spark, sf0001)
    counts = {r.table_name: r.row_count for r in warehouse.table_counts(star).collect()}
    assert counts == {t: read_table(spark, sf0001, t).count() for t in STAR_TABLES}
    for name in views.VIEW_NAMES:
        spark.catalog.dropTempView(name)
    spark.range(1).createTempView("movie_popularity")
    added = views.register_views(star)
    assert added == ["customer_value", "store_performance"]
    assert spark.sql("select count(*) from movie_popularity").collect()[0][0] == 1
    assert spark.sql("select count(*) from store_performance").collect()[0][0] == star.stores.count()
    for name in views.VIEW_NAMES:
        spark.catalog.dropTempView(name)


def test_sheet_jobs_store_rows_and_quarantine(spark, data_dir, store):
    from starlens.sources import sheets

    root = f"{data_dir}/odd"
    lines = sheets.read_sheets(spark, root)
    for table in ("stores", "customers", "movies", "dates"):
        got = getattr(feed_jobs, f"ingest_{'calendar' if table == 'dates' else table[:-1]}_sheet")(spark, root, store=store)
        assert _multiset(got) == _multiset(sheets.sheet_rows(lines, table))
        assert _multiset(store.read(f"sheet_{table}_quarantine")) == _multiset(sheets.sheet_quarantine(lines, table))


def test_repair_calendar_job(spark, data_dir, store):
    root = f"{data_dir}/odd"
    repaired = cleansing.repair_calendar(spark, root, store=store)
    assert repaired.count() == read_table(spark, root, "dates").filter("full_date is not null").count()
    assert _multiset(store.read("dates")) == _multiset(repaired)


def test_layout_orders_each_file_and_spreads_a_busy_day(spark):
    import datetime as dt

    rows = [(1 + k // 900, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=(k * 37) % 1000)) for k in range(1000)]
    laid = warehouse.rentals_layout(spark.createDataFrame(rows, "date_id long, rental_date timestamp_ntz"), files=6)
    parts = [p for p in laid.rdd.glom().collect() if p]
    assert all([r.rental_date for r in p] == sorted(r.rental_date for r in p) for p in parts)
    assert sum(any(r.date_id == 1 for r in p) for p in parts) > 2
