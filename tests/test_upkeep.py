"""Jobs that mend tables, and tables kept by month: results against reference SQL, and what a rerun changes."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starlens.model import RENTALS_SCHEMA, Star, read_table
from starlens.operators import occupancy
from starlens.plans import cleansing, dimension_upkeep, feed_jobs, periods
from starlens.plans.store import TableStore
from starlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows

JOBS = {
    "customer_monthly_snapshot": periods.customer_monthly_snapshot,
    "repair_rental_date_keys": dimension_upkeep.repair_rental_date_keys,
    "add_missing_dimension_rows": dimension_upkeep.add_missing_dimension_rows,
    "merge_duplicate_customers": dimension_upkeep.merge_duplicate_customers,
    "erase_inactive_customers": dimension_upkeep.erase_inactive_customers,
}


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same_rows(JOBS[name](spark, root), reference_sql(name), root)


def test_repaired_date_keys_stay(spark, data_dir, store):
    root = f"{data_dir}/odd"
    first = rows(dimension_upkeep.repair_rental_date_keys(spark, root, store=store))
    dates = store.read("dates")
    known = rows(dates)
    assert dates.filter("date_id > 1 AND full_date IS NOT NULL").groupBy("date_id").count().filter("count > 1").count() == 0
    assert rows(dimension_upkeep.repair_rental_date_keys(spark, root, store=store)) == first and rows(store.read("dates")) == known


def test_placeholders_describe_every_key_once(spark, data_dir, store):
    root = f"{data_dir}/odd"
    added = dimension_upkeep.add_missing_dimension_rows(spark, root, store=store).count()
    assert added and dimension_upkeep.add_missing_dimension_rows(spark, root, store=store).count() == 0
    assert sum(store.row_count(t) - read_table(spark, root, t).count() for t in ("movies", "customers", "stores")) == added
    assert store.read("stores").filter("store_name = 'Unknown'").filter("city IS NOT NULL").count() == 0


def test_merged_accounts_keep_all_rentals(spark, data_dir, store):
    root = f"{data_dir}/odd"
    first = dimension_upkeep.merge_duplicate_customers(spark, root, store=store)
    moved = first.agg(F.sum("rentals_moved")).first()[0]
    before, after = read_table(spark, root, "rentals"), store.read("rentals")
    assert moved and rows(before.drop("customer_id")) == rows(after.drop("customer_id"))
    gone = first.select(F.explode("merged_ids").alias("customer_id"))
    assert after.join(gone, "customer_id").count() == 0
    again = dimension_upkeep.merge_duplicate_customers(spark, root, store=store)
    assert again.agg(F.sum("rentals_moved"), F.sum(F.size("merged_ids"))).first()[:] == (0, 0)


def test_erasure_reaches_tables_that_copy_names(spark, sf0001, store):
    cleansing.rentals_enriched(spark, sf0001, store=store)
    first = dimension_upkeep.erase_inactive_customers(spark, sf0001, as_of="2027-06-01", years=2, store=store)
    gone = first.filter("erased").select("customer_id").distinct()
    wide = store.read("rentals_enriched")
    assert gone.count() and wide.join(gone, "customer_id").filter("customer_name IS NOT NULL").count() == 0
    assert wide.filter("customer_name IS NOT NULL").count() and wide.count() == read_table(spark, sf0001, "rentals").count()
    assert rows(store.read("rentals")) == rows(read_table(spark, sf0001, "rentals")) and len(store.superseded("rentals_enriched")) == 1
    before = rows(first)
    assert rows(dimension_upkeep.erase_inactive_customers(spark, sf0001, as_of="2027-06-01", years=2, store=store)) == before


def test_restated_revenue_equals_a_recomputation(spark, data_dir, store):
    root = f"{data_dir}/odd"
    changed = periods.restate_daily_revenue(spark, root, store=store).collect()
    day = lambda df: {tuple(r[:2]): (r.rental_count, r.revenue) for r in periods.daily_revenue(df).collect()}
    old, new = day(read_table(spark, root, "rentals")), day(feed_jobs.merge_feed_into_rentals(spark, root))
    none = (0, None)
    expected = {k: (*old.get(k, none), *new.get(k, none)) for k in {*old, *new} if old.get(k, none) != new.get(k, none)}
    assert {tuple(r[:2]): (r.old_count, r.old_revenue, r.new_count, r.new_revenue) for r in changed} == expected
    table = {tuple(r[:2]): (r.rental_count, r.revenue) for r in store.read_parts("daily_revenue").collect()}
    assert table == new
    untouched = {r.table_name for r in store.manifest().groupBy("table_name").count().filter("count = 1").collect() if "/" in r.table_name}
    assert len(untouched) > 10
    assert periods.restate_daily_revenue(spark, root, store=store).count() == 0
    assert {tuple(r[:2]): (r.rental_count, r.revenue) for r in store.read_parts("daily_revenue").collect()} == new


def test_one_month_of_the_snapshot_is_replaced_alone(spark, sf0001, store):
    months = periods.customer_monthly_snapshot(spark, sf0001, store=store)
    total, one = months.count(), store.read_parts("customer_months", ["2025-03"])
    assert {r.month for r in one.select("month").distinct().collect()} == {dt.date(2025, 3, 1)}
    store.commit(*store.stage_parts("customer_months", one.limit(1), F.date_format("month", "yyyy-MM")))
    assert store.read_parts("customer_months").count() == total - one.count() + 1


def test_hourly_load_against_every_second(spark):
    # Made-up rentals around two hours' borders; one store, then one that opens late.
    rng, start = random.Random(5), dt.datetime(2025, 12, 31, 20)
    as_of = dt.datetime(2025, 12, 31, 23, 30)
    data, periods_of = [], {}
    for k in range(30):
        store_id, begin = k % 2, rng.randrange(0, 9000, 600) + 3000 * (k % 2)
        length = rng.choice([None, -600, 0, 600, 1200, 3600, 90_000])
        back = None if length is None else start + dt.timedelta(seconds=begin + length)
        data.append((k, None, None, None, store_id, start + dt.timedelta(seconds=begin), back, D("1.00"), D("0.00"), None))
        end = 12_600 if length is None else min(begin + length, 12_600)
        if end > begin:
            periods_of.setdefault(store_id, []).append((begin, end))
    data += [data[0], (99, None, None, None, None, start, None, None, None, None), (98, None, None, None, 1, None, None, None, None, None)]
    expected = {}
    for store_id, spans in periods_of.items():
        for second in range(min(a for a, _ in spans), 12_600):
            out = sum(a <= second < b for a, b in spans)
            expected.setdefault((store_id, 3, 20 + second // 3600), []).append(out)
    got = occupancy.store_hourly_load(Star(rentals=spark.createDataFrame(data, RENTALS_SCHEMA), spark=spark, root=""), as_of=as_of).collect()
    assert {tuple(r[:3]): (round(r.avg_out, 9), r.peak_out) for r in got} == {k: (round(sum(v) / len(v), 9), max(v)) for k, v in expected.items()}


def test_hourly_load_fills_idle_weeks(spark):
    day = dt.datetime(2025, 12, 1, 9, 30)
    data = [(1, None, None, None, 1, day, day + dt.timedelta(hours=1), None, None, None)]
    got = {tuple(r[1:3]): r for r in occupancy.store_hourly_load(Star(rentals=spark.createDataFrame(data, RENTALS_SCHEMA), spark=spark, root="")).collect()}
    # 2025-12-01 is a Monday; five Mondays until 2026, of which one has the rental.
    assert len(got) == 168 and got[1, 9].avg_out == 0.5 / 4.5 and got[1, 10].avg_out == 0.5 / 5 and (got[1, 11].avg_out, got[1, 11].peak_out) == (0.0, 0)
