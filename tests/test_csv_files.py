"""CSV export shapes: header, positional, whole-line quoted; CRLF and no final newline."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from starlens.model import RENTALS_SCHEMA, STORES_SCHEMA
from starlens.operators import reports
from starlens.sources import csv_files


def _write(folder, name, lines):
    path = folder / name
    path.write_bytes("\r\n".join(lines).encode("utf-8"))
    return str(path)


# Rows below are made up for the tests.
def _exports(folder):
    _write(folder, "stores.csv", ["store_id,name,city,state", '1,"Main, Street",Springfield,IL', "2,Annex,,IL"])
    _write(
        folder,
        "customers.csv",
        [
            '"customer_id,first_name,last_name,email,city,state,join_date,loyalty_tier"',
            '"10,Ann,Lee,ann@example.com,Springfield,IL,2023-02-01,Gold"',
            '"11,Bo,Diaz,,Springfield,IL,2023-13-01,Silver"',
        ],
    )
    _write(folder, "movies.csv", ["100,,,,", '101,"Night, Again",Drama,1999,PG', "102,Sunrise,Comedy,19x9,R", ",Keyless,Drama,2001,G"])
    _write(folder, "dates.csv", ["1,1/15/2024,#ERROR!,,,", "2,1/16/2024,,,,", "3,2/30/2024,,,,"])
    _write(
        folder,
        "rentals.csv",
        [
            '"rental_id,date_id,movie_id,customer_id,store_id,rental_date,return_date,rental_fee,late_fee,payment_method"',
            '"1,1,101,10,1,2024-01-15 10:00:00,2024-01-17 09:00:00,4.00,1.00,card"',
            '"2,2,102,11,2,2024-01-16 11:30:00,,6.00,,cash"',
            '"3,2,101,99,1,not a time,,$5.00,0.00,cash"',
        ],
    )


def test_each_shape_loads(spark, tmp_path):
    _exports(tmp_path)
    star = csv_files.load_csv_star(spark, str(tmp_path))
    stores = sorted(tuple(r) for r in star.stores.collect())
    assert stores == [(1, "Main, Street", "Springfield", "IL", None), (2, "Annex", None, "IL", None)]
    customers = {r.customer_id: r for r in star.customers.collect()}
    assert customers[10].join_date == dt.date(2023, 2, 1) and customers[11].join_date is None
    assert customers[11].email is None
    movies = sorted(((r.movie_id or -1), r.title, r.release_year) for r in star.movies.collect())
    assert movies == [(-1, "Keyless", 2001), (100, None, None), (101, "Night, Again", 1999), (102, "Sunrise", None)]
    dates = sorted((r.date_id, r.full_date, r.quarter) for r in star.dates.collect())
    assert dates == [(1, dt.date(2024, 1, 15), 1), (2, dt.date(2024, 1, 16), 1), (3, None, None)]
    rentals = {r.rental_id: r for r in star.rentals.collect()}
    assert rentals[1].rental_date == dt.datetime(2024, 1, 15, 10) and rentals[1].late_fee == decimal.Decimal("1.00")
    assert rentals[2].return_date is None and rentals[2].late_fee is None
    assert rentals[3].rental_date is None and rentals[3].rental_fee is None
    assert star.rentals.schema == RENTALS_SCHEMA and star.stores.schema == STORES_SCHEMA
    # The loaded star feeds the reports directly.
    late = reports.store_late_returns(star).collect()
    assert [(r.store_id, r.total_returns, r.late_returns) for r in late] == [(1, 1, 1)]


def test_bad_cells_are_counted(spark, tmp_path):
    _exports(tmp_path)
    text = csv_files.csv_quoted_lines(spark, str(tmp_path / "rentals.csv"), RENTALS_SCHEMA.fieldNames())
    counts = csv_files.bad_cells(text, RENTALS_SCHEMA).collect()[0]
    assert counts.rental_date == 1 and counts.rental_fee == 1 and counts.rental_id == 0


def test_round_trip_through_spark_csv(spark, sf001, tmp_path):
    stores = spark.read.schema(STORES_SCHEMA).parquet(f"{sf001}/stores.parquet")
    out = str(tmp_path / "stores_out")
    stores.withColumnRenamed("store_name", "name").drop("opened_date").write.option("header", True).csv(out)
    back = csv_files.read_stores_csv(spark, out)
    expected = stores.withColumn("opened_date", F.lit(None).cast("date"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_very_many_quotes_in_one_line(spark):
    from starlens.sources.lines import split_quoted

    line = '1,"a ""b"", c",' + '""' * 20_000 + ",end"
    fields = spark.createDataFrame([(line,)], "line string").select(split_quoted(F.col("line")).alias("f")).first().f
    assert fields[:2] == ["1", 'a "b", c'] and len(fields) == 4 and fields[3] == "end"
