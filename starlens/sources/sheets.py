"""Spreadsheet exports of next season's dimension rows, parsed into typed rows.

The sheets arrive as lines in ``sheet_exports`` and each export has its own
shape:

* stores: a header line, ``store_id,name,city,state``; fields may be quoted
  CSV; ``name`` becomes ``store_name`` and ``opened_date`` is absent.
* customers: every line, the header included, wrapped whole in one pair of
  quotes; split on every comma; ISO join dates, a bad date becomes NULL.
* movies: no header, ``movie_id,title,genre,release_year,rating`` by
  position; quoted titles may hold commas and quotes; a key-only first row
  and a keyless last row are kept.
* dates: no header, ``date_id,M/d/yyyy,...``; the stored day parts are
  ignored and recomputed from the date.

Each parser returns every line of its files with ``status`` (``valid``,
``skipped`` or ``invalid``), ``reason`` and the typed columns, so valid rows
and the quarantine come from one pass.  A line is identified by
(file_name, line_no); rows repeating a (file_name, line_no) are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import (
    CUSTOMERS_SCHEMA,
    DATES_SCHEMA,
    MOVIES_SCHEMA,
    STORES_SCHEMA,
    read_table,
)
from starlens.sources.lines import (
    as_integer,
    as_iso_date,
    as_us_date,
    date_parts,
    drop_carriage_return,
    drop_enclosing_quotes,
    field,
    is_integer,
    split_plain,
    split_quoted,
)

SHEET_PREFIXES = {
    "stores": "sheets/stores_",
    "customers": "sheets/customers_",
    "movies": "sheets/movies_",
    "dates": "sheets/dates_",
}

DIMENSION_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "dates": DATES_SCHEMA,
}


def _sheet_lines(lines: DataFrame, table: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(SHEET_PREFIXES[table]))


def _classify(staged: DataFrame, skipped: Column, problems: list[tuple[Column, str]], columns: list[Column]) -> DataFrame:
    """Type the cells, keep one row per (file_name, line_no), then name the first broken rule."""
    checks = [broken.alias(f"_p{i}") for i, (broken, _) in enumerate(problems)]
    typed = staged.select(
        "file_name", "line_no", "line", skipped.alias("_skipped"), *checks, *columns
    ).dropDuplicates(["file_name", "line_no"])
    reason = F.lit(None).cast("string")
    for i, (_, name) in reversed(list(enumerate(problems))):
        reason = F.when(F.col(f"_p{i}"), F.lit(name)).otherwise(reason)
    status = F.when(F.col("_skipped"), "skipped").when(reason.isNotNull(), "invalid").otherwise("valid")
    names = [c for c in typed.columns if not c.startswith("_") and c not in ("file_name", "line_no", "line")]
    return typed.select(
        "file_name", "line_no", "line", status.alias("status"), F.when(~F.col("_skipped"), reason).alias("reason"), *names
    )


def parse_store_sheet(lines: DataFrame) -> DataFrame:
    staged = _sheet_lines(lines, "stores").withColumn("f", split_quoted(drop_carriage_return(F.col("line"))))
    f = F.col("f")
    problems = [(F.size(f) != 4, "field_count"), (~is_integer(F.get(f, 0)), "bad_store_id")]
    columns = [
        as_integer(F.get(f, 0)).alias("store_id"),
        field(f, 1).alias("store_name"),
        field(f, 2).alias("city"),
        field(f, 3).alias("state"),
        F.lit(None).cast("date").alias("opened_date"),
    ]
    return _classify(staged, F.col("line_no") == 1, problems, columns)


def parse_customer_sheet(lines: DataFrame) -> DataFrame:
    text = drop_enclosing_quotes(drop_carriage_return(F.col("line")))
    staged = _sheet_lines(lines, "customers").withColumn("f", split_plain(text))
    f = F.col("f")
    problems = [
        (F.size(f) != 8, "field_count"),
        (~is_integer(F.get(f, 0)), "bad_customer_id"),
        (field(f, 1).isNull(), "missing_first_name"),
    ]
    columns = [
        as_integer(F.get(f, 0)).alias("customer_id"),
        field(f, 1).alias("first_name"),
        field(f, 2).alias("last_name"),
        field(f, 3).alias("email"),
        field(f, 4).alias("city"),
        field(f, 5).alias("state"),
        as_iso_date(field(f, 6)).alias("join_date"),
        field(f, 7).alias("loyalty_tier"),
        (field(f, 6).isNotNull() & as_iso_date(field(f, 6)).isNull()).alias("join_date_nulled"),
    ]
    return _classify(staged, F.col("line_no") == 1, problems, columns)


def parse_movie_sheet(lines: DataFrame) -> DataFrame:
    staged = _sheet_lines(lines, "movies").withColumn("f", split_quoted(drop_carriage_return(F.col("line"))))
    f = F.col("f")
    key = field(f, 0)
    problems = [(F.size(f) != 5, "field_count"), (key.isNotNull() & ~is_integer(key), "bad_movie_id")]
    columns = [
        as_integer(key).alias("movie_id"),
        field(f, 1).alias("title"),
        field(f, 2).alias("genre"),
        as_integer(field(f, 3), "int").alias("release_year"),
        field(f, 4).alias("rating"),
        F.lit(None).cast("int").alias("total_copies"),
        F.lit(None).cast("decimal(5,2)").alias("daily_rental_rate"),
    ]
    return _classify(staged, F.lit(False), problems, columns)


def parse_calendar_sheet(lines: DataFrame) -> DataFrame:
    staged = _sheet_lines(lines, "dates").withColumn("f", split_plain(drop_carriage_return(F.col("line"))))
    f = F.col("f")
    problems = [(F.size(f) != 6, "field_count"), (~is_integer(F.get(f, 0)), "bad_date_id")]
    full_date = as_us_date(F.get(f, 1))
    columns = [as_integer(F.get(f, 0)).alias("date_id"), full_date.alias("full_date"), *date_parts(full_date)]
    return _classify(staged, F.lit(False), problems, columns)


PARSERS = {
    "stores": parse_store_sheet,
    "customers": parse_customer_sheet,
    "movies": parse_movie_sheet,
    "dates": parse_calendar_sheet,
}


def sheet_rows(lines: DataFrame, table: str) -> DataFrame:
    """Valid typed rows of one sheet export, with file_name and line_no first."""
    parsed = PARSERS[table](lines)
    columns = DIMENSION_SCHEMAS[table].fieldNames()
    return parsed.filter(F.col("status") == "valid").select("file_name", "line_no", *columns)


def sheet_quarantine(lines: DataFrame, table: str) -> DataFrame:
    parsed = PARSERS[table](lines)
    return parsed.filter(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason")


def read_sheets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_exports")


def ingest_store_sheet(src: SparkSession, root: str) -> DataFrame:
    """Typed store rows from the store sheet export."""
    return sheet_rows(read_sheets(src, root), "stores")


def ingest_customer_sheet(src: SparkSession, root: str) -> DataFrame:
    """Typed customer rows from the quoted-line customer sheet export."""
    return sheet_rows(read_sheets(src, root), "customers")


def ingest_movie_sheet(src: SparkSession, root: str) -> DataFrame:
    """Typed movie rows from the headerless movie sheet export, by position."""
    return sheet_rows(read_sheets(src, root), "movies")


def ingest_calendar_sheet(src: SparkSession, root: str) -> DataFrame:
    """Typed calendar rows from the headerless calendar sheet export."""
    return sheet_rows(read_sheets(src, root), "dates")


def customer_nulled_cells(lines: DataFrame) -> DataFrame:
    """Per column, how many cells of valid customer lines were turned NULL because they did not parse."""
    parsed = parse_customer_sheet(lines).filter(F.col("status") == "valid")
    return parsed.agg(F.count_if("join_date_nulled").alias("join_date"))


def calendar_unparsed_dates(lines: DataFrame) -> DataFrame:
    """Valid calendar lines whose date did not parse."""
    parsed = parse_calendar_sheet(lines).filter(F.col("status") == "valid")
    return parsed.agg(F.count_if(F.col("full_date").isNull()).alias("unparsed_dates"))
