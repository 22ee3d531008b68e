"""Loading the star from CSV exports on disk.

The rental business exports its tables as CSV files from a spreadsheet, in
three shapes:

* with a header line (stores): ``csv_with_header``;
* without a header, columns by position (movies, calendar): ``csv_positional``;
* every line, header included, wrapped whole in one pair of double quotes
  (customers, rentals): ``csv_quoted_lines``.  Read in one pass as CSV, such a
  line is a single field, so it is read as one string column and split after.

All three read every cell as text with a declared schema (never inferred);
``coerce_types`` then turns text into the target types with ``try_cast`` and
the given date formats, so a bad cell becomes NULL instead of failing the
load, and ``bad_cells`` counts them per column.  ``conform_columns`` renames,
reorders and adds absent optional columns.  Spark's CSV reader accepts CRLF
line ends and a missing final newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.model import CUSTOMERS_SCHEMA, MOVIES_SCHEMA, RENTALS_SCHEMA, STORES_SCHEMA, Star
from starlens.sources.lines import as_timestamp, date_parts

# Text formats of the date and time cells in the exports.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_DATE_FORMAT = "yyyy-MM-dd"
SHEET_DATE_FORMAT = "M/d/yyyy"


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def csv_with_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Text cells of CSV files whose first line is a header; ``columns`` in file order."""
    return spark.read.schema(_text_schema(columns)).option("header", True).option("escape", '"').csv(path)


def csv_positional(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Text cells of headerless CSV files, mapped to ``columns`` by position; empty cells are NULL."""
    return spark.read.schema(_text_schema(columns)).option("header", False).option("escape", '"').csv(path)


def csv_quoted_lines(spark: SparkSession, path: str, columns: list[str], header: bool = True) -> DataFrame:
    """Text cells of CSV files whose every line is one quoted field holding the comma-separated row."""
    lines = spark.read.schema(_text_schema(["_line"])).option("header", header).csv(path)
    fields = F.split(F.col("_line"), ",", -1)
    return lines.select(
        *[F.when(F.get(fields, i) != "", F.get(fields, i)).alias(name) for i, name in enumerate(columns)]
    )


def _coerce(cell: Column, target: T.DataType, fmt: str | None) -> Column:
    if isinstance(target, T.StringType):
        return cell
    if isinstance(target, T.DateType):
        return F.try_to_date(cell, fmt) if fmt else cell.try_cast("date")
    if isinstance(target, T.TimestampNTZType):
        if fmt and fmt != TIMESTAMP_FORMAT:
            return F.try_to_timestamp(cell, F.lit(fmt)).cast("timestamp_ntz")
        # Validated text cast straight to TIMESTAMP_NTZ: no session time zone involved.
        return as_timestamp(cell)
    return F.trim(cell).try_cast(target)


def coerce_types(df: DataFrame, schema: T.StructType, formats: dict[str, str] | None = None) -> DataFrame:
    """Text columns turned into ``schema``'s types; unparsable cells become NULL."""
    formats = formats or {}
    return df.select(
        *[_coerce(F.col(f.name), f.dataType, formats.get(f.name)).alias(f.name) for f in schema.fields if f.name in df.columns]
    )


def bad_cells(text: DataFrame, schema: T.StructType, formats: dict[str, str] | None = None) -> DataFrame:
    """Per column, cells that hold text but do not parse as ``schema``'s type (one aggregate)."""
    formats = formats or {}
    return text.agg(
        *[
            F.count_if(F.col(f.name).isNotNull() & _coerce(F.col(f.name), f.dataType, formats.get(f.name)).isNull()).alias(f.name)
            for f in schema.fields
            if f.name in text.columns
        ]
    )


def conform_columns(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, reorder to ``schema`` and add its absent columns as typed NULLs."""
    renamed = df.withColumnsRenamed(renames or {})
    return renamed.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in renamed.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stores from a CSV with header ``store_id,name,city,state``; ``name`` becomes ``store_name``."""
    text = csv_with_header(spark, path, ["store_id", "name", "city", "state"])
    return conform_columns(coerce_types(text.withColumnRenamed("name", "store_name"), STORES_SCHEMA), STORES_SCHEMA)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customers from a CSV whose lines are wrapped whole in quotes; ISO join dates."""
    text = csv_quoted_lines(spark, path, CUSTOMERS_SCHEMA.fieldNames())
    return conform_columns(coerce_types(text, CUSTOMERS_SCHEMA, {"join_date": ISO_DATE_FORMAT}), CUSTOMERS_SCHEMA)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Movies from a headerless CSV ``movie_id,title,genre,release_year,rating``; copies and rate absent."""
    text = csv_positional(spark, path, ["movie_id", "title", "genre", "release_year", "rating"])
    return conform_columns(coerce_types(text, MOVIES_SCHEMA), MOVIES_SCHEMA)


def read_dates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Calendar from a headerless CSV ``date_id,M/d/yyyy,...``; the parts are derived from the date."""
    text = csv_positional(spark, path, ["date_id", "full_date", "day", "month", "quarter", "year"])
    typed = text.select(
        F.trim("date_id").try_cast("long").alias("date_id"),
        F.try_to_date(F.trim("full_date"), SHEET_DATE_FORMAT).alias("full_date"),
    )
    return typed.select("date_id", "full_date", *date_parts(F.col("full_date")))


def read_rentals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rentals from a CSV whose lines are wrapped whole in quotes; ``yyyy-MM-dd HH:mm:ss`` times."""
    text = csv_quoted_lines(spark, path, RENTALS_SCHEMA.fieldNames())
    return conform_columns(coerce_types(text, RENTALS_SCHEMA), RENTALS_SCHEMA)


def load_csv_star(spark: SparkSession, folder: str) -> Star:
    """The star from a folder holding stores.csv, customers.csv, movies.csv, dates.csv and rentals.csv."""
    base = folder.rstrip("/")
    return Star(
        rentals=read_rentals_csv(spark, f"{base}/rentals.csv"),
        dates=read_dates_csv(spark, f"{base}/dates.csv"),
        movies=read_movies_csv(spark, f"{base}/movies.csv"),
        customers=read_customers_csv(spark, f"{base}/customers.csv"),
        stores=read_stores_csv(spark, f"{base}/stores.csv"),
    )
