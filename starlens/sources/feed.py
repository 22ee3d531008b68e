"""The rental feed: raw lines of store export files, parsed into typed rentals.

Each store exports one file per day.  A record line holds the ten rentals
columns in table order, comma-separated; most files start with a header line,
many wrap every line in one pair of double quotes and some keep a carriage
return.  :func:`parse_feed_lines` classifies every line as ``skipped`` (blank
or header), ``valid`` or ``invalid`` with the first rule it breaks, so the
valid records and the quarantine come from the same single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import RENTAL_COLUMNS, read_table
from starlens.sources.lines import (
    as_integer,
    as_money,
    as_timestamp,
    drop_carriage_return,
    drop_enclosing_quotes,
    field,
    split_plain,
)

FEED_HEADER = ",".join(RENTAL_COLUMNS)
KEY_COLUMNS = ("date_id", "movie_id", "customer_id", "store_id")
FEED_COLUMNS = ("file_name", "line_no", *RENTAL_COLUMNS)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with ``status``, ``reason`` and the ten typed rental fields.

    Status is ``skipped`` for blank and header lines, ``valid`` for records
    whose every cell parses, ``invalid`` otherwise; ``reason`` names the first
    broken rule of an invalid line.  A file delivered twice repeats its
    (file_name, line_no) rows; such rows are copies and appear once.
    """
    text = drop_enclosing_quotes(drop_carriage_return(F.col("line")))
    staged = lines.select("file_name", "line_no", "line", text.alias("text")).withColumn(
        "f", split_plain(F.col("text"))
    )
    f = F.col("f")
    raw = {name: field(f, i) for i, name in enumerate(RENTAL_COLUMNS)}
    # Type every cell once; the rules below only look at the typed columns.
    typed = staged.select(
        "file_name",
        "line_no",
        "line",
        "text",
        F.size(f).alias("n_fields"),
        as_integer(raw["rental_id"]).alias("rental_id"),
        *[as_integer(raw[k]).alias(k) for k in KEY_COLUMNS],
        *[raw[k].isNotNull().alias(f"has_{k}") for k in KEY_COLUMNS],
        as_timestamp(raw["rental_date"]).alias("rental_date"),
        as_timestamp(raw["return_date"]).alias("return_date"),
        raw["return_date"].isNotNull().alias("has_return_date"),
        as_money(raw["rental_fee"]).alias("rental_fee"),
        as_money(raw["late_fee"]).alias("late_fee"),
        raw["payment_method"].alias("payment_method"),
    )
    # One row per (file_name, line_no): a redelivered file repeats its lines.
    typed = typed.dropDuplicates(["file_name", "line_no"])
    c = F.col
    problems = [
        (c("n_fields") != len(RENTAL_COLUMNS), "field_count"),
        (c("rental_id").isNull(), "bad_rental_id"),
        *[(c(f"has_{k}") & c(k).isNull(), f"bad_{k}") for k in KEY_COLUMNS],
        (c("rental_date").isNull(), "bad_rental_date"),
        (c("has_return_date") & c("return_date").isNull(), "bad_return_date"),
        (c("rental_fee").isNull(), "bad_rental_fee"),
        (c("late_fee").isNull(), "bad_late_fee"),
    ]
    reason = F.lit(None).cast("string")
    for broken, name in reversed(problems):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    skipped = (c("text") == "") | (c("text") == FEED_HEADER)
    status = F.when(skipped, "skipped").when(reason.isNotNull(), "invalid").otherwise("valid")
    return typed.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        *RENTAL_COLUMNS,
    )


def valid_feed_records(lines: DataFrame) -> DataFrame:
    """Typed records of the valid lines, one per (file_name, line_no)."""
    parsed = parse_feed_lines(lines)
    return parsed.filter(F.col("status") == "valid").select(*FEED_COLUMNS)


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines with their origin, text and reason."""
    parsed = parse_feed_lines(lines)
    return parsed.filter(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason")


def feed_line_counts(lines: DataFrame) -> DataFrame:
    """Skipped, valid and quarantined lines per file."""
    parsed = parse_feed_lines(lines)
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == "skipped").alias("skipped_lines"),
        F.count_if(F.col("status") == "valid").alias("valid_lines"),
        F.count_if(F.col("status") == "invalid").alias("quarantined_lines"),
    )


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed lines, read with their declared schema."""
    return read_table(spark, root, "rental_feed")
