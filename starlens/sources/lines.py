"""Column expressions for parsing exported CSV lines that arrive as text rows.

Exports come as tables of ``(file_name, line_no, line)``: one row per line of
a file, so a file of any size is parsed in parallel and every line keeps its
origin for quarantine reports.  Parsing is plain Spark SQL: regular
expressions split the text, ``try_cast`` types each cell and turns an
unparsable cell into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.  The quantifiers never give back what they
# took, so a line with very many quotes is matched in a loop, not by recursion.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

INTEGER = r"^[+-]?[0-9]+\z"
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def drop_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def drop_enclosing_quotes(text: Column) -> Column:
    """Remove one pair of double quotes that encloses the whole text."""
    enclosed = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    return F.when(enclosed, F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def split_plain(text: Column) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(text, ",", -1)


def split_quoted(text: Column) -> Column:
    """Split at commas outside double quotes, then unquote each field.

    A quoted field loses its enclosing quotes and each doubled quote inside
    becomes one.
    """
    fields = F.split(text, _COMMA_OUTSIDE_QUOTES, -1)
    return F.transform(
        fields,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based); empty text becomes NULL."""
    value = F.get(fields, i)
    return F.when(value != "", value)


def is_integer(text: Column, sql_type: str = "bigint") -> Column:
    return text.rlike(INTEGER) & text.try_cast(sql_type).isNotNull()


def as_integer(text: Column, sql_type: str = "bigint") -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast(sql_type))


def as_money(text: Column) -> Column:
    """A plain decimal with at most two places that fits DECIMAL(5,2), else NULL."""
    return F.when(text.rlike(MONEY_TEXT), text.try_cast("decimal(5,2)"))


def as_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real instant, else NULL."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def as_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def as_us_date(text: Column) -> Column:
    """``M/d/yyyy`` (leading zeros optional) naming a real day, else NULL."""
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, US_DATE_TEXT, 3),
        F.lpad(F.regexp_extract(text, US_DATE_TEXT, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, US_DATE_TEXT, 2), 2, "0"),
    )
    return F.when(text.rlike(US_DATE_TEXT), iso.try_cast("date"))


def date_parts(day: Column) -> list[Column]:
    """Day of month, month, quarter and year of a DATE (all NULL for NULL)."""
    return [
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
    ]
