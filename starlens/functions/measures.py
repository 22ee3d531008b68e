"""Measures and scalar helpers shared by every report.

Each business rule is defined once here:

* ``amount``: a rental's charge, ``rental_fee + late_fee``; NULL when either fee
  is NULL, so a missing fee removes the whole amount from sums and means.
* ``money_sum``: an exact decimal sum, NULL when there is nothing to add.
* ``ratio2``: a quotient rounded half away from zero to two places, computed in
  exact integer arithmetic.  Rounding a double (or Spark's six-place decimal
  mean) first can flip the second decimal, so means and percentages are always
  built from exact sums and counts.
* ``fractional_days`` / ``whole_days``: the two day differences the reports use.
* ``full_name``: first name, a space, last name; NULL if either part is NULL.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_TOTAL = "decimal(18,2)"
_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(fee: "Column | str" = "rental_fee", late: "Column | str" = "late_fee") -> Column:
    """Charge of one rental: both fees added; NULL if either is NULL."""
    return col(fee) + col(late)


def money_sum(c: "Column | str") -> Column:
    """Exact sum of non-null money values as DECIMAL(18,2); NULL if none."""
    return F.sum(col(c)).cast(MONEY_TOTAL)


def cents(c: "Column | str") -> Column:
    """A DECIMAL(_,2) money value as an exact integer number of cents (BIGINT)."""
    return (col(c) * 100).cast("long")


def _div(a: Column, b: Column) -> Column:
    """Integer division of BIGINTs, truncating toward zero."""
    return F.call_function("div", a, b)


def ratio2_sql(num: str, den: str) -> str:
    """SQL text of :func:`ratio2` for two SQL expressions."""
    n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    big_n, big_d = f"abs({n})", f"abs({d})"
    hundredths = f"(100 * ({big_n} div {big_d}) + (200 * ({big_n} % {big_d}) + {big_d}) div (2 * {big_d}))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return f"CASE WHEN {d} <> 0 THEN CAST({hundredths} * {sign} AS DOUBLE) / 100 END"


def ratio2(num: "Column | str", den: "Column | str") -> Column:
    """``num / den`` rounded half away from zero to two places, as DOUBLE.

    Both operands must hold integers (counts, or money converted with
    :func:`cents`).  The result is NULL when either operand is NULL or the
    divisor is zero.  With ``N = |num|`` and ``D = |den|`` the value in
    hundredths is ``floor(100 N / D + 1/2)``, computed in exact BIGINT steps as
    ``100 * (N div D) + (200 * (N mod D) + D) div (2 D)``: no intermediate
    rounding, and no overflow while ``D`` stays below 4.5e16.

    Operands given as SQL text (column names included) build one SQL
    expression; Column operands are combined with the Column API.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio2_sql(num, den))
    n = col(num).cast("long")
    d = col(den).cast("long")
    big_n, big_d = F.abs(n), F.abs(d)
    whole = _div(big_n, big_d)
    rest = big_n - whole * big_d
    hundredths = whole * 100 + _div(rest * 200 + big_d, big_d * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (hundredths * sign) / F.lit(100.0))


def mean2(total: "Column | str", count: "Column | str", money: bool = True) -> Column:
    """Mean of ``count`` values summing to ``total``, rounded to two places."""
    if isinstance(total, str) and isinstance(count, str):
        return ratio2(f"({total}) * 100", f"({count}) * 100") if money else ratio2(total, count)
    if money:
        return ratio2(cents(total), col(count).cast("long") * 100)
    return ratio2(total, count)


def pct2(part: "Column | str", whole: "Column | str", money: bool = False) -> Column:
    """``100 * part / whole`` rounded to two places; money operands allowed."""
    if isinstance(part, str) and isinstance(whole, str):
        return ratio2(f"({part}) * 10000", f"({whole}) * 100") if money else ratio2(f"({part}) * 100", whole)
    if money:
        return ratio2(cents(part) * 100, cents(whole))
    return ratio2(col(part).cast("long") * 100, whole)


def full_name(first: "Column | str" = "first_name", last: "Column | str" = "last_name") -> Column:
    """``first last``; NULL when either part is NULL (``concat`` semantics)."""
    return F.concat(col(first), F.lit(" "), col(last))


def midnight(day: "Column | str") -> Column:
    """Start of a DATE as TIMESTAMP_NTZ."""
    return col(day).cast("timestamp_ntz")


def fractional_days(start: "Column | str", end: "Column | str") -> Column:
    """``end - start`` in days as a DOUBLE, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(_MICROS_PER_DAY)


def fractional_hours(start: "Column | str", end: "Column | str") -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(_MICROS_PER_HOUR)


def whole_days(start: "Column | str", end: "Column | str") -> Column:
    """Calendar days from the day of ``start`` to the day of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def as_date(value: "str | _dt.date") -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def as_timestamp(value: "str | _dt.date | _dt.datetime") -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(value)


def date_lit(value: "str | _dt.date") -> Column:
    """A DATE literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def timestamp_lit(value: "str | _dt.date | _dt.datetime") -> Column:
    """A TIMESTAMP_NTZ literal, built from text so the session time zone never shifts it."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(c: "Column | str") -> Column:
    """The start of the hour of a TIMESTAMP_NTZ, staying in wall-clock time (no time zone)."""
    t = col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


@F.pandas_udf(T.StringType())
def nfc(text: "pd.Series") -> "pd.Series":
    """Unicode NFC normalization (Spark has no built-in for it); Arrow-batched."""
    return text.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# White space removed around text: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: "Column | str") -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def tidy_key(c: "Column | str", collapse_spaces: bool = False, keep_empty: bool = False) -> Column:
    """Matching key for free text: NFC-normalized, trimmed, lower-cased.

    With ``collapse_spaces`` inner runs of white space become one space.
    Empty results are NULL, so they never match each other, unless
    ``keep_empty`` is set.
    """
    text = strip_space(nfc(col(c)))
    if collapse_spaces:
        text = F.regexp_replace(text, r"\s+", " ")
    text = F.lower(text)
    return text if keep_empty else F.when(text != "", text)


def standard_label(c: "Column | str") -> Column:
    """A category label compared without case or surrounding white space."""
    return F.lower(strip_space(c))
