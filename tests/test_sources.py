"""Parsers checked against a line-by-line Python reading of the same rules."""

import datetime as dt
import decimal
import re

import pytest

from starlens.model import LINES_SCHEMA
from starlens.sources import calendar, feed, sheets

HEADER = "rental_id,date_id,movie_id,customer_id,store_id,rental_date,return_date,rental_fee,late_fee,payment_method"
INT = re.compile(r"[+-]?[0-9]+")
MONEY = re.compile(r"[+-]?[0-9]+(\.[0-9]{1,2})?")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _int(text, bits=64):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _ts(text):
    if text is None or not TS.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _money(text):
    if text is None or not MONEY.fullmatch(text):
        return None
    v = decimal.Decimal(text)
    return v if abs(v) < 1000 else None


def _strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def _unquote(text):
    return text[1:-1] if len(text) >= 2 and text[0] == '"' and text[-1] == '"' else text


def _empty_none(v):
    return None if v == "" else v


def python_feed(rows):
    out = {}
    for file_name, line_no, line in rows:
        t = _unquote(_strip_cr(line))
        if t == "" or t == HEADER:
            continue
        f = [_empty_none(x) for x in t.split(",")]
        if len(f) != 10:
            continue
        rid = _int(f[0])
        keys = [_int(x) for x in f[1:5]]
        start, end = _ts(f[5]), _ts(f[6])
        fee, late = _money(f[7]), _money(f[8])
        if rid is None or any(r is not None and k is None for r, k in zip(f[1:5], keys)):
            continue
        if start is None or (f[6] is not None and end is None) or fee is None or late is None:
            continue
        out[(file_name, line_no)] = (file_name, line_no, rid, *keys, start, end, fee, late, f[9])
    return sorted(out.values(), key=repr)


def split_outside_quotes(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def python_sheet(rows, table):
    prefix = f"sheets/{table}_"
    out = {}
    for file_name, line_no, line in rows:
        if not file_name.startswith(prefix):
            continue
        t = _strip_cr(line)
        if table == "stores":
            if line_no == 1:
                continue
            f = split_outside_quotes(t)
            if len(f) != 4 or _int(f[0]) is None:
                continue
            rec = (_int(f[0]), *[_empty_none(x) for x in f[1:4]], None)
        elif table == "customers":
            if line_no == 1:
                continue
            f = _unquote(t).split(",")
            if len(f) != 8 or _int(f[0]) is None or f[1] == "":
                continue
            try:
                join = dt.date.fromisoformat(f[6]) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[6]) else None
            except ValueError:
                join = None
            rec = (_int(f[0]), *[_empty_none(x) for x in f[1:6]], join, _empty_none(f[7]))
        elif table == "movies":
            f = split_outside_quotes(t)
            if len(f) != 5 or (f[0] != "" and _int(f[0]) is None):
                continue
            rec = (_int(f[0]), _empty_none(f[1]), _empty_none(f[2]), _int(f[3], 32), _empty_none(f[4]), None, None)
        else:
            f = t.split(",")
            if len(f) != 6 or _int(f[0]) is None:
                continue
            m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", f[1])
            try:
                day = dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2))) if m else None
            except ValueError:
                day = None
            parts = (day.day, day.month, (day.month - 1) // 3 + 1, day.year) if day else (None,) * 4
            rec = (_int(f[0]), day, *parts)
        out[(file_name, line_no)] = (file_name, line_no, *rec)
    return sorted(out.values(), key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_feed_matches_python_reading(spark, data_dir, root_name):
    lines = feed.read_feed(spark, f"{data_dir}/{root_name}")
    expected = python_feed([tuple(r) for r in lines.collect()])
    assert _rows(feed.valid_feed_records(lines)) == expected


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["stores", "customers", "movies", "dates"])
def test_sheets_match_python_reading(spark, data_dir, root_name, table):
    lines = sheets.read_sheets(spark, f"{data_dir}/{root_name}")
    expected = python_sheet([tuple(r) for r in lines.collect()], table)
    assert _rows(sheets.sheet_rows(lines, table)) == expected


def test_feed_odd_lines(spark):
    # Lines made up for the test, one per rule.
    good = "7,1,2,3,4,2026-01-02 10:00:00,,8.97,0.00,cash"
    lines = [
        ("f.csv", 1, f'"{HEADER}"\r'),
        ("f.csv", 2, f'"{good}"\r'),
        ("f.csv", 3, ""),
        ("f.csv", 4, "8,1,2,3,4,2026-01-02 10:00:00,,$8.97,0.00,cash"),
        ("f.csv", 5, "9,1,2,3,4,1/2/2026 10:00,,8.97,0.00,cash"),
        ("f.csv", 6, "10,1,2,,4,2026-01-02 10:00:00,,8.97,0.00,"),
        ("f.csv", 7, "11,1,2,3,4,2026-01-02 10:00:00,,8.97,0.00"),
        ("f.csv", 8, "12,1,2,3,4,2026-02-30 10:00:00,,8.97,0.00,cash"),
        ("f.csv", 9, "13,1,2,3,4,2026-01-02 10:00:00,,1000.00,0.00,cash"),
        ("f.csv", 2, f'"{good}"\r'),
    ]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    valid = feed.valid_feed_records(df).orderBy("line_no").collect()
    assert [r.line_no for r in valid] == [2, 6]
    assert valid[1].customer_id is None and valid[1].payment_method is None
    reasons = {r.line_no: r.reason for r in feed.feed_quarantine(df).collect()}
    assert reasons == {4: "bad_rental_fee", 5: "bad_rental_date", 7: "field_count", 8: "bad_rental_date", 9: "bad_rental_fee"}
    counts = feed.feed_line_counts(df).collect()[0]
    assert (counts.skipped_lines, counts.valid_lines, counts.quarantined_lines) == (2, 2, 5)


def test_movie_sheet_quotes_and_keyless_rows(spark):
    # Catalogue lines made up for the test.
    lines = [
        ("sheets/movies_x.csv", 1, "5,,,,\r"),
        ("sheets/movies_x.csv", 2, '6,"Lost, Found ""Again""",Drama,19x9,PG\r'),
        ("sheets/movies_x.csv", 3, ",Keyless,Comedy,2001,R"),
        ("sheets/movies_x.csv", 4, "7,Too,Few,Fields"),
    ]
    rows = sheets.sheet_rows(spark.createDataFrame(lines, LINES_SCHEMA), "movies").orderBy("line_no").collect()
    assert [(r.movie_id, r.title, r.release_year) for r in rows] == [
        (5, None, None),
        (6, 'Lost, Found "Again"', None),
        (None, "Keyless", 2001),
    ]


def test_build_calendar_covers_rentals(spark, sf001):
    cal = calendar.build_calendar(spark, sf001)
    rows = cal.orderBy("date_id").collect()
    assert rows[0].date_id == 1 and all(b.date_id == a.date_id + 1 for a, b in zip(rows, rows[1:]))
    assert all((b.full_date - a.full_date).days == 1 for a, b in zip(rows, rows[1:]))
    assert all(r.quarter == (r.month - 1) // 3 + 1 for r in rows)
    fixed = calendar.build_calendar(spark, sf001, start="2024-02-27", end="2024-03-01").collect()
    assert [r.day for r in fixed] == [27, 28, 29, 1] and fixed[-1].date_id == 4


def test_repair_calendar(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{root}/dates.parquet")
    fixed = calendar.repair_calendar(spark, root)
    assert fixed.count() == raw.filter("full_date is not null").count()
    assert fixed.filter("day is null or year != year(full_date)").count() == 0
    report = calendar.calendar_repair_report(raw).collect()[0]
    assert report.dropped_rows == raw.filter("full_date is null").count()
