"""Finds licence texts, notices and tags in documents with an ordered set of word patterns.

Texts are reduced to lower-case words, so that line breaks, comment signs and
punctuation don't matter.  A rule runs only on texts that hold its keyword.
Where findings overlap, one that lies inside another of at least its priority
is dropped: "apache license" inside "apache license version 2 0" says nothing new.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starlens.llm.common import table, texts
from starlens.llm.license_rules import RULES

#: Phrases that always count, with their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
#: A-Z to lower case; every other ASCII character that is no digit or letter separates words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]


class Finding(NamedTuple):
    start: int
    end: int
    priority: int
    label: str


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines of ``label | priority | keyword | pattern``; patterns are over words with single spaces."""
    rows = [[part.strip() for part in line.split("|", 3)] for line in text.strip().splitlines() if line.strip()]
    return [Rule(a, int(b), c.encode(), re.compile(rb"(?<= )(?:" + d.encode() + rb")(?= )")) for a, b, c, d in rows]


_RULES = parse_rules(RULES)
_KEYWORDS = sorted({r.keyword for r in _RULES})


def in_words(text: bytes) -> tuple[bytes, int]:
    """The text as lower-case words, each between single spaces, and their number."""
    words = text.translate(WORD_BYTES).split()
    return b" " + b" ".join(words) + b" ", len(words)


def find(words: bytes) -> list[Finding]:
    """Findings in a text made by ``in_words``, by place, without those that a finding of equal or higher priority contains."""
    present = {k for k in _KEYWORDS if k in words}
    found = [Finding(*m.span(), r.priority, r.label) for r in _RULES if r.keyword in present for m in r.pattern.finditer(words)]
    kept: list[Finding] = []
    # How far findings of each priority reach.  Whatever contains a finding comes before it in this order.
    reach: dict[int, int] = {}
    for f in sorted(set(found), key=lambda f: (f.start, -f.end, -f.priority, f.label)):
        if not any(end >= f.end for priority, end in reach.items() if priority >= f.priority):
            kept.append(f)
            reach[f.priority] = f.end
    return sorted(kept)


def phrase_starts(words: bytes) -> list[tuple[int, str]]:
    """(index of the first word, label) of each place of each phrase of ``PHRASES``."""
    out = []
    for phrase, label in PHRASES.items():
        wanted, before, at, index = b" " + phrase + b" ", 0, -1, 0
        while (at := words.find(wanted, at + 1)) >= 0:
            index += words.count(b" ", before, at)
            out.append((index, label))
            before = at
    return out


RESULT = pa.struct(
    [
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ]
)
RESULT_DDL = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_texts(column: pa.Array) -> pa.Array:
    """Per text: words, places of the phrases, labels, and how strongly the text speaks of a licence (0 to 1)."""
    rows = []
    for text in texts(column):
        words, n = in_words(text)
        places = phrase_starts(words)
        found = find(words)
        base = {label for _, label in places}
        doubt = 1.0
        for f in found:
            doubt *= 1 - f.priority / 100
        for _ in places:
            doubt *= 0.5
        at = [start for start, _ in places]
        rows.append(
            {
                "n_words": n,
                "n_base": len(places),
                "first_word": min(at, default=None),
                "last_word": max(at, default=None),
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {f.label for f in found})),
                "score": 1 - doubt,
            }
        )
    return pa.array(rows, RESULT)


def scan(text: Column) -> Column:
    """Struct of what ``scan_texts`` finds in a text column."""
    return arrow_udf(scan_texts, RESULT_DDL)(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences that its whole text names; a null text counts as empty and names none."""
    docs = table(spark, root, "documents").select("doc_id", scan(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.*")
