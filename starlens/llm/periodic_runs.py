"""Finds stretches of words that repeat periodically, such as a looping sentence, and cuts them to one period.

A text is read word by word.  A word that occurred ``lag`` words before
lengthens the match on diagonal ``lag``, and a diagonal that ends long enough is
a run, reported at once.  To stay sparse, diagonals are followed in ranges of
lags from ``half`` to ``2 * half``, and a word counts as the same only if the
next ``2 * half`` words are.  A run has at least three periods, so it always
holds that much context.  Two earlier occurrences within such a range overlap so
far that the place has a shorter period, which a range before has followed
already; so only the latest occurrence matters, and time grows with ``n log n``
also where one word fills a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starlens.llm.common import lists_of, short_batches, texts
from starlens.llm.words import groups_of, in_parts, word_hashes

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Each run holds at least this many places whose next eight words occurred before.
CONTEXT, LEAST_REPEATS = 8, 9

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs by start, then period; periods are smallest, stretches as long as they go."""
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found: dict[tuple[int, int], int] = {}
    half = 1
    while len(names) > half and LEAST_PERIODS * half <= len(words):
        # Equal names at two places mean that the next 2 * half words are equal.
        kinds, names = np.unique(names[:-half] * (len(words) + 1) + names[half:], return_inverse=True)
        if len(kinds) == len(names):
            break
        for start, length, period in _diagonals(names.tolist(), half):
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                # A multiple of the smallest period comes later, with the same stretch.
                found.setdefault((start, length), period)
        half *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _diagonals(names: list[int], half: int):
    """(start, length, lag) of each stretch that matches itself at a lag from ``half`` to below ``2 * half``."""
    size, latest, active, since = 2 * half, {}, 0, 0
    seen = latest.get
    for i in range(half, len(names)):
        latest[names[i - half]] = i - half
        lag = i - seen(names[i], -size)
        if lag != active:
            if active < size and active:
                yield since - active, i - 1 + size - since + active, active
            active, since = lag, i
    if active < size and active:
        yield since - active, len(names) - 1 + size - since + active, active


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def _search(column: pa.Array) -> pa.Array:
    runs: list[list[tuple[int, int, int]]] = []
    collapsed: list[bytes] = []
    raw = texts(column)
    for part in in_parts(raw):
        hashes, ends = word_hashes(raw[part])
        for text, a, b in zip(raw[part], ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            words, here = text.split(), []
            if b - a >= LEAST_WORDS:
                groups = groups_of(hashes[a:b], CONTEXT)
                if len(groups) - len(np.unique(groups)) >= LEAST_REPEATS:
                    here = find_runs(words)
            runs.append(here)
            collapsed.append(b" ".join(collapse(words, here) if here else words))
    flat = np.array([r for here in runs for r in here], np.int64).reshape(-1, 3)
    rows = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([lists_of(rows, [len(r) for r in runs]), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length, period; in words from 0) of a text and its ``collapsed`` form.

    Words are separated by ASCII white space and compared as they are.  The
    collapsed text keeps the first period of each run and joins words by one
    space.  A null or empty text has no runs and collapses to an empty one.
    """
    # Spark would otherwise search the text again for each use of the result.
    return arrow_udf(_search, FOUND).asNondeterministic()(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Among runs with equally many periods the first one counts, then the one with
    the shorter period.  Rows that repeat a ``doc_id``, or have none, stay apart.
    """
    short_batches(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start, then period, so a later one must have more periods to win.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(run, top), run).otherwise(top))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
