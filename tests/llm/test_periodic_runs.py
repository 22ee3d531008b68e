import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.periodic_runs import collapse, find_runs, run_digests


def all_runs(words):
    """Every run by its definition: each period, each stretch that nothing extends."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(24, 3 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**9), st.integers(1, 3), st.integers(1, 6))
def test_runs_of_made_up_words_are_those_of_the_definition(seed, letters, parts):
    # Periodic parts, some made of periodic parts themselves, with a few changed words.
    rng = random.Random(seed)
    words = []
    for _ in range(parts):
        unit = [str(rng.randrange(letters)) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.5:
            other = [str(rng.randrange(letters)) for _ in range(rng.randint(1, 5))]
            unit = unit * rng.randint(1, 4) + other * rng.randint(1, 4)
        words += unit * rng.randint(1, 7)
    for _ in range(rng.randint(0, 3)):
        words[rng.randrange(len(words))] = "x"
    assert find_runs([w.encode() for w in words]) == all_runs(words)


@pytest.mark.parametrize(("words", "runs"), [("a " * 23, []), ("a " * 24, [(0, 24, 1)]), ("a b c d e f g h i " * 3, [(0, 27, 9)]), ("a b c d e f g h i " * 2, [])])
def test_shortest_runs(words, runs):
    assert find_runs(words.encode().split()) == runs


def test_one_word_in_a_very_long_text():
    words = [b"so"] * 300_000
    runs = find_runs(words)
    assert runs == [(0, 300_000, 1)] and collapse(words, runs) == [b"so"]


def test_digests_of_odd_rows(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    loop = "one two\tthree x " * 10
    rows = [(1, loop), (1, loop), (None, "A a " + "b " * 24), (2, None), (3, ""), (4, " \n "), (5, "no  runs\nhere")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, length int, runs string")
    got = sorted(run_digests(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [tuple(r)[1:6] for r in got] == [(1, 2, 24, 1, 24000), (1, 0, 30, 3, 10000), (1, 0, 30, 3, 10000)] + [(0, None, None, None, None)] * 4
    assert [r.runs_sha256 for r in got] == [sha("2,24,1\n"), sha("0,30,3\n"), sha("0,30,3\n")] + [sha("")] * 4
    assert [r.collapsed_sha256 for r in got] == list(map(sha, ["A a b", "one two three x", "one two three x", "", "", "", "no runs here"]))
    assert run_digests(docs.limit(0)).collect() == []


def test_most_periods_win_then_the_first_run(spark):
    text = "a b " * 12 + "x " + "c d " * 12 + "y " + "e f g " * 13
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 50, 39, 3, 13000)
