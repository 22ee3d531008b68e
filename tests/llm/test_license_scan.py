import re
import time
from itertools import product
from re import _parser as parser

from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.llm.license_rules import RULES
from starlens.llm.license_scan import _RULES, Finding, find, in_words, phrase_starts, scan

SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_words_and_phrases_match_a_plain_count(spark):
    texts = [
        None, "", "MIT License", "the mit-license, MIT\nLICENSE mit license", "mitlicense mit licenses", "émit license",
        "GNU General Public License v3. Apache License", "no licence here", "mit license " * 3000, "apache  license\x00general public license",
    ]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "i int, text string, labels string")
    got = {r.i: r.found for r in rows.select("i", scan(rows.text).alias("found")).collect()}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in SEPARATORS.split(lower) if w]
        at = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        starts = [k for k, _ in at]
        assert (got[i].n_words, got[i].n_base) == (len(words), len(at)), text
        assert (got[i].first_word, got[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(got[i].labels.split(",")) | {""} and 0 <= got[i].score <= 1


def labels(text: str) -> set[str]:
    return {f.label for f in find(in_words(text.encode())[0])}


def test_contained_findings_yield_to_the_fuller_one():
    assert labels("Licensed under the Apache License, Version 2.0 today") == {"apache-2.0"}
    assert labels("SPDX-License-Identifier: MIT") == {"mit"}
    assert labels("under CC BY-NC 4.0, all rights reserved") == {"cc-by-nc", "all-rights-reserved"}
    assert labels("GNU Lesser General Public License version 2.1") == {"lgpl-2.1"}
    assert labels("an ordinary text about permission") == set()


def test_shared_words_count_for_both_places():
    assert phrase_starts(in_words(b"apache license apache license")[0]) == [(0, "apache"), (2, "apache")]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.sampled_from("mit license apache version 2 0 gnu lesser general public 3 or later cc by nc bsd clause".split()), max_size=60))
def test_findings_are_those_that_no_other_contains(words):
    text = in_words(" ".join(words).encode())[0]
    every = sorted({Finding(*m.span(), r.priority, r.label) for r in _RULES for m in r.pattern.finditer(text)}, key=lambda f: (-f.priority, f.start - f.end, f.start, f.label))
    kept = []
    for f in every:
        if not any(k.start <= f.start and f.end <= k.end for k in kept):
            kept.append(f)
    assert find(text) == sorted(kept)


def test_time_grows_with_the_mentions():
    text = in_words(b"the mit license, " * 40_000)[0]
    start = time.process_time()
    assert len(phrase_starts(text)) == 40_000 and len(find(text)) == 40_000
    assert time.process_time() - start < 10


def forms(parsed) -> set[str]:
    """Every text that a pattern accepts; of a repeated part, the fewest and one more."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append({chr(value)})
            case "IN":
                parts.append({chr(c) for k, v in value for c in ([v] if str(k) == "LITERAL" else range(v[0], v[1] + 1))})
            case "SUBPATTERN":
                parts.append(forms(value[-1]))
            case "BRANCH":
                parts.append(set().union(*map(forms, value[1])))
            case "MAX_REPEAT":
                parts.append({"".join(p) for n in {value[0], min(value[0] + 1, value[1])} for p in product(forms(value[2]), repeat=n)})
            case _:
                raise ValueError(kind)
    return {"".join(p) for p in product(*parts)}


def test_keywords_are_in_every_form_of_their_rule():
    assert labels("Creative Commons Attribution-Non-Commercial-NoDerivs 4.0") == {"cc-by-nc-nd-4.0"}
    for line in RULES.strip().splitlines():
        _, _, keyword, pattern = line.split(" | ", 3)
        assert all(keyword in form for form in forms(parser.parse(pattern))), line
