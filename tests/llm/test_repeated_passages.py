import random
from collections import Counter

import numpy as np

from starlens.llm import repeated_passages
from starlens.llm.repeated_passages import LENGTH, IndexFamily, Part, cut_repeats


def plain_cut(texts):
    """Every string of LENGTH bytes counted by itself."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k : k + LENGTH] for r in raw for k in range(len(r) - LENGTH + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for k in range(len(r) - LENGTH + 1):
            if seen[r[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for k in range(len(r)) if gone[k] and not (k and gone[k - 1]))
        out.append((sum(gone), runs, bytes(c for c, g in zip(r, gone, strict=True) if not g)))
    return out


def test_cuts_match_a_plain_count(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefg é", k=n))
    passage = text(900)
    texts = [None, "", "short", text(LENGTH), "x" * 700, "ab" * 150, text(4000), passage]
    texts += [text(300) + passage[a : a + n] + text(200) for a, n in [(0, 180), (0, 200), (100, 199), (100, 260), (300, 600), (50, 400)]]
    whole = text(500)
    texts += [whole, whole, whole + text(50), text(99) + whole[:250] + text(10) + whole[250:]]
    frame = spark.createDataFrame([(i, t, 1, "b") for i, t in enumerate(texts)], "doc_id long, text string, n_spans int, block string")
    for size in (repeated_passages.BLOCK_BYTES, 300):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", size)
        got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(frame).collect()}
        assert [got[i] for i in range(len(texts))] == plain_cut(texts)


def test_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "y" * 100 + "z" * 150)] * 2, "doc_id long, text string")
    assert [(r.n_removed, r.kept) for r in cut_repeats(frame).collect()] == [(250, b"")] * 2
    assert cut_repeats(frame.limit(0)).collect() == []


def test_index_levels_know_repeats_across_batches():
    rng = np.random.default_rng(1)
    batches = [np.unique(rng.integers(0, 400, n, np.uint64)) for n in (5, 50, 0, 7, 50, 50, 1, 90)]
    family = IndexFamily()
    for keys in batches:
        family.add(keys, keys == 3)
    counts = Counter(k for keys in batches for k in keys.tolist())
    for keys in batches:
        assert family.repeated(keys).tolist() == [counts[k] > 1 or k == 3 for k in keys.tolist()]
    assert len(family.levels) <= 4


def test_anchors_do_not_depend_on_the_order_of_documents():
    rng = random.Random(2)
    documents = [bytes(rng.choices(b"abc ", k=n)) for n in (0, 150, 200, 201, 350, 3000, 90, 700)]
    keys = lambda some: sorted(Part(some).anchor_keys().tolist())
    alone = sorted(k for d in documents for k in keys([d]))
    assert alone == keys(documents) == keys(documents[::-1])
