import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starlens.llm import language_model as lm
from starlens.llm.elias_fano import EliasFano, SuccessorTrie


def plain_scores(docs, test):
    """The formulas with plain dictionaries."""
    cut = [["START", *(t or "").encode().lower().split(), "END"] for t in docs]
    seen = Counter(tuple(w[k : k + n]) for w, x in zip(cut, test, strict=True) if not x for n in (1, 2, 3) for k in range(len(w) - n + 1))
    words = {g: c for g, c in seen.items() if len(g) == 1 and g != ("START",)}
    n, v = sum(words.values()), len(words)

    def p(group):
        if len(group) == 1:
            return (seen[group] + 0.5) / (n + 0.5 * (v + 1))
        prior = lm.PRIORS[len(group)]
        return (seen[group] + prior * p(group[1:])) / (seen[group[:-1]] + prior)

    return [
        (len(w) - 1, sum(seen[t,] > 0 for t in w[1:]), n, sum(math.log10(p((t,))) for t in w[1:]), sum(math.log10(p(tuple(w[max(0, k - 2) : k + 1]))) for k in range(1, len(w))))
        for w in cut
    ]


def test_scores_match_plain_counts(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += [None, "", " \t", "The the THE", "é É x\x0by", "word " * 20_000, texts[0], texts[0]]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in lm.score_documents(frame, F.col("doc_id") % 5 == 1).collect()}
    want = plain_scores(texts, [k % 5 == 1 for k in range(len(texts))])
    for k, row in enumerate(want):
        assert np.allclose(tuple(got[k])[2:6], row[:4])
        assert abs(got[k].score - row[4]) <= 5e-4 * row[0]
    assert lm.score_documents(frame.limit(0), F.lit(False)).collect() == []


def test_pairs_predict_unseen_documents_better_than_words(spark, sf001):
    rows = lm.document_scores(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_searches_find_exactly_what_is_there():
    rng = np.random.default_rng(4)
    for top in (10, 1000, 2**40, 2**64 - 1):
        values = np.unique(rng.integers(0, top, 500, np.uint64, endpoint=True))
        packed = EliasFano(values)
        assert (packed[np.arange(len(values))] == values).all()
        asked = np.concatenate([values, rng.integers(0, top, 500, np.uint64, endpoint=True)])
        assert [values[k] if k >= 0 else None for k in packed.find(asked)] == [a if a in values else None for a in asked]
    pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 40, (300, 2))})
    contexts, successors = np.array(pairs, np.uint64).T
    trie = SuccessorTrie(contexts << np.uint64(50), successors.astype(np.uint32), np.arange(1, len(pairs) + 1, dtype=np.uint16))
    a, b = np.meshgrid(np.arange(45, dtype=np.uint64), np.arange(45, dtype=np.uint32))
    found = trie.find(a.ravel() << np.uint64(50), b.ravel())
    assert found.tolist() == [pairs.index(p) + 1 if p in pairs else 0 for p in zip(a.ravel().tolist(), b.ravel().tolist(), strict=True)]
