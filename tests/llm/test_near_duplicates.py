import random

from starlens.llm import near_duplicates as nd
from starlens.llm.components import components
from starlens.llm.near_duplicates import near_duplicates
from starlens.llm.words import word_hashes


def plain_groups(docs, words, percent):
    """All pairs compared on their sets, then merged."""
    sets = []
    for _, text in docs:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {x: min(d for (d, _), y in zip(docs, label, strict=True) if y == x) for x in label}
    return {(d, len(s), least[x]) for (d, _), s, x in zip(docs, sets, label, strict=True)}


def made_up_documents(seed=3):
    """Random words: copies with rare edits around a few originals, unrelated texts, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs = []
    for _ in range(12):
        original = [word() for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(rng.choice([1, 2, 25])):
            rate = rng.choice([0, 0.01, 0.03, 0.06])
            docs.append(" ".join(word() if rng.random() < rate else w for w in original))
    docs += [None, "", " \n\t", "one", "ONE", "one two", "one\x0btwo", "Ab Cd ef", "ab cd\fef", "é É", "é é", "x" * 30_000, docs[0].upper()]
    rng.shuffle(docs)
    return [(7 * k, d) for k, d in enumerate(docs)]


def test_groups_match_all_pairs(spark, monkeypatch):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, node int, label string")
    want = plain_groups(docs, 3, 85)
    assert {tuple(r) for r in near_duplicates(frame, 3, 85).collect()} == want
    monkeypatch.setattr(nd, "BLOCK", 1500)
    assert {tuple(r) for r in near_duplicates(frame, 3, 85).collect()} == want


def test_repeated_rows_missing_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, None), (2, "d")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(frame, 3, 85).collect()), key=str)
    assert got == sorted([(5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 0, None), (2, 1, 2)], key=str)
    assert near_duplicates(frame.limit(0), 3, 85).collect() == []


def test_long_chains_are_one_component(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (102, 101), (5, 5)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 61)}, 101: 100, 102: 100}


def test_words_are_hashed_alike_wherever_they_stand():
    hashes, ends = word_hashes([b"abcdefgh Ijk", b"", b"  ijk\tABCDEFGH abcdefghi", b"\x00 \x00\x00"])
    assert ends.tolist() == [0, 2, 2, 5, 7]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 5
