import numpy as np

from starlens.llm import embedding_duplicates as ed


def plain_links(rows, threshold):
    """All pairs of one label compared by themselves."""
    unit = []
    for _, v, label in rows:
        fine = label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if fine else None)
    n, place = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= threshold:
                n[i] += 1
                n[j] += 1
                old, new = place[i], place[j]
                place = [new if p == old else p for p in place]
    least = {p: min(r[0] for r, q in zip(rows, place, strict=True) if q == p) for p in place}
    return {r[0]: (k, least[p]) for r, k, p in zip(rows, n, place, strict=True)}


def made_up_vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(25, 16))
    rows = [(rng.choice(centres) + rng.normal(size=16) * rng.choice([0, 0.05, 0.25, 1])).tolist() for _ in range(400)]
    rows += [[0.0] * 16, None, [], [1.0] * 15 + [None], [float("nan")] * 16, [1e30] * 16, [2.0] * 16, [1e-30] * 16, [float("inf")] + [1.0] * 15]
    return [(k, v, None if k % 50 == 3 else k % 2) for k, v in enumerate(rows)]


def test_links_match_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*r, 5, "x") for r in rows], "vec_id long, embedding array<float>, label int, node int, n_links string")
    want = plain_links(rows, 0.93)
    for piece in (ed.PIECE, 7):
        monkeypatch.setattr(ed, "PIECE", piece)
        assert {r.vec_id: (r.n_links, r.component_id) for r in ed.link_vectors(frame, 0.93).collect()} == want


def test_recall_on_whole_tables(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = plain_links(rows, 0.93)
    got = {r.vec_id: r.n_links for r in ed.vector_groups(spark, sf001).collect()}
    assert all(got[k] <= n for k, (n, _) in want.items())
    assert sum(got.values()) >= 0.98 * sum(n for n, _ in want.values())


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None, 3), (2, [0.0], 3)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, ed.link_vectors(frame, 0.93).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert ed.link_vectors(frame.limit(0), 0.93).collect() == []
