import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_each_stage_drops_what_it_should(spark, scratch):
    # Invented texts: one clean, one copy, one leak, one without letters, two that share a long passage.
    word = lambda seed, n: " ".join(f"{chr(97 + (seed * k * k + k) % 26)}{chr(97 + (seed + k) % 26)}{chr(97 + k % 7)}en" for k in range(1, n))
    question = "which of the following rivers flows through the old town and then into the northern sea"
    passage = word(11, 60)
    rows = [
        (1, word(3, 80), "en"), (2, word(3, 80), None), (3, word(5, 30) + " " + question, "en"), (4, "12 34 !", "en"), (5, None, None),
        (6, word(7, 50) + " é" + passage, "de"), (7, passage + " " + word(17, 50), "de"), (None, word(19, 40), "de"), (1, word(3, 80), "en"),
    ]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {1, 6, 7, None}
    assert got[1].text == word(3, 80) and got[1].ids
    assert passage not in got[6].text and got[6].text.startswith(word(7, 50))


def test_clean_documents_of_whole_tables_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * docs.count() < kept.count() <= docs.count()
