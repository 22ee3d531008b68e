from pyspark.sql import functions as F

from starlens.llm.language_id import document_languages, fit, language_of


def test_held_out_documents_are_named_right(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_labels(spark):
    # Invented sentences; the labels stand for any languages.
    texts = ["the cat and the dog", "der Hund und die Katze", "le chien et les chats", "el perro y los gatos"]
    rows = [(t + f" {k}", lang) for k in range(20) for t, lang in zip(texts, ["en", "de", "fr", "es"], strict=True)]
    labelled = spark.createDataFrame([*rows, (None, "en"), ("the end", None), ("12 34", "de")], "text string, lang string")
    model = fit(labelled)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12, 34!"), (3, "der Hund " * 50_000), (4, "les chats"), (5, "3 ½ ² ①")], "i int, text string")
    got = {r.i: r.found for r in odd.select("i", language_of(spark, model, F.col("text")).alias("found")).collect()}
    assert [got[i].lang for i in range(6)] == ["und", "und", "und", "de", "fr", "und"]
    assert got[0].score == 0 and 0 < got[3].score <= 1


def test_models_without_a_choice(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert fit(empty).predict("some text") == ("und", 0.0)
    assert fit(spark.createDataFrame([("some text", "en")], empty.schema)).predict("other")[0] == "en"
