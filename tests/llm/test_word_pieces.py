import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from starlens.llm.word_pieces import decode, document_pieces, encode, encode_and_decode

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
TEXTS = [
    None, "", "a", " ", "   lead and  double   spaces ", "It's 12,345.67 km!", "line\nbreak\n\n\tTab", "über naïve 日本語 🙂🙂 é", "aaaaaaaaaaaaaaaa",
    "internationalization international internal inter in", "x" * 3000, "word " * 3000, "https://example.org/a?b=c&d=e#f", " nbsp", "==== ---- ////",
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, sf0001):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select("k", encode(F.col("text"), PATH).alias("ids"))
    got = {r.k: r for r in rows.select("k", "ids", decode(F.col("ids"), PATH).alias("back")).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    for k, text in enumerate(texts):
        assert got[k].ids == library.encode(text or ""), text
        assert got[k].back == (text or "")


def test_every_document_is_restored(spark, sf0001):
    assert document_pieces(spark, sf0001).filter("not restored").count() == 0


def test_encoding_and_decoding_at_once_gives_the_same(spark):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "k int, text string")
    apart = rows.select("k", encode(F.col("text"), PATH).alias("ids")).select("k", "ids", decode(F.col("ids"), PATH).alias("text"))
    at_once = rows.select("k", encode_and_decode(F.col("text"), PATH).alias("coded")).select("k", "coded.ids", "coded.text")
    assert sorted(at_once.collect()) == sorted(apart.collect())


def test_a_task_needs_one_python_worker(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for coded in (document_pieces(spark, sf0001), corpus_pipeline.encode_pieces(spark, docs, sf0001)):
        assert coded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
