import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlens.llm import token_files
from starlens.llm.token_files import Encoder, find_documents, ids_crc32, read_token_files, write_token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no byte_bpe_50k.json")
TEXTS = [
    "", "a", " ", "  \n\n  x ", "It's we'll I'D 12 345 ½ ²", "über naïve 日本語 🙂🙂", "<|endoftext|> and <|endoftext|>", "tab\t\ttab\r\n",
    "\u00a0nbsp\u2003em", "a\u0301 combining", "x" * 5000, "word " * 3000, "\u2028line\u0085next", "!!!???...", "\x00\x1f control", "a   b \n c", " lead", "trail ", "a\n b\n\n c",
]


def test_encoding_by_pieces_equals_the_library(monkeypatch):
    monkeypatch.setattr(token_files, "ROOM", 4000)
    library, ours = Tokenizer.from_file(PATH), Encoder(PATH)
    for text in TEXTS * 20:
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text("ab .,'\n\t1é", max_size=40))
def test_encoding_any_text_equals_the_library(text):
    ours = token_files.encoder(PATH)
    assert np.frombuffer(ours.encode(text), np.int32).tolist() == ours.tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_are_found_without_reading_all_stripes(spark, scratch):
    docs = spark.range(5000).selectExpr("id * 2 AS doc_id", "concat('text ', id) AS text")
    write_token_files(docs, f"{scratch}/many", PATH)
    found = find_documents(spark, f"{scratch}/many", [10, 11, 9998])
    assert sorted(r.doc_id for r in found.collect()) == [10, 9998]
    assert "PushedFilters: [In(doc_id" in found._jdf.queryExecution().executedPlan().toString()


def test_order_of_very_many_files(spark, scratch):
    # Files as 100,001 tasks would name them.
    for number, doc_id in ((99_999, 1), (100_000, 2), (10_000, 0)):
        write_token_files(spark.createDataFrame([(doc_id, "so")], "doc_id long, text string").coalesce(1), f"{scratch}/{number}", PATH)
        name = next(n for n in os.listdir(f"{scratch}/{number}") if n.startswith("part-"))
        os.makedirs(f"{scratch}/all", exist_ok=True)
        os.rename(f"{scratch}/{number}/{name}", f"{scratch}/all/part-{number:05}-{name.split('-', 2)[2]}")
    got = {r.doc_id: r.start for r in read_token_files(spark, f"{scratch}/all").collect()}
    assert got == {0: 0, 1: 2, 2: 4}


def test_files_hold_every_document_in_order(spark, scratch):
    library = Tokenizer.from_file(PATH)
    rows = [(3 * k, t) for k, t in enumerate(TEXTS)] + [(7, None), (7, "again"), (7, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in reversed(rows)], "doc_id long, text string, ids string, start int")
    write_token_files(docs, f"{scratch}/out", PATH)
    got = sorted(read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: (i is not None, i or 0))
    at = 0
    for r in got:
        assert r.start == at and r.ids[-1] == 0
        at += len(r.ids)
    assert sorted(map(str, [(r.doc_id, r.ids) for r in got])) == sorted(
        str((i, [*library.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in rows
    )
    digests = read_token_files(spark, f"{scratch}/out").select("ids", ids_crc32("ids").alias("crc")).collect()
    assert all(r.crc == zlib.crc32(np.array(r.ids, np.uint32).tobytes()) for r in digests)


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", PATH)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
