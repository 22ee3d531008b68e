import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlens.llm import sequence_packing
from starlens.llm.sequence_packing import WordEncoder, best_fit, cross, evolve, least_sequences, pack, packed_documents, token_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no word_bpe_49k.json")
TEXTS = [
    "", " \n", "The  QUICK brown\tfox's it's WE'LL 'd", "12 345 ½ ² ①x", "über NAÏVE ÉCOLE İstanbul ΟΔΟΣ Straße ẞ", "日本語 🙂🙂 á Å İ x ́y",
    "<|endoftext|> and <|startoftext|>", " nbsp em  line\u0085next", "!!!???...", "\x00\x1f ​ zero", "x" * 5000, "word " * 3000, "ﬁ Ǆ ŉ ʼn K Å",
]


@needs_vocabulary
def test_encoding_by_words_equals_the_library():
    library, ours = Tokenizer.from_file(PATH), WordEncoder(PATH)
    for text in TEXTS * 2:
        ids = np.frombuffer(ours.encode(text.encode()), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
@needs_vocabulary
def test_encoding_any_text_equals_the_library(text):
    ours = sequence_packing.encoder(PATH)
    assert np.frombuffer(ours.encode(text.encode()), np.int32).tolist() == ours.tokenizer.encode(text, add_special_tokens=False).ids


def fewest(lengths, capacity):
    """The least number of sequences, by trying all ways to add one piece after the other."""
    states = {()}
    for n in sorted(lengths, reverse=True):
        states = {
            tuple(sorted([*s[:k], s[k] + n, *s[k + 1 :]] if k < len(s) else [*s, n]))
            for s in states for k in range(len(s) + 1) if k == len(s) or s[k] + n <= capacity
        }
    return min(map(len, states))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(0, 99))
def test_packings_of_few_pieces_are_the_best(lengths, seed):
    sizes = np.array(lengths)
    where = evolve(sizes, [], 20, seed)
    assert np.bincount(where, sizes).max() <= 20
    assert least_sequences(sizes, 20) <= fewest(lengths, 20) <= where.max() + 1 <= fewest(lengths, 20) + 1


def test_children_are_whole_packings():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 500)
    people = [evolve(lengths, [], 100, seed) for seed in range(2)]
    for _ in range(20):
        child = cross(lengths, *people, 100, rng)
        fill = np.bincount(child, lengths)
        assert fill.max() <= 100 and fill.min() > 0 and fill.sum() == lengths.sum()
        people = [people[1], child]


def test_packing_in_blocks_uses_few_sequences_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "BLOCK", 300)
    rng = np.random.default_rng(2)
    lengths = [*rng.integers(1, 129, 2000).tolist(), *[128] * 50, *[40] * 1000]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    got = pack(items, 128).collect()
    assert sorted(r.item for r in got) == list(range(len(lengths)))
    sequences = {k: sorted(((r.offset, lengths[r.item]) for r in rows)) for k, rows in itertools.groupby(sorted(got, key=lambda r: r.sequence_id), lambda r: r.sequence_id)}
    for rows in sequences.values():
        assert [offset for offset, _ in rows] == np.cumsum([0, *(n for _, n in rows)])[:-1].tolist()
        assert sum(n for _, n in rows) <= 128
    # As good as packing all pieces at once, longest first.
    together: list[int] = []
    best_fit(lengths, np.argsort(lengths)[::-1].tolist(), np.zeros(len(lengths), int), together, 128)
    assert least_sequences(np.array(lengths), 128) <= len(sequences) <= 1.01 * len(together)
    assert pack(items.limit(0), 128).collect() == []


@needs_vocabulary
def test_pieces_of_odd_documents(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(1, "so " * 4096), (1, "so " * 4095), (None, None), (2, ""), (3, "One two"), (3, "One two")]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, length int, ids string")
    got = token_pieces(docs, PATH, 2048).collect()
    wanted = []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        wanted += [(doc_id, k // 2048, k, len(p := ids[k : k + 2048]), zlib.crc32(np.array(p, np.uint32).tobytes()), p) for k in range(0, len(ids), 2048)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))
    assert token_pieces(docs.limit(0), PATH, 2048).collect() == []


@needs_vocabulary
def test_whole_table_is_packed(spark, sf0001):
    got = packed_documents(spark, sf0001).collect()
    fill = {}
    for r in got:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 2048 and len({r.doc_id for r in got}) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert len(fill) <= 1 + 1.01 * least_sequences(np.array([r.length for r in got]), 2048)
