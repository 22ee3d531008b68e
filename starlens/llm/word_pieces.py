"""SentencePiece encoding and decoding of whole documents, computed once per distinct word.

Words are marked with the space before them.  New ones are sorted, so that the
list reads as a depth-first walk of their trie, and the forward pass over a word
resumes where it leaves the word before.  The state of a prefix is the last
piece of its own encoding: for a BPE vocabulary, a sequence of pieces is what
merging yields exactly if each neighbouring pair is, so the best path extends
prefix by prefix as it does for a unigram model.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from sys import getsizeof, intern

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starlens.llm.common import Remembered, lists_of, short_batches, table

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Bytes of encoded words, and of neighbouring pieces, that a worker remembers before it starts afresh.
WORD_ROOM, PAIR_ROOM = 90_000_000, 60_000_000


class Neighbours(Remembered):
    """Whether merging leaves a pair of pieces side by side."""

    def __missing__(self, pair: tuple[str, str]) -> bool:
        # One text for each piece, however many pairs it is in.
        return super().__missing__((intern(pair[0]), intern(pair[1])))


class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size) if not special[i] and not model.is_byte(i)}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        text = {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = [text.get(i, b"") for i in range(size)]
        self.fits = Neighbours(lambda pair: self.merge("".join(pair)) == list(pair), PAIR_ROOM)
        self.whole = {p for p in self.ids if self.merge(p) == [p]}
        # Lengths of pieces by their last three characters, to try no more than can fit.
        self.lengths: dict[str, list[int]] = {}
        for size, end in sorted({(len(p), p[-3:]) for p in self.whole if len(p) > 2}, reverse=True):
            self.lengths.setdefault(end, []).append(size)
        self.raw = Remembered(self.ids_of, PAIR_ROOM)
        self.known: dict[str, bytes] = {}
        self.taken = 0

    def ids_of(self, piece: str) -> bytes:
        """The id of a piece, or those of the bytes of a character outside the vocabulary."""
        return array("i", [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]).tobytes()

    def merge(self, text: str) -> list[str]:
        """Plain BPE: merge the neighbours that make the best piece, the leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word's pieces; a character outside the vocabulary is a piece of its own."""
        before, last, whole, fits, lengths = "", [""], self.whole, self.fits, self.lengths
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in (*lengths.get(word[max(0, end - 3) : end], ()), 2, 1):
                    start = end - size
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in whole and (not start or fits[last[start], piece]):
                        break
                else:
                    piece = word[end - 1]
                last.append(piece)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        cut = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.taken > WORD_ROOM:
            self.known.clear()
            self.taken = 0
        for word, pieces in self.encode_words(list(set().union(*cut).difference(self.known))):
            self.known[word] = ids = b"".join(map(self.raw.__getitem__, pieces))
            self.taken += getsizeof(word) + len(ids) + 130
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that marks the first word."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")[1:]


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """This worker's vocabulary, kept between tasks."""
    return Vocabulary(path)


def ids_of_texts(column: pa.Array, model: str) -> pa.Array:
    texts = [t or "" for t in column.to_pylist()]
    raw = [r for at in range(0, len(texts), 1000) for r in vocabulary(model).encode(texts[at : at + 1000])]
    return lists_of(np.frombuffer(b"".join(raw), np.int32), [len(r) // 4 for r in raw])


def texts_of_ids(column: pa.Array, model: str) -> pa.Array:
    flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy(), dtype=int).tolist()
    return pa.array([vocabulary(model).decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends, strict=False)], pa.string())


def encode(text: Column, model: str) -> Column:
    """Piece ids of a text; null and empty texts have none."""

    @arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        return ids_of_texts(column, model)

    # Spark would otherwise encode the text again for each use of the ids.
    return ids.asNondeterministic()(text)


def decode(ids: Column, model: str) -> Column:
    """The text that piece ids stand for."""

    @arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return texts_of_ids(column, model)

    return text(ids)


def encode_and_decode(text: Column, model: str) -> Column:
    """Struct of a text's piece ids (``ids``) and the text that they stand for (``text``).

    Spark runs ``decode`` of an ``encode`` in two Python workers for each task,
    which both come to hold a vocabulary and encoded words; this takes one.
    """

    @arrow_udf("struct<ids:array<int>,text:string>")
    def both(column: pa.Array) -> pa.Array:
        ids = ids_of_texts(column, model)
        return pa.StructArray.from_arrays([ids, texts_of_ids(ids, model)], ["ids", "text"])

    return both.asNondeterministic()(text)


def model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back.

    It does unless a text holds the character that marks spaces; a null text counts as empty.
    """
    short_batches(spark)
    docs = table(spark, root, "documents").select("doc_id", "text", encode_and_decode(F.col("text"), model_path()).alias("coded"))
    same = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("coded.ids").cast("long").alias("n_pieces"), "coded.ids", same.alias("restored"))
