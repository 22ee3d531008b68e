"""Packs documents into as few training sequences of a fixed number of tokens as it can.

Documents become pieces of at most one sequence each.  Pieces are dealt out to
blocks, and each block is packed by a grouping genetic algorithm whose genes are
whole sequences: a child takes well-filled sequences from one parent, loses those
of the other parent that share a piece with them, and the pieces that this
displaces go where they fit best.  Each block evolves on several islands, whose
best packings migrate to the next island.  Sequences that stay badly filled are
dissolved, and their pieces are packed again with those of other blocks.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from starlens.llm.bytes_as_letters import AFTER_LATIN, byte_letters
from starlens.llm.common import Remembered, lists_of, stored, table, texts

#: How the tokenizer cuts text into the parts that it encodes one by one.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Bytes of encoded words that a worker remembers.
ROOM = 250_000_000

#: Pieces in a block, islands for each block, migrations between them, children of each island between migrations.
BLOCK, ISLANDS, MIGRATIONS, CHILDREN, POPULATION = 4000, 3, 2, 6, 3
#: A sequence with more than this share of its tokens free is dissolved and packed again with others.
LOOSE = 1 / 64


class WordEncoder:
    """Encodes texts with a BPE tokenizer that ignores case and white space, each distinct word once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.tokenize = byte_letters(), self.tokenizer.model.tokenize
        self.words = Remembered(self._encode_word, ROOM)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            parts = [text]
        elif max(text := text if word.isascii() else self.tokenizer.normalizer.normalize_str(text), default="") < AFTER_LATIN:
            parts = [p.encode().decode("latin-1").translate(self.letters) for p in PARTS.findall(text)]
        else:
            parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return array("i", [token.id for p in parts for token in self.tokenize(p)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """A text's ids as little-endian 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32).tobytes()
        return b"".join(map(self.words.__getitem__, text.lower().split()))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Token ids of documents (doc_id, text) with an end id, in pieces of ``size``; only a document's last may be shorter.

    Returns doc_id, piece (from 0), start (its document's ids before it), length,
    ids_crc32 and, unless left out, ids.  A null text has the end id alone.
    Rows that repeat a ``doc_id``, or have none, stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.int32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc, text in enumerate(texts(batch.column("text"))):
                raw = encode(text) + end
                rows += [(doc, k, raw[at : at + 4 * size]) for k, at in enumerate(range(0, len(raw), 4 * size))]
            doc, piece, ids = zip(*rows, strict=True) if rows else ((), (), ())
            lengths = np.array([len(r) // 4 for r in ids], np.int64)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(size * np.array(piece, np.int64)),
                "length": pa.array(lengths),
                "ids_crc32": pa.array([zlib.crc32(r) for r in ids], pa.int64()),
            }
            if with_ids:
                columns["ids"] = lists_of(np.frombuffer(b"".join(ids), np.int32), lengths)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: list[int], order: list[int], where: np.ndarray, room: list[int], capacity: int) -> None:
    """Put pieces, in the given order, where they leave the least room; ``where`` and ``room`` are brought up to date."""
    # Sequences by the room that they have, and a number whose bits tell which rooms there are.
    piles: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for sequence, left in enumerate(room):
        if left:
            piles[left].append(sequence)
            rooms |= 1 << left
    for i in order:
        need = lengths[i]
        if fits := rooms >> need:
            left = need + (fits & -fits).bit_length() - 1
            sequence = piles[left].pop()
            if not piles[left]:
                rooms ^= 1 << left
        else:
            sequence, left = len(room), capacity
            room.append(capacity)
        where[i] = sequence
        left -= need
        room[sequence] = left
        if left:
            piles[left].append(sequence)
            rooms |= 1 << left


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For any ``t``, pieces above half a sequence need one each, and pieces from
    ``t`` to half only fit beside those that leave at least ``t``.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(count * np.arange(capacity + 1))
    count = np.cumsum(count)
    half = capacity // 2
    t = np.arange(1, half + 1)
    large = count[capacity] - count[half]
    beside = (count[capacity - t] - count[half]) * capacity - (total[capacity - t] - total[half])
    medium = total[half] - total[t - 1]
    return int(large + max(0, -(-(medium - beside).max() // capacity)))


def score(lengths: np.ndarray, where: np.ndarray, capacity: int) -> float:
    """More for fewer sequences, then for unevenly filled ones, as these are easier to improve."""
    fill = np.bincount(where, lengths) / capacity
    return float(np.mean(fill**2) - len(fill))


def cross(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: well-filled sequences of ``other``, those of ``one`` that share no piece with them, the rest best-fit."""
    fill = np.bincount(other, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < rng.uniform(0.1, 0.6))
    injected = chosen[other]
    # The emptiest sequences go as well, so that their pieces get another chance.
    left = capacity - np.bincount(one, lengths)
    broken = left * rng.random(len(left)) > 0.5 * left.max(initial=0)
    broken[one[injected]] = True
    displaced = broken[one] & ~injected
    where = np.where(injected, other + len(left), one)
    settled = ~displaced
    kinds, where[settled] = np.unique(where[settled], return_inverse=True)
    room = (capacity - np.bincount(where[settled], lengths[settled], minlength=len(kinds))).astype(int).tolist()
    loose = np.flatnonzero(displaced)
    order = loose[np.argsort(-lengths[loose] * rng.uniform(0.9, 1, len(loose)), kind="stable")]
    best_fit(lengths.tolist(), order.tolist(), where, room, capacity)
    return where


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing that an island finds from the given ones, as the sequence of each piece; at once if it can't be improved."""
    rng, least = np.random.default_rng(seed), least_sequences(lengths, capacity)
    people = list(elites)
    while len(people) < POPULATION:
        where = np.zeros(len(lengths), np.int64)
        # Longest first; all but the first packing shuffle pieces of similar length.
        order = np.argsort(-lengths * (rng.uniform(0.8, 1, len(lengths)) if people else 1), kind="stable")
        best_fit(lengths.tolist(), order.tolist(), where, [], capacity)
        people.append(where)
        if where.max(initial=-1) + 1 == least:
            return where
    people.sort(key=lambda w: -score(lengths, w, capacity))
    for _ in range(CHILDREN):
        if people[0].max(initial=-1) + 1 == least:
            break
        one, other = rng.choice(len(people), 2, replace=False)
        people = sorted([*people, cross(lengths, people[one], people[other], capacity, rng)], key=lambda w: -score(lengths, w, capacity))[:POPULATION]
    return people[0]


def _packing(lengths: Column, own: Column, guest: Column, seed: Column, capacity: int) -> Column:
    """``where`` (the sequence of each piece) and ``score`` of an island's best packing."""

    def run(lengths: pa.Array, own: pa.Array, guest: pa.Array, seed: pa.Array) -> pa.Array:
        found, scores = [], []
        for k in range(len(lengths)):
            sizes = lengths[k].values.to_numpy().astype(np.int64)
            elites = [e[k].values.to_numpy().astype(np.int64) for e in (own, guest) if e[k].is_valid]
            where = evolve(sizes, elites, capacity, seed[k].as_py() & (2**63 - 1))
            found.append(where.astype(np.int32))
            scores.append(score(sizes, where, capacity))
        return pa.StructArray.from_arrays([lists_of(np.concatenate([*found, np.zeros(0, np.int32)]), [len(w) for w in found]), pa.array(scores, pa.float64())], ["where", "score"])

    return arrow_udf(run, "struct<where: array<int>, score: double>").asNondeterministic()(lengths, own, guest, seed)


def _pack_blocks(items: DataFrame, blocks: int, capacity: int, level: int) -> DataFrame:
    """(item, length, sequence_id) of pieces packed within blocks that a hash deals out."""
    block = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(blocks)).alias("block")
    state = items.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("item", "length"))).alias("items"))
    state = state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    none = F.lit(None).cast("array<int>")
    ring = W.partitionBy("block").orderBy("island")
    for step in range(MIGRATIONS + 1):
        own = F.col("best.where") if step else none
        before = F.lag("best.where").over(ring)
        guest = F.coalesce(before, F.last("best.where").over(ring.rowsBetween(W.currentRow, W.unboundedFollowing))) if step else none
        state = state.select("block", "items", "island", own.alias("own"), guest.alias("guest"))
        seed = F.xxhash64("block", "island", F.lit(level), F.lit(step))
        state = state.select("block", "items", "island", _packing(F.col("items.length").cast("array<int>"), F.col("own"), F.col("guest"), seed, capacity).alias("best"))
    best = state.groupBy("block").agg(F.max_by(F.struct("items", "best.where"), "best.score").alias("best"))
    placed = best.select("block", F.explode(F.arrays_zip("best.items", "best.where")).alias("p"))
    number = F.lit(level << 56) + F.col("block") * F.lit(1 << 16) + F.col("p.where")
    return placed.select("p.items.item", "p.items.length", number.alias("sequence_id"))


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """(item, sequence_id, offset) for items (item, length) of at most ``capacity`` tokens, in as few sequences as it finds.

    ``item`` is a distinct long.  Offsets in a sequence have no gaps.
    """
    full = items.filter(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, level = [full], items.filter(F.col("length") < capacity).select("item", "length"), 0
    left = rest.count()
    while left:
        blocks = -(-left // BLOCK)
        alike = W.partitionBy("sequence_id")
        offset = F.sum("length").over(alike.orderBy("item").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("length")
        placed = _pack_blocks(rest, blocks, capacity, level).select("*", offset.alias("offset"), F.sum("length").over(alike).alias("fill"))
        placed = stored(placed, "packing")
        loose = placed.filter(F.col("fill") < capacity * (1 - LOOSE)).select("item", "length")
        before, left, level = left, loose.count(), level + 1
        # The last block is done, and so are sequences of which few became full when packed with others.
        if blocks == 1 or 2 * left > before and level > 2:
            left = 0
        closed = placed if not left else placed.filter(F.col("fill") >= capacity * (1 - LOOSE))
        done.append(closed.select("item", "sequence_id", "offset"))
        rest = loose
    return reduce(DataFrame.union, done)


def packed_documents(spark: SparkSession, root: str, size: int = 2048) -> DataFrame:
    """Every document's pieces with their places in sequences of ``size`` tokens.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    docs = table(spark, root, "documents")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size, with_ids=False)
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), size), "item").drop("item")
