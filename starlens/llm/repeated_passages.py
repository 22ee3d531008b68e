"""Finds and cuts passages that occur more than once in a corpus, byte by byte.

A byte goes if any string of ``LENGTH`` bytes over it also starts elsewhere.
Suffixes are looked up in an index family that grows by batches: a batch's
suffixes are put in order, scanned against the levels so far for long matches,
and become a level; levels of like size are merged, so there are only about
log(batches) of them.  As only matches of at least ``LENGTH`` bytes count,
suffixes are ordered by a 64-bit fingerprint of their first ``LENGTH`` bytes.

Most suffixes match nothing.  To skip them, a first round looks up anchors
only: of the short strings within any ``LENGTH`` bytes the one with the least
hash.  Equal strings have equal anchors, so a suffix whose anchors are all
unique is unique too.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.llm.blocks import Blocks, in_blocks, pack, shard_cuts, unpack
from starlens.llm.common import table, texts
from starlens.llm.words import in_parts, mix

LENGTH, ANCHOR = 200, 100
#: Bytes of text that a task handles at once; its fingerprints take some ten times as much memory.
BLOCK_BYTES = 8_000_000
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class IndexFamily:
    """Sorted fingerprints in levels of falling size, each fingerprint with whether it occurs more than once."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, twice: np.ndarray) -> None:
        """Add a batch of ascending distinct fingerprints; ``twice`` marks those that the batch itself repeats."""
        twice = twice.copy()
        for known, repeated in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            twice |= hit
            repeated[at[hit]] = True
        if len(keys):
            self.levels.append((keys, twice))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([a, b])
            order = np.argsort(both, kind="stable")
            keys, twice = both[order], np.concatenate([x, y])[order]
            first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
            self.levels.append((keys[first], np.logical_or.reduceat(twice, first)))

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Which of some ascending fingerprints occur more than once in all batches."""
        found = np.zeros(len(keys), bool)
        for known, repeated in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found |= (known[at] == keys) & repeated[at]
        return found


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    run = lambda base: np.multiply.accumulate(np.array([1] + [base] * size, np.uint64))
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


class Part:
    """Some documents end to end, with the fingerprints of their strings."""

    def __init__(self, documents: list[bytes]):
        self.documents = documents
        raw = np.frombuffer(b"".join(documents), np.uint8)
        self.ends = np.cumsum([0, *map(len, documents)])
        self.size = len(raw)
        power, self.inverse = _powers(1 << max(20, self.size.bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * power[: self.size], dtype=np.uint64)])
        self.anchors = np.zeros(0, np.int64)
        if self.size >= LENGTH:
            heads = (self.strings(ANCHOR, slice(0, self.size - ANCHOR + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            width = LENGTH - ANCHOR + 1
            least = _extreme(heads, width, np.minimum)
            # Anchors come from strings within one document only, so they don't depend on its neighbours.
            for end in self.ends[1:]:
                least[max(0, end - LENGTH + 1) : end] = 0
            edge = np.zeros(width - 1, np.uint32)
            self.anchors = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == heads)

    def strings(self, length: int, at: slice | np.ndarray) -> np.ndarray:
        """Fingerprints of the strings of some length that start at the given places."""
        after = slice(at.start + length, at.stop + length) if isinstance(at, slice) else at + length
        return (self.sums[after] - self.sums[at]) * self.inverse[at]

    def anchor_keys(self) -> np.ndarray:
        return mix(self.strings(ANCHOR, self.anchors))

    def suffixes(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the strings of ``LENGTH`` bytes within one document that hold a repeated anchor."""
        seen = np.zeros(self.size + 1, np.int32)
        seen[self.anchors[repeated] + 1] = 1
        seen = np.cumsum(seen, dtype=np.int32)
        starts = np.flatnonzero(seen[LENGTH - ANCHOR + 1 : self.size - ANCHOR + 2] > seen[: self.size - LENGTH + 1]) if self.size >= LENGTH else np.zeros(0, np.int64)
        return starts[starts + LENGTH <= self.ends[np.searchsorted(self.ends, starts, "right")]]

    def suffix_keys(self, starts: np.ndarray) -> np.ndarray:
        return mix(self.strings(LENGTH, starts))

    def forget(self) -> None:
        """Free the fingerprints, which take eight times as much memory as the text; only ``cut`` works afterwards."""
        self.sums = self.anchors = np.zeros(0, np.uint64)

    def cut(self, starts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Per document: bytes and runs removed, and what is left."""
        change = np.bincount(starts, minlength=self.size + 1) - np.bincount(starts + LENGTH, minlength=self.size + 1)
        gone = np.cumsum(change[: self.size]) > 0
        for document, a, b in zip(self.documents, self.ends[:-1], self.ends[1:], strict=True):
            here = gone[a:b]
            if not here.any():
                yield 0, 0, document
                continue
            runs = int(here[0]) + int((here[1:] > here[:-1]).sum())
            yield int(here.sum()), runs, np.frombuffer(document, np.uint8)[~here].tobytes()


def _parts(rows: pa.Table) -> Iterator[Part]:
    documents = texts(rows["text"].combine_chunks())
    return (Part(documents[part]) for part in in_parts(documents, 300_000))


def _questions(block: int, keys: list[np.ndarray], bits: int) -> pa.Table:
    """One row for each shard that some keys fall into: the distinct keys in order, and which of them repeat."""
    known, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
    cuts = shard_cuts(known, bits)
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "block": pa.array([block] * len(full), pa.int32()),
            "shard": pa.array(full.astype(np.int32)),
            "keys": pa.array([pack(known[cuts[s] : cuts[s + 1]]) for s in full], pa.binary()),
            "twice": pa.array([np.packbits(counts[cuts[s] : cuts[s + 1]] > 1).tobytes() for s in full], pa.binary()),
        }
    )


def _answer(rows: pa.Table) -> pa.Table:
    """A shard's reply to each block: which of its keys occur more than once in all blocks."""
    family = IndexFamily()
    asked = [unpack(k) for k in rows["keys"].to_pylist()]
    for keys, twice in zip(asked, rows["twice"].to_pylist(), strict=True):
        family.add(keys, np.unpackbits(np.frombuffer(twice, np.uint8), count=len(keys)).astype(bool))
    said = [np.packbits(family.repeated(keys)).tobytes() for keys in asked]
    sizes = pa.array([len(k) for k in asked], pa.int64())
    return pa.table({"block": rows["block"], "shard": rows["shard"], "size": sizes, "repeated": pa.array(said, pa.binary())})


def _split(replies: pa.Table, step: int, keys: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of keys, which of them the shards call repeated."""
    rows = sorted((r for r in replies.to_pylist() if r["step"] == step), key=lambda r: r["shard"])
    place = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)[1]
    said = np.concatenate([np.zeros(0, np.uint8), *(np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["size"]) for r in rows)]).astype(bool)
    return np.split(said[place], np.cumsum([len(k) for k in keys])[:-1])


def _suffixes(docs: pa.Table, replies: pa.Table) -> Iterator[tuple[Part, np.ndarray]]:
    """Each part with the suffixes to look up.  Parts are made twice, as holding all their fingerprints takes much memory."""
    repeated = _split(replies, 0, [p.anchor_keys() for p in _parts(docs)])
    return ((p, p.suffixes(r)) for p, r in zip(_parts(docs), repeated, strict=True))


def ask_anchors(bits: int) -> Callable[[pa.Table], pa.Table]:
    return lambda docs: _questions(docs["block"][0].as_py(), [p.anchor_keys() for p in _parts(docs)], bits)


def ask_suffixes(bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        return _questions(docs["block"][0].as_py(), [p.suffix_keys(s) for p, s in _suffixes(docs, replies)], bits)

    return run


def cut_documents(docs: pa.Table, replies: pa.Table) -> pa.Table:
    parts, starts, keys = [], [], []
    for part, suffixes in _suffixes(docs, replies):
        keys.append(part.suffix_keys(suffixes))
        part.forget()
        parts.append(part)
        starts.append(suffixes)
    repeated = _split(replies, 1, keys)
    rows = [row for p, s, r in zip(parts, starts, repeated, strict=True) for row in p.cut(s[r])]
    removed, runs, kept = zip(*rows, strict=True)
    others = docs.drop_columns(["text", "block"])
    found = [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
    return pa.table([*others.columns, *found], [*others.column_names, "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of ``LENGTH`` bytes or more that occur anywhere else, the same document included.

    In place of ``text`` each row gets ``kept``, the remaining bytes of its UTF-8
    text (a cut can fall inside a character), with ``n_removed`` bytes in
    ``n_spans`` runs gone.  All places of a repeated passage go.  A null text is
    empty.  Input columns with these names, or named ``block``, are left out.
    """
    others = [c for c in docs.columns if c not in ("text", "block", "n_removed", "n_spans", "kept")]
    blocks: Blocks = in_blocks(docs.select(*others, "text"), block_bytes=BLOCK_BYTES)
    groups = lambda: blocks.docs.groupBy("block")
    questions = "block int, shard int, keys binary, twice binary"
    answers = "block int, shard int, size long, repeated binary"
    reply = lambda asked, step: asked.groupBy("shard").applyInArrow(_answer, answers).withColumn("step", F.lit(step))
    anchors = reply(groups().applyInArrow(ask_anchors(blocks.bits), questions), 0)
    suffixes = reply(groups().cogroup(anchors.groupBy("block")).applyInArrow(ask_suffixes(blocks.bits), questions), 1)
    schema = StructType([docs.schema[c] for c in others]).add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return groups().cogroup(anchors.union(suffixes).groupBy("block")).applyInArrow(cut_documents, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size in bytes, how much of it occurs elsewhere, in how many runs, and the SHA-256 of the rest."""
    found = cut_repeats(table(spark, root, "documents").select("doc_id", "text"))
    size = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return found.select("doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
