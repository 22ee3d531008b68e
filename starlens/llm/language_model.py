"""Scores documents with a three-word language model as large as its corpus.

A word's probability after a context starts from the one after the context
without its first word:

    p(w | u v) = (c(u v w) + PRIOR * p(w | v)) / (c(u v) + PRIOR),

and likewise p(w | v) from p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1)).  Each sums
to one over the V known words and one unknown word.

The model is a trie spread over shards.  It keeps c(u v w) / (c(u v) + PRIOR),
what a context adds to the probability, as a 16-bit code.  Blocks of documents
ask for words first, then for pairs, then for triples.  They needn't ask for a
group of words that stands in no other block: if one of its two shorter parts is
in this block alone, so is the group.  The successors of a context are spread
over as many shards as its count calls for.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.blocks import in_blocks, pack, shard_cuts, unpack
from starlens.llm.common import held_out, placed, stored, table, texts
from starlens.llm.elias_fano import SuccessorTrie
from starlens.llm.words import in_parts, mix, word_hashes

ORDER = 3
#: Weight of the shorter context, in words seen: for pairs, and for triples.
PRIORS = {2: 20.0, 3: 2.0}
BLOCK_BYTES = 8_000_000
START, END = mix(np.array([11, 12], np.uint64))
#: Codes are steps of a share's logarithm, so fine that counts up to 1,000 can be told from their shares.
STEP = 2000.0
LAST = np.uint64(0xFFFFFFFF)


def to_codes(shares: np.ndarray) -> np.ndarray:
    """16-bit codes of shares from 0 to 1; 0 stands for none."""
    steps = np.rint(np.log(np.maximum(shares, 1e-300)) * STEP)
    return np.where(shares > 0, np.maximum(65535 + steps, 1), 0).astype(np.uint16)


def from_codes(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp((codes.astype(float) - 65535) / STEP), 0.0)


class Groups(NamedTuple):
    """Distinct groups of as many words in a block: their parts without the last and without the first word, and counts."""

    #: Which group ends at each token, or -1.
    at: np.ndarray
    hashes: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    word: np.ndarray
    #: Occurrences in the block's documents that are learned from.
    counts: np.ndarray


def groups(docs: pa.Table, order: int) -> list[Groups]:
    """Groups of one word, two words, and so on up to ``order``; each document stands between a start and an end."""
    column = texts(docs["text"].combine_chunks())
    runs, sizes = [], []
    for part in in_parts(column):
        hashes, ends = word_hashes(column[part])
        marks = np.tile([START, END], len(ends) - 1)
        runs.append(np.insert(hashes, np.column_stack([ends[:-1], ends[1:]]).ravel(), marks))
        sizes.append(np.diff(ends) + 2)
    token = np.concatenate(runs)
    learned = np.repeat(~np.array(docs["held_out"].to_pylist(), bool), np.concatenate(sizes))
    words, word = np.unique(token, return_inverse=True)
    none = np.zeros(0, np.int64)
    found = [Groups(word, words, none, none, none, np.bincount(word[learned], minlength=len(words)))]
    inside = token[1:] != START
    while len(found) < order:
        shorter = found[-1]
        here = np.flatnonzero(inside & (shorter.at[:-1] >= 0)) + 1
        keys, ids = np.unique(shorter.at[here - 1].astype(np.uint64) << np.uint64(32) | word[here].astype(np.uint64), return_inverse=True)
        context, last = (keys >> np.uint64(32)).astype(np.int64), (keys & LAST).astype(np.int64)
        at, suffix = np.full(len(token), -1), np.empty(len(keys), np.int64)
        at[here], suffix[ids] = ids, shorter.at[here]
        counts = np.bincount(ids[learned[here]], minlength=len(keys))
        found.append(Groups(at, mix(shorter.hashes[context] * np.uint64(31) + words[last]), context, suffix, last, counts))
    return found


def short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """32 bits of each context's hash, from after those that name its shard: a shard holds few enough contexts for them."""
    return (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


class Known(NamedTuple):
    """Counts over all blocks for a block's groups, whether other blocks hold them too, and what each adds to its last word's probability."""

    totals: np.ndarray
    shared: np.ndarray
    shares: np.ndarray


def to_ask(of: list[Groups], order: int, shorter: Known, bits: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Which groups of ``order`` words may stand in other blocks too, sorted by shard and context, and those shards."""
    g = of[order - 1]
    # Where a part was never learned, the whole wasn't either.
    open_ = shorter.shared & (shorter.totals > 0)
    asked = np.flatnonzero(open_[g.context] & open_[g.suffix])
    context = g.context[asked]
    shard = of[order - 2].hashes[context] >> np.uint64(64 - bits) if bits else np.zeros(len(asked), np.uint64)
    # A context that fills more than an average shard is spread over the next power of two.
    fills = shorter.totals[context] * (1 << bits) / max(total, 1)
    spread = np.minimum(np.ceil(np.log2(np.maximum(fills, 1))), bits).astype(np.uint64)
    shard = (shard ^ of[0].hashes[g.word[asked]] & (np.uint64(1) << spread) - np.uint64(1)).astype(np.int64)
    by_shard = np.argsort(shard << 32 | short(of[order - 2].hashes, bits)[context], kind="stable")
    return asked[by_shard], shard[by_shard]


def known(of: list[Groups], replies: pa.Table, bits: int, total: int) -> list[Known]:
    """What the replies so far say about a block's groups."""
    said = {}
    for row in sorted(replies.select(["order", "shard", "counts", "shared"]).to_pylist(), key=lambda r: (r["order"], r["shard"])):
        said.setdefault(row["order"], []).append((row["counts"], row["shared"]))
    flags = lambda order, size: np.concatenate([np.unpackbits(np.frombuffer(raw, np.uint8), count=len(counts) // size) for counts, raw in said[order]]).astype(bool)
    totals = np.concatenate([unpack(raw) for raw, _ in said[1]]).astype(np.int64)
    found = [Known(totals, flags(1, 8), totals / max(total, 1))]
    for order in range(2, len(of) + 1):
        g, shorter = of[order - 1], found[-1]
        asked, _ = to_ask(of, order, shorter, bits, total)
        weight = shorter.totals[g.context] + PRIORS[order]
        shares, totals, shared = g.counts / weight, g.counts.copy(), np.zeros(len(g.counts), bool)
        if len(asked):
            shares[asked] = from_codes(np.concatenate([unpack(raw, np.uint16) for raw, _ in said[order]]))
            totals[asked] = np.rint(shares[asked] * weight[asked])
            if order < ORDER:
                shared[asked] = flags(order, 2)
        found.append(Known(totals, shared, shares))
    return found


QUESTIONS = "block int, shard int, contexts binary, totals binary, sizes binary, successors binary, counts binary"
ANSWERS = "block int, shard int, counts binary, shared binary, total long, distinct long"


def _rows(rows: list[dict]) -> pa.Table:
    kinds = {"block": pa.int32(), "shard": pa.int32()}
    return pa.Table.from_pylist(rows, pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.binary())) for c in QUESTIONS.split(", ")]))


def ask_words(bits: int) -> Callable[[pa.Table], pa.Table]:
    """One row for each shard with the block's distinct words there and their counts."""

    def run(docs: pa.Table) -> pa.Table:
        (words,), block = groups(docs, 1), docs["block"][0].as_py()
        cuts = shard_cuts(words.hashes, bits)
        parts = [(int(s), slice(cuts[s], cuts[s + 1])) for s in np.flatnonzero(np.diff(cuts))]
        return _rows([{"block": block, "shard": s, "successors": pack(words.hashes[p]), "counts": pack(words.counts[p].astype(np.uint32))} for s, p in parts])

    return run


def ask_groups(order: int, bits: int, total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One row for each shard with groups of ``order`` words: contexts with their counts, and the words after each."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        of, block = groups(docs, order), docs["block"][0].as_py()
        g, shorter = of[order - 1], known(of[:-1], replies, bits, total)[-1]
        asked, shard = to_ask(of, order, shorter, bits, total)
        cuts = np.searchsorted(shard, np.arange((1 << bits) + 1))
        rows = []
        for s in np.flatnonzero(np.diff(cuts)):
            here = asked[cuts[s] : cuts[s + 1]]
            first = np.flatnonzero(np.diff(g.context[here], prepend=-1))
            contexts = g.context[here[first]]
            rows.append(
                {
                    "block": block, "shard": int(s), "contexts": pack(np.diff(short(of[order - 2].hashes[contexts], bits), prepend=np.uint32(0))), "totals": pack(shorter.totals[contexts]),
                    "sizes": pack(np.diff(np.append(first, len(here))).astype(np.uint32)),
                    "successors": pack((of[0].hashes[g.word[here]] & LAST).astype(np.uint32)), "counts": pack(g.counts[here].astype(np.uint32)),
                }
            )
        return _rows(rows)

    return run


def _answers(rows: pa.Table, counts: list[np.ndarray], shared: list[np.ndarray], total: int = 0, distinct: int = 0) -> pa.Table:
    rest = [0] * (len(counts) - 1)
    said = {"counts": pa.array(map(pack, counts), pa.binary()), "shared": pa.array([np.packbits(v).tobytes() for v in shared], pa.binary())}
    return pa.table({"block": rows["block"], "shard": rows["shard"], **said, "total": pa.array([total, *rest], pa.int64()), "distinct": pa.array([distinct, *rest], pa.int64())})


def answer_words(rows: pa.Table) -> pa.Table:
    """A shard's word counts over all blocks, for each block in the order that it asked in."""
    asked = [(unpack(r["successors"]), unpack(r["counts"], np.uint32)) for r in rows.select(["successors", "counts"]).to_pylist()]
    words, at, blocks = np.unique(np.concatenate([w for w, _ in asked]), return_inverse=True, return_counts=True)
    sums = np.bincount(at, np.concatenate([c for _, c in asked])).astype(np.uint64)
    # The start is a context but no word.
    counted = sums[words != START]
    parts = np.split(at, np.cumsum([len(w) for w, _ in asked])[:-1])
    return _answers(rows, [sums[p] for p in parts], [blocks[p] > 1 for p in parts], int(counted.sum()), int((counted > 0).sum()))


def answer_groups(order: int) -> Callable[[pa.Table], pa.Table]:
    """A shard's part of the trie, looked up for each block in the order that it asked in."""

    def run(rows: pa.Table) -> pa.Table:
        asked = rows.to_pylist()
        sizes = [unpack(r["sizes"], np.uint32) for r in asked]
        # Contexts ascend and are sent as the steps between them.
        contexts = [np.repeat(np.cumsum(unpack(r["contexts"], np.uint32), dtype=np.uint64), n) for r, n in zip(asked, sizes, strict=True)]
        successors = [unpack(r["successors"], np.uint32) for r in asked]
        context, successor = np.concatenate(contexts), np.concatenate(successors)
        by_group = np.lexsort((successor, context))
        context, successor = context[by_group], successor[by_group]
        new = np.append(True, (context[1:] != context[:-1]) | (successor[1:] != successor[:-1]))
        first = np.flatnonzero(new)
        sums = np.add.reduceat(np.concatenate([unpack(r["counts"], np.uint32) for r in asked])[by_group].astype(np.int64), first)
        total = np.concatenate([np.repeat(unpack(r["totals"], np.int64), n) for r, n in zip(asked, sizes, strict=True)])[by_group[first]]
        learned = first[sums > 0]
        codes = to_codes((np.minimum(sums, total) / (total + PRIORS[order]))[sums > 0])
        trie = SuccessorTrie(context[learned], successor[learned], codes)
        found = [trie.find(c, s) for c, s in zip(contexts, successors, strict=True)]
        # Only longer groups ask whether a group is shared.
        if order == ORDER:
            return _answers(rows, found, [new[:0]] * len(asked))
        shared = np.empty(len(new), bool)
        shared[by_group] = (np.diff(np.append(first, len(new))) > 1)[np.cumsum(new) - 1]
        return _answers(rows, found, np.split(shared, np.cumsum([len(s) for s in successors])[:-1]))

    return run


def score(bits: int, total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum up each document's tokens from the shards' answers."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        of = groups(docs, ORDER)
        facts = known(of, replies, bits, total)
        word, start = of[0].at, np.searchsorted(of[0].hashes, START)
        own = (facts[0].totals + 0.5) / (total + 0.5 * (distinct + 1))
        p = own[word]
        for order in range(2, ORDER + 1):
            g, fact = of[order - 1], facts[order - 1]
            here = np.flatnonzero(g.at >= 0)
            group = g.at[here]
            context = facts[order - 2].totals[g.context]
            p[here] = fact.shares[group] + (PRIORS[order] / (context + PRIORS[order]))[group] * p[here]
        first = np.flatnonzero(word == start)
        real = word != start
        add = lambda x: pa.array(np.add.reduceat(np.where(real, x, 0), first))
        sizes = np.diff(np.append(first, len(word))) - 1
        return pa.table(
            {
                "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": pa.array(sizes), "n_known": add((facts[0].totals > 0).astype(np.int64)[word]),
                "train_tokens": pa.array(np.full(len(sizes), total)), "base_score": add(np.log10(own)[word]), "score": add(np.log10(p)),
            }
        )

    return run


def score_documents(docs: DataFrame, test: Column) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``test`` is false, and score all rows.

    A text's tokens are its words, A-Z in lower case, and one end; a null text is
    just the end.  ``base_score`` and ``score`` are log10 probabilities of the
    text by word frequency and by the whole model.  Repeated rows each count.
    """
    dealt, bits = in_blocks(docs.select("doc_id", "text", test.alias("held_out")), block_bytes=BLOCK_BYTES)
    by_block = placed(dealt, "block").groupBy("block")
    words = stored(by_block.applyInArrow(ask_words(bits), QUESTIONS).groupBy("shard").applyInArrow(answer_words, ANSWERS), "word-counts")
    total, distinct = (n or 0 for n in words.agg(F.sum("total"), F.sum("distinct")).first())
    replies = [words]

    def with_replies() -> object:
        said = [r.select("block", "shard", "counts", "shared", F.lit(k).alias("order")) for k, r in enumerate(replies, 1)]
        return by_block.cogroup(reduce(DataFrame.union, said).groupBy("block"))

    for order in range(2, ORDER + 1):
        asked = with_replies().applyInArrow(ask_groups(order, bits, total), QUESTIONS)
        replies.append(stored(asked.groupBy("shard").applyInArrow(answer_groups(order), ANSWERS), "word-groups"))
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_replies().applyInArrow(score(bits, total, distinct), result)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, from a model that never saw a fifth of them; ``held_out`` marks that fifth."""
    return score_documents(table(spark, root, "documents"), held_out(F.col("doc_id"), 5, 1))
