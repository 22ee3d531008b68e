"""Groups of documents whose sets of word groups overlap by a given share.

Every document gets a signature of min-hash symbols.  Two documents are
candidates if at most ``DISTANCE`` of their ``SYMBOLS`` symbols differ.  Cut into
chunks, such signatures agree in some chunk but for one symbol at most, so each
signature is filed once for every symbol under the rest of that symbol's chunk,
and no candidate is missed.  Within a pile of signatures a task compares
directly but returns only as many links as connect its candidates; piles never
become lists of pairs.  Candidates that hang together are then compared on
their full sets, again returning only links that connect.

Documents with equal sets are one node all along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import lists_of, stored, table, texts
from starlens.llm.components import components
from starlens.llm.words import groups_of, in_parts, mix, word_hashes

SYMBOLS, CHUNK = 32, 4
#: With one differing symbol allowed in each chunk, some chunk qualifies up to this many differing symbols.
DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
#: Word groups that one task compares at most, twice; larger sets of candidates are compared block by block.
BLOCK = 2_000_000
_SALTS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))


def sets_of(column: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct word groups in ascending order."""
    for part in in_parts(column):
        hashes, ends = word_hashes(column[part])
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(groups_of(hashes[a:b], words))


def node_of(groups: np.ndarray) -> int:
    """A 64-bit name for a set of word groups."""
    both = np.bitwise_xor.reduce(mix(groups ^ _SALTS[0]), keepdims=True) + groups.sum(keepdims=True)
    return int(mix(both + np.uint64(len(groups))).view(np.int64)[0])


def signature(groups: np.ndarray) -> np.ndarray:
    """Min-hash symbols of a set."""
    least = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(groups), 4096):
        part = groups[at : at + 4096, None] ^ _SALTS
        least = np.minimum(least, (part * (_SALTS | np.uint64(1))).min(0))
    return mix(least)


def places(symbols: np.ndarray) -> np.ndarray:
    """For each symbol, the hash of the others in its chunk and of its own place."""
    spread = mix(symbols + _SALTS).reshape(-1, CHUNK)
    return mix((spread.sum(1, keepdims=True) - spread).ravel() + _SALTS)


def sketch(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, marks, keys = [], [], [], [np.zeros(0, np.uint64)]
            for groups in sets_of(texts(batch.column("text")), words):
                sizes.append(len(groups))
                nodes.append(node_of(groups) if len(groups) else None)
                symbols = signature(groups)
                marks.append(symbols.astype(np.uint8).tobytes())
                keys.append(places(symbols))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                    pa.array(marks, pa.binary()), lists_of(np.concatenate(keys).view(np.int64), [SYMBOLS] * len(sizes)),
                ],
                ["doc_id", "text_key", "n_groups", "node", "marks", "keys"],
            )

    return run


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``n`` items that ``near`` connects; ``near(i, others)`` tells which others are near item i."""
    left = np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = near(i, left)
            found, left = left[hit].tolist(), left[~hit]
            queue += found
            yield from ((i, j) for j in found)


def link_piles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, node, marks) in order of key: links between near signatures that share a key."""

    def flush(nodes: np.ndarray, marks: np.ndarray) -> list[tuple[int, int]]:
        if len(nodes) == 2:
            return [(nodes[0], nodes[1])] if (marks[0] != marks[1]).sum() <= DISTANCE else []
        near = lambda i, others: (marks[others] != marks[i]).sum(1) <= DISTANCE
        return [(nodes[i], nodes[j]) for i, j in spanning_links(len(nodes), near)]

    held: list[tuple[np.ndarray, np.ndarray]] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key, node = (batch.column(c).to_numpy() for c in ("key", "node"))
        marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
        cuts = np.flatnonzero(np.diff(key)) + 1
        found: list[tuple[int, int]] = []
        if held and key[0] != last:
            found += flush(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        bounds = [0, *cuts.tolist(), len(key)]
        big = [k for k in range(len(bounds) - 2) if bounds[k + 1] - bounds[k] > 1 or (k == 0 and held)]
        for k in big:
            pile = node[bounds[k] : bounds[k + 1]], marks[bounds[k] : bounds[k + 1]]
            if k == 0 and held:
                pile = tuple(map(np.concatenate, zip(*held, pile, strict=True)))
                held = []
            found += flush(*pile)
        held.append((node[bounds[-2] :], marks[bounds[-2] :]))
        last = key[-1]
        yield _links(found)
    if held:
        yield _links(flush(*map(np.concatenate, zip(*held, strict=True))))


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [groups.tobytes() for groups in sets_of(texts(batch.column("text")), words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("cluster", "i", "j", "node")), pa.array(raw, pa.binary())], ["cluster", "i", "j", "node", "groups"]
            )

    return run


def link_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect those sets of a table whose intersection is at least ``percent`` of their union."""

    def run(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g, np.uint64) for g in rows["groups"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        # Number the groups from 0, so that a set can be marked in an array and others looked up in it.
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(ids.max() + 1, bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            hit = np.zeros(len(others), bool)
            fits = np.flatnonzero((100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])))
            marked[ids[ends[i] : ends[i + 1]]] = True
            for part in np.array_split(fits, len(fits) // 500 + 1):
                if len(part):
                    own = others[part]
                    at = np.repeat(ends[own] - np.concatenate([[0], np.cumsum(sizes[own])[:-1]]), sizes[own]) + np.arange(sizes[own].sum())
                    both = np.add.reduceat(marked[ids[at]], np.concatenate([[0], np.cumsum(sizes[own])[:-1]]), dtype=np.int64)
                    hit[part] = 100 * both >= percent * (sizes[own] + sizes[i] - both)
            marked[ids[ends[i] : ends[i + 1]]] = False
            return hit

        node = rows["node"].to_numpy()
        return pa.Table.from_batches([_links([(node[i], node[j]) for i, j in spanning_links(len(sets), near)])])

    return run


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_groups, component_id) of every row of ``docs`` (doc_id, text).

    Rows are linked if their sets of ``words`` consecutive words have an
    intersection of at least ``percent`` percent of their union, ``percent``
    being 80 or more; ``component_id`` is the smallest doc_id that links reach.
    A text with fewer words is one group; a null or blank one has none and is
    linked with nothing.  Rows that share a doc_id are separate documents, and
    rows without one take part but name no component.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(
        rows.mapInArrow(sketch(words), "doc_id long, text_key long, n_groups long, node long, marks binary, keys array<long>"), "sketches"
    )
    nodes = sketches.filter("n_groups > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "n_groups", "marks", "keys")).alias("one"))
    piles = nodes.select(F.explode("one.keys").alias("key"), "node", "one.marks").repartition("key").sortWithinPartitions("key")
    clusters = components(piles.mapInArrow(link_piles, "a long, b long"))
    clusters = clusters.union(clusters.select(F.col("label").alias("node"), "label").distinct())
    # Blocks of a cluster: all pairs of blocks are compared, and nearly every cluster is one block.
    members = clusters.join(nodes.select("node", "one.doc_id", "one.text_key", "one.n_groups"), "node")
    sizes = members.groupBy("label").agg(F.ceil(F.sum("n_groups") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.col("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    placed = members.join(sizes, "label").select(F.col("label").alias("cluster"), "node", "doc_id", "text_key", F.explode(pairs).alias("at"))
    found = rows.alias("r").join(placed.alias("p"), F.expr("r.text_key = p.text_key and r.doc_id <=> p.doc_id"))
    found = found.select("cluster", "at.i", "at.j", "node", "text").dropDuplicates(["cluster", "i", "j", "node"])
    sets = found.mapInArrow(full_sets(words), "cluster long, i int, j int, node long, groups binary")
    labels = components(sets.groupBy("cluster", "i", "j").applyInArrow(link_sets(percent), "a long, b long"))
    placed = sketches.select("doc_id", "n_groups", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    placed = placed.select("doc_id", "n_groups", "label")
    least = placed.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "label", "left").select("doc_id", "n_groups", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its set of three-word groups, its component at 85 percent, and whether it is the one to keep."""
    found = near_duplicates(table(spark, root, "documents"), 3, 85)
    return found.select("doc_id", F.col("n_groups").alias("n_shingles"), "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
