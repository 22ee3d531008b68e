"""Groups of embeddings with nearly the same direction, by product quantisation and exact reranking.

Vectors are filed in inverted lists by their nearest coarse centre.  What is
left after the centre is stored as one small code for each part of the vector.
A query looks through all lists whose centres are near enough, adds up table
look-ups for the codes, and compares exactly only where the sum, less the
code's own known error, can still reach the threshold.  The codes so never lose
a link; only a list that is not probed can, see ``REACH``.

Equal vectors are one node.  A task returns counts of links and only as many
links as connect what it found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import lists_of, stored, table
from starlens.llm.components import components

#: Centres and codes are fitted on about so many vectors at most; every vector is filed and compared.
SAMPLE = 8192
PARTS, CODES = 8, 16
#: Lists are probed whose squared distance exceeds that of the nearest by this much at most.  A vector within the
#: threshold lies about 0.09 times a list's distance further from another centre, so this is some four deviations.
REACH = 0.35
#: Vectors of a list that one task holds; longer lists are searched piece by piece.
PIECE = 4096


class Codebook(NamedTuple):
    centres: np.ndarray
    codes: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1))


def means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = _squared(points, centres).argmin(1)
        for c in range(k):
            if (mine := near == c).any():
                centres[c] = points[mine].mean(0)
    return centres


def fit(sample: np.ndarray, lists: int) -> Codebook:
    """Coarse centres, and for each part of the rest the codes that stand for it."""
    centres = means(sample, min(lists, len(sample)))
    rest = sample - centres[_squared(sample, centres).argmin(1)]
    parts = np.array_split(np.arange(sample.shape[1]), PARTS)
    codes = np.zeros((PARTS, min(CODES, len(sample)), sample.shape[1]))
    for p, at in enumerate(parts):
        if len(at):
            codes[p][:, at] = means(rest[:, at], codes.shape[1])
    return Codebook(centres, codes)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)


def file_vectors(book: Codebook) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's own list and the lists that it probes; vectors are scaled to length one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("embedding").to_pylist(), float).reshape(len(batch), -1)
            x = x / np.abs(x).max(1, keepdims=True) if len(x) else x
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            far = _squared(x, book.centres) if len(x) else np.zeros((0, 1))
            near = far <= far.min(1, keepdims=True) + REACH
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("node", "label", "copies")), pa.array([v.tobytes() for v in x], pa.binary()),
                    pa.array(far.argmin(1).astype(np.int32)), lists_of(np.nonzero(near)[1].astype(np.int32), near.sum(1)),
                ],
                ["node", "label", "copies", "vector", "list", "probes"],
            )

    return run


def search(book: Codebook, threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare the queries of one piece of a list with its entries."""

    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(entries) or not len(queries):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        stored_, asked = _vectors(entries["vector"]), _vectors(queries["vector"])
        node, query, copies = (np.array(c.to_pylist(), np.int64) for c in (entries["node"], queries["node"], entries["copies"]))
        centre = book.centres[entries["list"][0].as_py()]
        rest = stored_ - centre
        # Codes of different parts fill different dimensions, so each part's nearest code can be told from products.
        code = [((c * c).sum(1) - 2 * rest @ c.T).argmin(1) for c in book.codes]
        error = np.linalg.norm(rest - sum(c[k] for c, k in zip(book.codes, code, strict=True)), axis=1)
        reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
        root = np.arange(len(node) + len(query))
        everyone = np.concatenate([node, query])
        known: dict[int, int] = {}
        same = np.array([known.setdefault(n, k) for k, n in enumerate(everyone.tolist())])

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        counts, links = np.zeros(len(query), np.int64), []
        for at in range(0, len(query), 256):
            part = asked[at : at + 256]
            # Distance to a coded vector: the query's distance to the centre and one table look-up for each part.
            rest = part - centre
            far = (rest * rest).sum(1)[:, None] + np.zeros(len(node))
            for c, k in zip(book.codes, code, strict=True):
                far += ((c * c).sum(1) - 2 * rest @ c.T)[:, k]
            q, e = np.nonzero(np.sqrt(np.maximum(0, far)) <= reach + error)
            exact = np.einsum("ij,ij->i", part[q], stored_[e]) >= threshold
            q, e = q[exact] + at, e[exact]
            other = query[q] != node[e]
            q, e = q[other], e[other]
            counts += np.bincount(q, copies[e], len(query)).astype(np.int64)
            for a, b in zip(same[q + len(node)].tolist(), same[e].tolist(), strict=True):
                if (x := top(a)) != (y := top(b)):
                    root[x] = y
                    links.append((everyone[a], everyone[b], 0))
        rows = np.array([*links, *((q, q, n) for q, n in zip(query, counts, strict=True) if n)], np.int64).reshape(-1, 3)
        return pa.table({c: pa.array(rows[:, k]) for k, c in enumerate("abn")})

    return run


def link_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label).

    Rows of equal label are linked if the cosine of their embeddings is at least
    ``threshold``.  A row without a label, or whose embedding is null, empty or
    zero or holds a null or non-finite number, is linked with nothing.  Within a
    label, embeddings have one length.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    fine = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(fine, F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0.0)))))
    nodes = rows.filter("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = stored(nodes, "vectors")
    found = None
    for (size,) in nodes.select(F.size("embedding")).distinct().collect():
        some = nodes.filter(F.size("embedding") == size)
        found = _search(some, threshold) if found is None else found.union(_search(some, threshold))
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = stored(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    labels = components(found.filter("a <> b").select("a", "b"))
    known = nodes.select("node", "copies").join(counts, "node", "left").join(labels, "node", "left")
    known = known.select("node", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("component"))
    placed = rows.select("vec_id", "node").join(known, "node", "left")
    least = placed.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _search(nodes: DataFrame, threshold: float) -> DataFrame:
    total = nodes.count()
    sample = nodes.filter(F.pmod("node", F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE / total)).select("embedding").toArrow()["embedding"].to_pylist()
    points = np.array(sample or [nodes.first()["embedding"]], float)
    points /= np.abs(points).max(1, keepdims=True)
    book = fit(points / np.linalg.norm(points, axis=1, keepdims=True), max(1, min(256, math.isqrt(total) // 8)))
    filed = nodes.mapInArrow(file_vectors(book), f"node long, {_field(nodes, 'label')}, copies long, vector binary, list int, probes array<int>")
    sizes = filed.groupBy("label", "list").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    entries = filed.join(sizes, ["label", "list"]).withColumn("piece", F.pmod("node", F.col("pieces")).cast("int"))
    queries = filed.select("node", "label", "vector", F.explode("probes").alias("list")).join(sizes, ["label", "list"])
    queries = queries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    key = ["label", "list", "piece"]
    # Both sides come from one table; toDF gives the queries columns of their own.
    entries, queries = entries.select(*key, "node", "copies", "vector"), queries.select(*key, "node", "vector").toDF(*key, "node", "vector")
    both = entries.groupBy(*key).cogroup(queries.groupBy(*key))
    return both.applyInArrow(search(book, threshold), "a long, b long, n long")


def _field(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of links at cosine 0.93, its component, and whether it is the one to keep."""
    found = link_vectors(table(spark, root, "embeddings"), 0.93)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
