"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b) that has a smaller one in its component, the label being the smallest.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node around it, until only stars are left.  Nodes are longs.
    Minima are pre-aggregated, so a node with very many links is no hot spot.
    """
    down = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(links.select(*down("a", "b")).filter("a <> b").distinct(), "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = None
    while (now := edges.select(mark).first()[0]) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        raised = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("m"))
        lowered = raised.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(lowered.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).filter("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
