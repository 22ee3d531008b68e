"""Blocks of documents that look up keys in an index spread over shards.

A block is a group of documents small enough for one task.  It sends each shard
one row with the keys that fall into the shard's range, and gets back one row
with the answers, so neither a document nor a frequent key becomes a hot spot.
The documents are shuffled once; every later step reads that same shuffle.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and of text for each shard, on average.
BLOCK_BYTES = 16_000_000


class Blocks(NamedTuple):
    """Documents with a ``block`` column, and the number of bits of a key that name its shard."""

    docs: DataFrame
    bits: int


def in_blocks(docs: DataFrame, text: str = "text", block_bytes: int | None = None) -> Blocks:
    """Deal documents out to blocks by a hash of the whole row; more text makes more blocks, never larger ones."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / (block_bytes or BLOCK_BYTES)))
    return Blocks(docs.withColumn("block", F.pmod(F.xxhash64(*docs.columns), F.lit(n)).cast("int")), math.ceil(math.log2(n)) if n > 1 else 0)


def shard_cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard's range begins and ends in ascending 64-bit keys."""
    first = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, first), [len(keys)]])


def pack(values: np.ndarray) -> bytes:
    """Values by byte plane: ascending ones then hold long runs, which Spark's shuffle compresses."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(raw: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
