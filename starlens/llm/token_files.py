"""Token ids of documents in ORC files that can be read in parallel and looked up by document.

Documents are range-partitioned by id and encoded in order, so each file holds
a run of ids and its stripes' statistics and Bloom filters let a reader skip
all but the stripes that can hold a wanted document.  Token ids are an integer
column, which ORC stores run-length encoded.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from starlens.llm.bytes_as_letters import AFTER_LATIN, SPACE, byte_letters
from starlens.llm.common import Remembered, lists_of, new_folder, table

#: How byte-level BPE splits text into the pieces it encodes one by one.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No piece holds anything before a space, so a text can be cut before every space first, which is quick,
#: unless white space follows a space: where such a run is cut depends on all of it.
SPACE_RUN = re.compile(r" \s")
#: Bytes of encoded chunks that a worker remembers.
ROOM = 250_000_000
ROW_INDEX_STRIDE = 1000


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk from one space to the next only once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.tokenize = byte_letters(), self.tokenizer.model.tokenize
        self.chunks = Remembered(self._encode_chunk, ROOM)

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk[:1] == " " and (word := chunk[1:]).isascii() and word.isalpha():
            pieces = [SPACE + word]
        elif max(chunk, default="") < AFTER_LATIN:
            pieces = PIECES.findall(chunk)
            if len(pieces) > 1:
                return b"".join(map(self.chunks.__getitem__, pieces))
            pieces = [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        else:
            pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk)]
        return array("i", [token.id for p in pieces for token in self.tokenize(p)]).tobytes()

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian 32-bit integers."""
        if SPACE_RUN.search(text) or "\0" in text or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
        return b"".join(map(self.chunks.__getitem__, text.replace(" ", "\0 ").split("\0")))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


def encode_rows(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn (doc_id, text) rows into (doc_id, first_token, ids), counting first_token from the start of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, end, encode = 0, np.int32(end_id).tobytes(), encoder(tokenizer).encode
        for batch in batches:
            raw = [encode(t or "") + end for t in batch.column("text").to_pylist()]
            lengths = np.array([len(r) // 4 for r in raw], np.int64)
            first = at + np.cumsum(lengths) - lengths
            at += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(first), lists_of(np.frombuffer(b"".join(raw), np.int32), lengths)],
                ["doc_id", "first_token", "ids"],
            )

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to new ORC files under ``path``, in ascending doc_id order.

    Each document ends with ``end_id``; a null text is just that.  Documents
    without an id come first, and rows that share an id stay separate, ordered
    by a hash of their text.  ``first_token`` is a row's place in its file.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    encoded = ordered.mapInArrow(encode_rows(tokenizer, end_id), "doc_id long, first_token long, ids array<int>")
    encoded.write.options(
        **{
            "orc.bloom.filter.columns": "doc_id",
            "orc.row.index.stride": str(ROW_INDEX_STRIDE),
            "orc.compress": "ZSTD",
            "maxRecordsPerFile": "0",
        }
    ).orc(path)


@arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), np.int32).tobytes())
    return pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())


def read_token_files(spark: SparkSession, path: str, **of_ids: Column) -> DataFrame:
    """(doc_id, start, ids) of files made by ``write_token_files``; start counts the ids of all documents before.

    ``of_ids`` names columns to compute from ``ids`` and return in its place,
    so that a digest of the ids is taken where they are read.
    """
    rows = spark.read.schema("doc_id long, first_token long, ids array<int>").orc(path)
    columns = {"ids": F.col("ids")} if not of_ids else of_ids
    rows = rows.select("doc_id", "first_token", F.size("ids").alias("size"), F.col("_metadata.file_name").alias("file"), *(c.alias(n) for n, c in columns.items()))
    # The numbers in file names follow the order of doc_id; the running total has one row per file.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    before = W.orderBy(number).rowsBetween(W.unboundedPreceding, -1)
    sizes = rows.groupBy("file").agg(F.sum("size").alias("size"))
    bases = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "file").select("doc_id", (F.col("base") + F.col("first_token")).alias("start"), *columns)


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of some documents; statistics and Bloom filters keep Spark from reading stripes without them."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path).filter(F.col("doc_id").isin(doc_ids))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to new token files, read them back, and digest what each document got.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.  A null text has the end id alone.
    """
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path, n_tokens=F.size("ids").cast("long"), ids_crc32=ids_crc32("ids"))
