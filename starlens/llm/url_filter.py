"""Allow and block lists for page addresses, kept as a sorted array of digests.

A list is one file: 64-bit xxHash digests in ascending order, the offsets of
the stored strings, and the strings.  Executors fetch the file once and map it
into memory, so their Python workers share its pages.  A batch of addresses is
turned into candidate keys (each parent domain with each path prefix of a
length that some rule has), probed with one vectorised binary search, and every
hit is confirmed against the stored string, so a digest collision never decides.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starlens.llm.common import LOWER, UPPER, table

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words that mark a host as spam when no rule fits the address.
HOST_WORDS = (
    "adult", "bet", "bets", "betting", "bingo", "casino", "cialis", "escort", "escorts", "gamble", "gambling", "hentai",
    "jackpot", "lottery", "naked", "nude", "payday", "pharmacy", "pills", "poker", "porn", "porno", "replica", "roulette",
    "sex", "slots", "sportsbook", "torrent", "viagra", "warez", "webcam", "xxx",
)
NO_WORD = re.compile(r"[^a-z0-9]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def pack(entries: Iterable[str]) -> bytes:
    """The file of a list: count, sorted digests, string offsets, strings."""
    keyed = sorted((xxhash.xxh64_intdigest(e), e.encode()) for e in set(entries))
    sizes = np.cumsum([0, *(len(e) for _, e in keyed)], dtype=np.uint64)
    digests = np.array([d for d, _ in keyed], np.uint64)
    return np.uint64(len(keyed)).tobytes() + digests.tobytes() + sizes.tobytes() + b"".join(e for _, e in keyed)


class DigestArray:
    """Exact membership in a packed list that lies in a memory-mapped file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n = int(raw[:8].view(np.uint64)[0])
        self.digests = raw[8 : 8 + 8 * n].view(np.uint64)
        self.ends = raw[8 + 8 * n : 16 + 16 * n].view(np.uint64)
        self.strings = raw[16 + 16 * n :]

    def holds(self, keys: list[str]) -> np.ndarray:
        """Which keys are in the list."""
        found = np.zeros(len(keys), bool)
        if not len(self.digests) or not keys:
            return found
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, wanted, "left")
        last = np.searchsorted(self.digests, wanted, "right")
        for i in np.flatnonzero(first < last):
            key = keys[i].encode()
            found[i] = any(self.strings[int(self.ends[j]) : int(self.ends[j + 1])].tobytes() == key for j in range(first[i], last[i]))
        return found


@functools.lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def _share(spark: SparkSession, packed: bytes) -> str:
    """Hand the list's file to every executor, also to those that join later; its name on them."""
    name = f"addresses-{xxhash.xxh64_hexdigest(packed)}.digests"
    path = os.path.join(tempfile.mkdtemp(prefix="starlens-addresses-"), name)
    with open(path, "wb") as file:
        file.write(packed)
    if not any(str(known).endswith(name) for known in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name


def judge(spark: SparkSession, host: Column, path: Column, rules: Mapping[str, str], host_words: Iterable[str] = HOST_WORDS) -> Column:
    """Struct of the longest rule that fits an address (else null) and the verdict.

    A rule is ``host/path``: it fits that host and its subdomains when the
    address's path starts with the rule's.  Without a rule, a host with a word
    of ``host_words`` is blocked and any other is allowed.
    """
    lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    verdicts = dict(rules)
    name = _share(spark, pack([*(f"r {r}" for r in rules), *(f"w {w}" for w in host_words)]))

    @arrow_udf("struct<rule:string,verdict:string>")
    def verdict(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys: list[str] = []
        owner: list[int] = []
        for i, (h, p) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
            before = len(keys)
            parts = h.split(".")
            keys += [f"r {d}{p[:n]}" for d in (".".join(parts[k:]) for k in range(len(parts))) for n in lengths if n <= len(p)]
            keys += [f"w {w}" for w in NO_WORD.split(h) if w]
            owner += [i] * (len(keys) - before)
        rule: list[str | None] = [None] * len(hosts)
        spam = [False] * len(hosts)
        for k in np.flatnonzero(_mapped(name).holds(keys)):
            kind, entry, i = keys[k][0], keys[k][2:], owner[k]
            if kind == "w":
                spam[i] = True
            elif rule[i] is None or len(entry) > len(rule[i]):
                rule[i] = entry
        said = [verdicts[r] if r else "block" if s else "allow" for r, s in zip(rule, spam, strict=True)]
        return pa.StructArray.from_arrays([pa.array(rule, pa.string()), pa.array(said, pa.string())], ["rule", "verdict"])

    return verdict(host, path)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the host and path of its address, the rule that fits and the verdict.

    A missing address, or one without ``://``, has an empty host and path, fits
    no rule and is allowed.  Repeated pages each keep their row.
    """
    host, path = host_and_path(F.col("url"))
    pages = table(spark, root, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = pages.withColumn("found", judge(spark, F.col("host"), F.col("path"), RULES))
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict")
