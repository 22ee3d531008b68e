"""A folder of Parquet tables whose versions are committed through a manifest.

Plain Parquet folders have no transactions: a job that dies half-way leaves
half a table, and a rerun cannot tell which input files it already loaded.
``TableStore`` adds the smallest commit protocol that fixes both, using only
Spark reads and writes, so it works on any shared file system or object store:

* data is written to a fresh segment folder that nothing references yet;
* a version becomes visible only when its row is appended to the manifest
  table (``_manifest``), one Spark job whose output files appear at commit;
* a version lists its segments (an append adds one, a replace starts over);
* the names of the input files that a table has absorbed are small tables of
  their own, written by the executors; a version lists these too, so reruns
  skip loaded files, also after the table was merged or laid out anew;
* several tables can be committed in one manifest append, atomically.

Readers always take the highest committed version, so a stopped job never
exposes a partial result, and the written tables cut the lineage of the
plans that produced them.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.session import shared_dir

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("file_lists", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


@dataclass
class Pending:
    """A written segment waiting to be committed as a new table version."""

    table: str
    version: int
    segments: list[str]
    file_lists: list[str]
    row_count: int
    schema_json: str
    new_rows: int = 0


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/starlens/{purpose}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Manifest appends from concurrent jobs of one process go one at a time.
        self._commit_lock = threading.Lock()

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def latest(self, table: str):
        """The newest committed manifest row of ``table``, or None."""
        rows = (
            self.manifest()
            .filter(F.col("table_name") == table)
            .orderBy(F.desc("version"))
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def exists(self, table: str) -> bool:
        row = self.latest(table)
        return row is not None and row.schema_json is not None

    def read(self, table: str) -> DataFrame:
        row = self.latest(table)
        if row is None or row.schema_json is None:
            raise KeyError(f"no table {table!r} in {self.root}")
        schema = T.StructType.fromJson(json.loads(row.schema_json))
        if not row.segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*row.segments)

    def tables(self) -> dict[str, list[str]]:
        """Column names of all stored tables."""
        newest = self.manifest().groupBy("table_name").agg(F.max_by("schema_json", "version").alias("schema_json"))
        return {r.table_name: T.StructType.fromJson(json.loads(r.schema_json)).names for r in newest.collect() if r.schema_json}

    def superseded(self, table: str) -> list[str]:
        """Folders that earlier versions of ``table`` read and the newest doesn't."""
        now = set(self.latest(table).segments)
        rows = self.manifest().filter(F.col("table_name") == table).select(F.explode("segments").alias("s")).distinct().collect()
        return sorted(r.s for r in rows if r.s not in now)

    def holds(self, df: DataFrame, table: str) -> bool:
        """Whether ``df`` reads some version of ``table``, and nothing else."""
        files = df.inputFiles()
        return bool(files) and all(f"/{table}/v" in f and self.root.split(":", 1)[-1].lstrip("/") in f for f in files)

    def source_files(self, table: str) -> DataFrame:
        """Input files already absorbed by ``table``, as a one-column DataFrame."""
        row = self.latest(table)
        if row is None or not row.file_lists:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string").parquet(*row.file_lists)

    def row_count(self, table: str) -> int:
        row = self.latest(table)
        return 0 if row is None else int(row.row_count)

    def stage(self, table: str, df: DataFrame, mode: str = "overwrite", files: DataFrame | None = None) -> Pending:
        """Write ``df`` as a new segment of ``table`` without making it visible.

        ``append`` adds to the table, ``overwrite`` starts it anew, and
        ``rewrite`` replaces its rows by ones made from them, so the input
        files that it has absorbed stay recorded.  ``files`` names further
        absorbed files in its column ``file_name``.
        """
        previous = self.latest(table)
        version = 1 if previous is None else previous.version + 1
        name = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        segment = f"{self.root}/{table}/{name}"
        df.write.mode("overwrite").parquet(segment)
        written = self.spark.read.schema(df.schema).parquet(segment).count()
        known = previous is not None and previous.schema_json is not None
        keep = known and mode == "append"
        file_lists = list(previous.file_lists) if known and mode != "overwrite" else []
        if files is not None:
            file_lists.append(f"{self.root}/_absorbed/{table}/{name}")
            files.select("file_name").distinct().write.parquet(file_lists[-1])
        return Pending(
            table=table,
            version=version,
            segments=(list(previous.segments) if keep else []) + [segment],
            file_lists=file_lists,
            row_count=(int(previous.row_count) if keep else 0) + written,
            schema_json=df.schema.json(),
            new_rows=written,
        )

    def _parts(self, table: str) -> dict[str, Row]:
        """The newest manifest row of each part of ``table``, by the part's value."""
        rows = self.manifest().filter(F.col("table_name").startswith(f"{table}/"))
        newest = rows.groupBy("table_name").agg(F.max_by(F.struct("version", "segments", "schema_json"), "version").alias("r")).collect()
        return {r.table_name.removeprefix(f"{table}/"): r.r for r in newest}

    def stage_parts(self, table: str, df: DataFrame, part: Column, among: Iterable[str] = ()) -> list[Pending]:
        """Write ``df`` split by a text column of few values; each part is a table of its own, so others stay as they are.

        Parts without rows in ``df`` stay too, but those named in ``among`` become empty.
        """
        known = self._parts(table)
        folder = f"{self.root}/{table}/{uuid.uuid4().hex[:8]}"
        # The hint puts a part's rows into few files, and splits a part that is too large for one task.
        df.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = self.spark.read.schema(T.StructType([df.schema[0], T.StructField("part", T.StringType())])).parquet(folder)
        counts = dict.fromkeys(among, 0) | {r.part: r.n for r in written.groupBy("part").agg(F.count("*").alias("n")).collect()}
        version = lambda v: known[v].version + 1 if v in known else 1
        segments = lambda v, n: [f"{folder}/part={v}"] if n else []
        return [Pending(f"{table}/{v}", version(v), segments(v, n), [], n, df.schema.json(), n) for v, n in counts.items()]

    def read_parts(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """All parts of ``table``, or those with the given values; None if none is stored."""
        found = [r for v, r in self._parts(table).items() if parts is None or v in parts]
        if not found:
            return None
        schema, segments = T.StructType.fromJson(json.loads(found[0].schema_json)), [s for r in found for s in r.segments]
        return self.spark.read.schema(schema).parquet(*segments) if segments else self.spark.createDataFrame([], schema)

    def stage_drop(self, table: str) -> Pending | None:
        previous = self.latest(table)
        if previous is None or previous.schema_json is None:
            return None
        return Pending(table, previous.version + 1, [], [], 0, None)

    def commit(self, *pending: "Pending | None") -> None:
        """Make staged versions visible, all in one manifest append."""
        now = dt.datetime.now().replace(microsecond=0)
        rows = [
            (p.table, p.version, p.segments, p.file_lists, p.row_count, p.schema_json, now)
            for p in pending
            if p is not None
        ]
        if rows:
            with self._commit_lock:
                self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
                    self._manifest_path
                )

    def write(self, table: str, df: DataFrame, mode: str = "overwrite", files: DataFrame | None = None) -> Pending:
        pending = self.stage(table, df, mode, files)
        self.commit(pending)
        return pending

    def drop(self, table: str) -> None:
        self.commit(self.stage_drop(table))
