"""Small helpers shared by the text operators."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path nobody has used yet, in the folder that all executors share."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` and stored in buckets, for several jobs that group it by ``key``.

    Each job would shuffle it anew; now they move only what meets its rows.  Spark
    knows buckets from its catalog, so the files are a table there until they are read.
    """
    spark, name = df.sparkSession, f"placed_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = df.repartition(tasks, key).write.bucketBy(tasks, key).option("path", new_folder(spark, "placed"))
    try:
        buckets.saveAsTable(name)
        return spark.table(name)
    finally:
        # The files stay: they are in a folder of their own.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the test fold, by the CRC-32 of its id written as text; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def texts(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def lists_of(values: np.ndarray, lengths: list[int] | np.ndarray) -> pa.Array:
    """A list array holding consecutive runs of ``values``."""
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


class Remembered(dict):
    """What ``work`` makes of each key, worked out when first asked for.

    It starts afresh after taking in ``room`` bytes, so that neither many keys nor
    long ones fill a worker's memory.
    """

    def __init__(self, work: Callable, room: int):
        super().__init__()
        self.work, self.room, self.taken = work, room, 0

    def __missing__(self, key):
        value = self.work(key)
        # A place in the table takes about 100 bytes.
        size = sys.getsizeof(key) + sys.getsizeof(value) + 100
        if self.taken + size > self.room:
            self.clear()
            self.taken = 0
        self.taken += size
        self[key] = value
        return value


def short_batches(spark: SparkSession) -> None:
    """Hand Python workers at most 1000 rows at a time from now on: texts can be long, and workers share an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
