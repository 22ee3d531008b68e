"""Order-dependent computations without single-partition windows.

A window partitioned by a hot key (a customer or movie holding a third of all
rentals) sorts that whole key inside one task, and an unpartitioned window sorts
everything in one task.  The helpers here split the order into coarse buckets:
a small window over per-bucket totals gives each bucket its starting offset, and
a window partitioned by (key, bucket) finishes the job inside each bucket.  Each
window partition is then bounded by the bucket size rather than by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` up to and including this row.

    ``bucket`` must be monotonic in ``order`` (for example the day of a
    timestamp ordered by that timestamp).  Rows are ordered by ``bucket`` then
    ``order``; ties in ``order`` are summed together (a RANGE frame).
    """
    staged = df.withColumn("_bucket", bucket)
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    return (
        staged.join(offsets, [*keys, "_bucket"])
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_bucket", "_offset")
    )


def lower_median(df: DataFrame, keys: list[str], value: str, out: str, weight: str | None = None) -> DataFrame:
    """Per group, the smallest ``value`` v with at least half the group's values <= v.

    Exact, from a histogram of (group, value) counts, so no group's values are
    gathered into one buffer.  With ``weight`` each row stands for that many
    values (rows already counted per value).
    """
    count = F.sum(weight) if weight else F.count(F.lit(1))
    hist = df.groupBy(*keys, value).agg(count.alias("_n"))
    cumulative = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    staged = hist.select(
        *keys, value, F.sum("_n").over(cumulative).alias("_cum"), F.sum("_n").over(whole).alias("_total")
    )
    return staged.filter(F.col("_cum") * 2 >= F.col("_total")).groupBy(*keys).agg(F.min(value).alias(out))


def rank_desc(df: DataFrame, value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a greater ``value`` (ties share a rank, gaps follow).

    ``bucket`` must be monotonic in ``value`` and take at most some thousands of
    values, whose row counts are compared as one array.  Values are only
    ordered within their bucket.
    """
    hist = df.groupBy(bucket.alias("_bucket"), value).agg(F.count(F.lit(1)).alias("_n"))
    totals = hist.groupBy("_bucket").agg(F.sum("_n").alias("_n"))
    counted = totals.withColumn("_all", totals.agg(F.collect_list(F.struct("_bucket", "_n"))).scalar())
    above = F.expr("aggregate(filter(_all, t -> t._bucket > _bucket), 0L, (n, t) -> n + t._n)")
    greater = Window.partitionBy("_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.join(counted.select("_bucket", above.alias("_above")), "_bucket").select(
        value, (F.col("_above") + F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).cast("int").alias(out)
    )
    return df.join(ranks, value)


def positions_of(df: DataFrame, id_col: str, values: dict[str, Column], id_bits: int = 16) -> DataFrame:
    """Add one column per entry of ``values``: the 1-based position of each row sorted by that value, then by ``id_col``.

    ``id_col`` must be unique.  Positions are counted, not windowed over the
    whole table: rows before = rows with a smaller value (from a histogram of
    values) + rows with the same value in lower id blocks (from per-block
    counts) + the row's place inside its id block of at most ``2**id_bits``
    ids.  The measures are stacked as rows ``(measure, value)`` so all of them
    share one set of shuffles, then pivoted back to one column per measure.
    """
    stacked = df.select(
        id_col,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_m"), v.cast("decimal(38,2)").alias("_v")) for name, v in values.items()])
        ).alias("_s"),
    ).select(id_col, "_s._m", "_s._v", F.shiftright(F.col(id_col), id_bits).alias("_blk"))
    hist = stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_vn"))
    value_order = Window.partitionBy("_m").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (measure, distinct value): bounded by the value domains, not by rows.
    value_offsets = hist.select("_m", "_v", F.coalesce(F.sum("_vn").over(value_order), F.lit(0)).alias("_before_v"))
    blocks = stacked.groupBy("_m", "_v", "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    block_order = Window.partitionBy("_m", "_v").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = blocks.select(
        "_m", "_v", "_blk", F.coalesce(F.sum("_bn").over(block_order), F.lit(0)).alias("_before_b")
    )
    inside = Window.partitionBy("_m", "_v", "_blk").orderBy(id_col)
    placed = (
        stacked.join(value_offsets, ["_m", "_v"])
        .join(block_offsets, ["_m", "_v", "_blk"])
        .select(id_col, "_m", (F.col("_before_v") + F.col("_before_b") + F.row_number().over(inside)).alias("_p"))
    )
    wide = placed.groupBy(id_col).agg(*[F.max(F.when(F.col("_m") == name, F.col("_p"))).alias(name) for name in values])
    return df.join(wide, id_col)
