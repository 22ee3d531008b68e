"""How many rentals a store has out over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import timestamp_lit
from starlens.model import Star, as_star

EPOCH = dt.datetime(1970, 1, 1)
#: Microseconds.
HOUR = 3_600_000_000


def store_hourly_load(src: "Star | SparkSession", root: str | None = None, *, as_of=dt.datetime(2026, 1, 1)) -> DataFrame:
    """Rentals out per store, weekday (1 = Monday) and hour: the mean over time, idle time included, and the peak.

    Rows that share a ``rental_id`` at a store are one rental, out from its first
    start to its last return, or to ``as_of`` while open.  A store counts from
    its first rental on.  Departures and returns are added up per instant and
    then per hour, so an hour's mean needs no order, only its peak does, and a
    store's history is one row per busy hour.
    """
    star = as_star(src, root)
    micros = lambda t: F.timestamp_diff("MICROSECOND", timestamp_lit(EPOCH), t)
    now = micros(timestamp_lit(as_of))
    ends = lambda hour: F.least((hour + 1) * HOUR, now)
    rentals = (
        star.rentals.filter("store_id IS NOT NULL AND rental_date IS NOT NULL")
        .groupBy("store_id", "rental_id")
        .agg(F.min("rental_date").alias("start"), F.max("return_date").alias("end"))
        .select("store_id", micros(F.col("start")).alias("start"), F.least(F.coalesce(micros(F.col("end")), now), now).alias("end"))
        .filter("start < end")
    )
    move = lambda at, change: F.struct(F.col(at).alias("t"), F.lit(change).cast("long").alias("change"))
    moves = rentals.select("store_id", F.explode(F.array(move("start", 1), move("end", -1))).alias("m"))
    moves = moves.groupBy("store_id", F.col("m.t").alias("t")).agg(F.sum("m.change").alias("change")).filter(F.col("t") < now)
    # What changes within an hour: in all, at most at one instant, and weighted by the time left of the hour.
    moves = moves.withColumn("hour", F.floor(F.col("t") / HOUR))
    within = Window.partitionBy("store_id", "hour").orderBy("t")
    busy = (
        moves.withColumn("level", F.sum("change").over(within))
        .groupBy("store_id", "hour")
        .agg(
            F.sum("change").alias("net"),
            F.max("level").alias("top"),
            F.sum(F.col("change") * (ends(F.col("hour")) - F.col("t"))).alias("area"),
            F.min("t").alias("first"),
        )
    )
    by_hour = Window.partitionBy("store_id").orderBy("hour")
    levels = busy.select(
        "*",
        F.sum("net").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        (F.coalesce(F.lead("hour").over(by_hour), F.ceil(now / HOUR)) - 1).alias("until"),
    )
    carried = F.coalesce("before", F.lit(0))
    each = levels.withColumn("at", F.explode(F.sequence("hour", "until")))
    opens, length = F.col("at") * HOUR, ends(F.col("at")) - F.col("at") * HOUR
    same = F.col("at") == F.col("hour")

    def when_busy(busy: Column, idle: Column) -> Column:
        return F.when(same, busy).otherwise(idle)

    after = carried + F.col("net")
    peak = F.when(F.col("first") > opens, F.greatest(F.col("top") + carried, carried)).otherwise(F.col("top") + carried)
    hours = each.select(
        "store_id",
        (F.pmod(F.floor(F.col("at") / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.pmod("at", F.lit(24)).cast("int").alias("hour"),
        when_busy(carried * length + F.col("area"), after * length).cast("decimal(38,0)").alias("area"),
        F.when(F.col("before").isNull() & same, ends(F.col("at")) - F.col("first")).otherwise(length).alias("length"),
        when_busy(peak, after).alias("peak"),
    )
    return hours.groupBy("store_id", "weekday", "hour").agg(
        (F.sum("area").cast("double") / F.sum("length")).alias("avg_out"), F.max("peak").alias("peak_out")
    )
