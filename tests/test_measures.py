import decimal
import random
from fractions import Fraction

from pyspark.sql import functions as F

from starlens.functions.measures import mean2, pct2, ratio2


def _half_away(num: int, den: int):
    if den == 0:
        return None
    q = Fraction(abs(num), abs(den)) * 100
    hundredths = int(q + Fraction(1, 2))
    sign = -1 if (num < 0) != (den < 0) else 1
    return sign * hundredths / 100.0


def test_ratio2_matches_exact_rounding(spark):
    rng = random.Random(11)
    pairs = [(1, 200), (3, 200), (-1, 200), (201, 2), (1005, 1000), (-1005, 1000), (7, 0), (0, 5), (10**16, 3), (-(10**15), 7)]
    pairs += [(rng.randint(-10**9, 10**9), rng.choice([1, 2, 3, 7, 200, 400, 10**6, rng.randint(1, 10**9)])) for _ in range(500)]
    pairs += [(n, d) for d in (8, 40, 200) for n in range(-3 * d, 3 * d)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", ratio2("n", "d").alias("sql"), ratio2(F.col("n"), F.col("d")).alias("cols")).collect()
    for r in rows:
        expected = _half_away(r.n, r.d)
        assert r.sql == expected and r.cols == expected, (r.n, r.d, r.sql, r.cols, expected)


def test_money_means_and_shares(spark):
    # Amounts 1.00 and 1.01 average to 1.005, which rounds up to 1.01.
    df = spark.createDataFrame([(decimal.Decimal("2.01"), 2, decimal.Decimal("5.00"), decimal.Decimal("1.50"))],
                               "total decimal(18,2), n long, whole decimal(18,2), part decimal(18,2)")
    row = df.select(
        mean2("total", "n").alias("a"),
        mean2(F.col("total"), F.col("n")).alias("b"),
        pct2("part", "whole", money=True).alias("c"),
        pct2(F.col("part"), F.col("whole"), money=True).alias("d"),
    ).collect()[0]
    assert (row.a, row.b, row.c, row.d) == (1.01, 1.01, 30.0, 30.0)
