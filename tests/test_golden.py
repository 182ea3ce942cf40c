"""Candles, zero grace and moving averages on ten hand-made ticks with known answers."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import averages
from tickwise.operators.clock import clocked_ticks

BASE = 1704067200000

# Made-up ticks: a boundary, a repeated poll, a null price, an empty minute and a late tick.
GOLDEN = [
    (0, 5, 100.0), (1, 30, 104.0), (2, 20, 98.0), (3, 60, 101.0), (4, 60, 101.0),
    (5, 90, 107.0), (6, 100, None), (7, 185, 110.0), (8, 50, 90.0), (9, 300, 120.0),
]


@pytest.fixture(scope="module")
def clocked(spark):
    rows = [(o, "BTC-USD", p, BASE + 1000 * t) for o, t, p in GOLDEN]
    ticks = spark.createDataFrame(rows, "offset long, ticker string, price double, ts_ms long")
    return clocked_ticks(ticks, width=3)


def as_dict(df, key="ts"):
    return {r[key]: r for r in df.collect()}


def test_moving_average_zero_grace_final(clocked):
    got = {(r.ts - BASE) // 1000: r.price for r in averages.moving_average(clocked, 5).collect()}
    assert got == pytest.approx({60: 302 / 3, 120: 611 / 6, 180: 611 / 6, 240: 101.375, 300: 101.375})


def test_moving_average_all_windows_with_grace(clocked):
    got = {(r.ts - BASE) // 1000: r.price for r in averages.moving_average_all_windows(clocked, 5).collect()}
    assert got == pytest.approx({60: 98, 120: 701 / 7, 180: 701 / 7, 240: 101.375, 300: 101.375,
                                 360: 107.8, 420: 115, 480: 115, 540: 120, 600: 120})


def test_panes_equal_direct_expansion(spark, clocked):
    direct = (clocked.select("ticker", "price", "clock_ms",
                             F.explode(F.sequence(F.lit(1), F.lit(15))).alias("k"), "ts_ms")
              .withColumn("e", (F.floor(F.col("ts_ms") / 60000) + F.col("k")) * 60000)
              .where(F.col("e") > F.col("clock_ms"))
              .groupBy("ticker", "e").agg(F.avg("price").alias("p")))
    panes = averages.moving_average(clocked, 15, final_only=False)
    d = {r.e: r.p for r in direct.collect()}
    p = {r.ts: r.price for r in panes.collect()}
    assert d == pytest.approx(p)
