"""The chunked scan equals a plain window over the whole group, for any chunk width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.scan import Scan, chunk_width, prefix_scan


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c"])
        value = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        data.append((key, i * 3 + rnd.randint(0, 2), value))
    return spark.createDataFrame(data, "k string, o long, v long")


def scans():
    return [
        Scan("run_max", F.col("v"), "max"),
        Scan("run_min", F.col("v"), "min"),
        Scan("run_sum", F.col("v"), "sum"),
        Scan("first_v", F.col("v"), "first"),
        Scan("prev_v", F.struct(F.col("v").alias("v")), "last", exclusive=True),
        Scan("prev_max", F.col("v"), "max", exclusive=True),
    ]


def plain(df):
    w = Window.partitionBy("k").orderBy("o")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "k", "o", "v",
        F.max("v").over(upto).alias("run_max"),
        F.min("v").over(upto).alias("run_min"),
        F.sum("v").over(upto).alias("run_sum"),
        F.first("v").over(upto).alias("first_v"),
        F.lag(F.struct(F.col("v").alias("v"))).over(w).alias("prev_v"),
        F.max("v").over(before).alias("prev_max"),
    )


@pytest.mark.parametrize("width", [1, 7, 50, 400, 10_000])
def test_chunked_scan_equals_plain_window(rows, width):
    got = prefix_scan(rows, ["k"], "o", scans(), width).select(
        "k", "o", "v", "run_max", "run_min", "run_sum", "first_v", "prev_v", "prev_max")
    expected = plain(rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_chunk_width_from_rows(rows):
    c = chunk_width(rows, "o", rows_per_chunk=100)
    assert c.chunks == 6 and c.width >= 1
    assert chunk_width(rows.limit(0), "o", rows_per_chunk=100).chunks == 1


@pytest.mark.parametrize("rows_per_chunk", [50, 600, 10_000])
def test_measured_chunks_equal_plain_window(rows, rows_per_chunk):
    chunking = chunk_width(rows.where("o > 300"), "o", rows_per_chunk=rows_per_chunk)
    got = prefix_scan(rows, ["k"], "o", scans(), chunking).select(
        "k", "o", "v", "run_max", "run_min", "run_sum", "first_v", "prev_v", "prev_max")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain(rows).collect()))


@pytest.mark.parametrize("width", [5, 10_000])
def test_copies_are_dropped_inside_the_scan(rows, width):
    doubled = rows.unionByName(rows.where("o % 3 = 0"))
    got = prefix_scan(doubled, ["k"], "o", [Scan("run_max", F.col("v"), "max")], width, drop_repeats=True)
    expected = plain(rows).select("k", "o", "v", "run_max")
    assert sorted(map(tuple, got.select("k", "o", "v", "run_max").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_reversed_chunks_hold_the_same_rows(rows):
    chunking = chunk_width(rows, "o", rows_per_chunk=100)
    pairs = rows.select(chunking.chunk_of(F.col("o")), chunking.reversed().chunk_of(-F.col("o"))).distinct().collect()
    assert sorted(map(tuple, pairs)) == [(i, 5 - i) for i in range(6)]


def test_clock_is_the_same_whatever_the_chunking(spark, data_dir):
    import os

    from tickwise.operators.clock import clocked_ticks
    from tickwise.sources.tables import read_table

    ticks = read_table(spark, os.path.join(data_dir, "odd"), "ticks")
    one = clocked_ticks(ticks, width=10**18).select("offset", "clock_ms")
    many = clocked_ticks(ticks, width=10**9).select("offset", "clock_ms")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_fixed_chunk_width_setting(spark, rows):
    spark.conf.set("tickwise.scan.chunkWidth", "40")
    try:
        chunking = chunk_width(rows, "o")
        assert chunking.width == 40 and chunking.chunks is None
        got = prefix_scan(rows, ["k"], "o", scans(), chunking).select(
            "k", "o", "v", "run_max", "run_min", "run_sum", "first_v", "prev_v", "prev_max")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain(rows).collect()))
    finally:
        spark.conf.unset("tickwise.scan.chunkWidth")
