"""Moving averages across the blocks in which their windows are summed, and where their rows are shuffled."""

import random
import re

from pytest import approx
from pyspark.sql import functions as F

from tickwise.operators import averages, series, signals
from tickwise.streaming import averages as live_averages
from tickwise.streaming import live_series

SIZES = {"MOVING_5M_AVG": 5, "MOVING_15M_AVG": 15, "MOVING_30M_AVG": 30}


def clocked_rows():
    """Ticks over two blocks, some late; their clock is the greatest time so far."""
    rng, clock, rows = random.Random(3), 0, []
    for offset in range(300):
        ts = (averages.BLOCK_MINUTES - 60 + offset // 2) * 60000 + rng.randrange(60000) - rng.choice([0, 0, 0, 10, 40]) * 60000
        clock = max(clock, ts)
        rows.append((offset, "X", round(rng.uniform(1, 9), 2), ts, clock))
    return rows


def test_windows_across_blocks(spark):
    rows = clocked_rows()
    high, want = max(r[3] for r in rows), {}
    for name, minutes in SIZES.items():
        for e in range(0, high + 1, 60000):
            prices = [price for _, _, price, ts, clock in rows if e - minutes * 60000 <= ts < e and e > clock]
            if prices:
                want[name, e] = sum(prices) / len(prices)
    clocked = spark.createDataFrame(rows, "offset long, ticker string, price double, ts_ms long, clock_ms long")
    got = {(r.series, r.ts): r.price for r in series.all_series(clocked).where("price is not null").collect()}
    assert got == approx(want)
    assert {r.ts: r.price for r in averages.moving_average(clocked, 30).collect()} == approx({e: p for (name, e), p in want.items() if name == "MOVING_30M_AVG"})


def test_copies_of_panes_are_summed_before_any_shuffle(spark):
    clocked = spark.createDataFrame(clocked_rows(), "offset long, ticker string, price double, ts_ms long, clock_ms long")
    high = F.lit(2 ** 50)
    for df in (averages.moving_average(clocked, 30, stream_time=high), series.all_series(clocked, stream_time=high), signals.crossovers(clocked, 5, 30, high)):
        assert not re.search(r"hashpartitioning\([^)]*\be#", df._jdf.queryExecution().executedPlan().toString())


def test_more_ticks_are_summed_in_more_tasks(spark):
    clocked = spark.createDataFrame(clocked_rows(), "offset long, ticker string, price double, ts_ms long, clock_ms long")
    high = F.lit(2 ** 50)
    expected = {(r.ts, r.price) for r in averages.moving_average(clocked, 30, stream_time=high).collect()}
    for ticks, tasks in ((300, 1), (2 * averages.COPIES_PER_TASK, 60)):
        df = averages.moving_average(clocked, 30, stream_time=high, ticks=ticks)
        assert df.rdd.getNumPartitions() == tasks
        assert {(r.ts, r.price) for r in df.collect()} == expected


def test_all_series_split_by_ticks_and_marked(spark):
    clocked = spark.createDataFrame(clocked_rows(), "offset long, ticker string, price double, ts_ms long, clock_ms long")
    plain = series.all_series(clocked)
    split = series.all_series(clocked, ticks=2 * averages.COPIES_PER_TASK, mark=F.col("offset") == 299)
    assert split.rdd.getNumPartitions() >= 60
    found = split.collect()
    assert {tuple(r)[:-1] for r in found} == {tuple(r) for r in plain.collect()}
    assert sorted(r.series for r in found if r.marked) == ["STATS_1M", "STATS_30M", "STATS_5M", "STATS_60M"]


def test_closing_sizes_tasks_by_the_ticks_it_reads(spark, scratch, monkeypatch):
    rows = [(1, "QUIET", 2.0, 60_000), (2, "QUIET", 4.0, 90_000), (3, "BUSY", 5.0, 7_200_000)]
    kept, sized, all_rows = live_averages.of_size(5), [], live_series.SeriesSet.rows
    live_series.process_batch(spark.createDataFrame(rows, "offset long, ticker string, price double, ts_ms long"), 0, root=scratch, kept=kept)
    monkeypatch.setattr(live_series.SeriesSet, "rows", lambda self, clocked, ticks=None, mark=None: sized.append(ticks) or all_rows(self, clocked, ticks, mark))
    live_series.close(spark, scratch, kept)
    assert sized == [2]
    assert {(r.tick, r.ts, r.price) for r in live_series.stored(spark, scratch).collect()} == {("QUIET", e * 60_000, 3.0) for e in range(2, 7)}
