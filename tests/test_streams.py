"""Streams over several micro-batches, stopped and resumed, equal the batch jobs."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tickwise.operators import price_feed, store
from tickwise.operators.averages import moving_average
from tickwise.operators.clock import clocked_ticks
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import averages, candles, pipeline, price, silver, sink
from tickwise.streaming.state import empty, latest_snapshot, newest_of_keys


def write_parts(df, order_col, folder, parts, name):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file after another."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    chunks = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        chunks.append(df.where(cond))
    return [lambda c=c: (c.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet"),
                         time.sleep(0.05)) for c in chunks]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_serving_sink_replays_and_resumes(spark, root, scratch):
    records = read_table(spark, root, "sink_records")
    defs = read_table(spark, root, "series_defs")
    writers = write_parts(records, "seq", scratch, 4, "sink_records")
    for w in writers[:2]:
        w()
    run(sink.start(stream_table(spark, scratch, "sink_records", 1), defs, f"{scratch}/s", f"{scratch}/s/ck",
                   compact_every=2))
    writers[1]()  # a retried batch: the same writes delivered again
    for w in writers[2:]:
        w()
    run(sink.start(stream_table(spark, scratch, "sink_records", 1), defs, f"{scratch}/s", f"{scratch}/s/ck",
                   compact_every=2))
    assert latest_snapshot(spark, f"{scratch}/s/compacted", 100) == 3
    valid = store.valid_writes(records, defs)
    expected = store.present(valid).select("series", "tick", "ts", *store.DOC_FIELDS)
    assert same_rows(rows(sink.tables(spark, f"{scratch}/s")), rows(expected)) is None
    feed = sink.feed(spark, f"{scratch}/s")
    expected_feed = store.change_feed(valid, store.seq_width(records)).drop("written_at")
    assert same_rows(rows(feed), rows(expected_feed)) is None
    one = sink.tables(spark, f"{scratch}/s", "STATS_5M")
    assert one.where(F.col("series") != "STATS_5M").count() == 0 and one.count() > 0
    dead = sink.dead_letters(spark, f"{scratch}/s")
    assert same_rows(rows(dead), rows(store.dead_letters(records, defs))) is None


def test_price_updates_resume_without_repeating(spark, root, scratch):
    records = read_table(spark, root, "sink_records")
    writers = write_parts(records, "seq", scratch, 3, "sink_records")
    writers[0]()
    run(price.start(stream_table(spark, scratch, "sink_records", 1), f"{scratch}/p/out", f"{scratch}/p/ck"))
    writers[1]()
    writers[2]()
    run(price.start(stream_table(spark, scratch, "sink_records", 1), f"{scratch}/p/out", f"{scratch}/p/ck"))
    got = price.stored(spark, f"{scratch}/p/out")
    width = store.seq_width(records)
    expected = (price_feed.updates(price_feed.gate(price_feed.candle_changes(records, width), width), width)
                .select("tick", "seq", "ts", "price", "prev_price", "color", "direction"))
    assert same_rows(rows(got), rows(expected)) is None


def interleaved(df, order_col, folder, name, parts=3):
    """Files that each hold every ``parts``-th record, as several tasks of one job write them."""
    for part in range(parts):
        df.where(F.pmod(order_col, F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        time.sleep(0.05)


def test_averages_wait_for_the_slower_ticker(spark, scratch):
    # Made-up ticks: B's second tick comes after A has passed the end of B's window.
    batches = [[(1, "B", 10.0, 0), (2, "A", 1.0, 600_000)], [(3, "B", 30.0, 30_000)]]
    for part in batches:
        spark.createDataFrame(part, "offset long, ticker string, price double, ts_ms long").coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/ticks.parquet")
        time.sleep(0.05)
    run(averages.start(stream_table(spark, scratch, "ticks", 1), f"{scratch}/a", f"{scratch}/a/ck", 5))
    averages.close(spark, f"{scratch}/a", 5)
    got = rows(averages.stored(spark, f"{scratch}/a"))
    assert same_rows(got, rows(moving_average(clocked_ticks(read_table(spark, scratch, "ticks")), 5))) is None
    assert ("B", 60_000, 20.0) in got


def test_continuous_job_survives_batches_without_ticks(spark, scratch):
    good = '{"last": %d, "volume": {"timestamp": %d}}'
    bodies = [["broken", None], [good % (5, 1000), good % (7, 2000)], ["{} {}"], [good % (9, 400_000)]]  # made up
    for i, part in enumerate(bodies):
        spark.createDataFrame([(i * 10 + j, 1, "A-B", body, None) for j, body in enumerate(part)],
                              "offset long, feed_id long, ticker string, value string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/raw_quotes.parquet")
        time.sleep(0.05)
    run(pipeline.start(stream_table(spark, scratch, "raw_quotes", 1), f"{scratch}/j", f"{scratch}/j/ck"))
    pipeline.close(spark, f"{scratch}/j")
    got = {(r.series, r.ts): r.asDict() for r in pipeline.serving_store(spark, f"{scratch}/j").collect()}
    assert got["STATS_1M", 0]["intra_avg"] == 6.0 and got["MOVING_5M_AVG", 300_000]["price"] == 6.0
    assert silver.dead_letters(spark, f"{scratch}/j/bronze").count() == 3


def test_later_records_replace_older_ones_without_shuffling_these(spark, scratch):
    schema = "k string, v long, batch_id long"
    spark.createDataFrame([("a", 1, 0), ("b", 2, 0), ("c", 3, 0)], schema).write.parquet(f"{scratch}/base")
    spark.createDataFrame([("b", 4, 1), ("b", 5, 2), ("d", 6, 1)], schema).write.parquet(f"{scratch}/later")
    base, later = (spark.read.schema(schema).parquet(f"{scratch}/{name}") for name in ("base", "later"))
    newest = newest_of_keys(base, later, ["k"], "batch_id")
    assert {tuple(r) for r in newest.collect()} == {("a", 1, 0), ("b", 5, 2), ("c", 3, 0), ("d", 6, 1)}
    assert "BroadcastHashJoin" in newest._jdf.queryExecution().executedPlan().toString()
    untouched = newest_of_keys(base, empty(spark, schema), ["k"], "batch_id")
    assert untouched.count() == 3 and "Join" not in untouched._jdf.queryExecution().optimizedPlan().toString()
