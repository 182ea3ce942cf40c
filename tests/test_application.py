"""The application from polled answers to served series, over several micro-batches."""

import os
import time

from pyspark.sql import functions as F

from tests.compare import duckdb_rows, same_rows
from tickwise.plans import reference_sql
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import application


def rows(df):
    return [tuple(r) for r in df.collect()]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def plain(folder):
    return duckdb_rows(reference_sql("poll_to_series_job"), folder)[1]


def test_answers_landing_in_any_order_give_the_same_series(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    answers, feeds = read_table(spark, source, "endpoint_answers"), read_table(spark, source, "feeds")
    start = lambda: application.start(stream_table(spark, scratch, "endpoint_answers", 1), feeds, f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    # Later files hold answers that came before some that have landed.
    for part in (2, 0, 1, 3):
        answers.where(F.pmod(F.floor(F.col("answer_id") / 500), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/endpoint_answers.parquet")
        time.sleep(0.05)
        if part == 0:
            run(start())  # stopped after two files, and started again below
    run(start())
    assert same_rows(rows(application.served(spark, f"{scratch}/out")), plain(source)) is None
    landed = spark.read.parquet(f"{scratch}/out/bronze")
    assert landed.count() == landed.select("answer_id").distinct().count() == len(duckdb_rows(reference_sql("quote_feed_ingest_rows"), source)[1])


def test_late_landing_closes_windows_and_old_hours_are_not_read(spark, scratch, monkeypatch):
    # Made-up answers, one batch each: (answer_id, seconds of arrival, seconds of event time, price).
    batches = [[(10, 100, 30, 1.0)], [(30, 300, 40, 3.0)], [(20, 200, 90_000, 2.0)], [(40, 90_200, 90_100, 4.0)], [(50, 90_300, 90_150, 5.0)]]
    read = []
    monkeypatch.setattr(application, "read_folders", lambda spark, root, schema, folders, of=application.read_folders: read.append(len(folders)) or of(spark, root, schema, folders))
    feeds = spark.createDataFrame([(1, "A-B", True, 1000)], "feed_id long, ticker string, enabled boolean, poll_ms int")
    for part in batches:
        data = [(i, 1, 0, at, '{"last": %f, "volume": {"timestamp": %d}}' % (price, ts * 1000)) for i, at, ts, price in part]
        spark.createDataFrame(data, "answer_id long, feed_id long, asked_ms long, at long, body string").withColumn("answered_at", F.timestamp_seconds("at")) \
            .drop("at").coalesce(1).write.mode("append").parquet(f"{scratch}/endpoint_answers.parquet")
        time.sleep(0.05)
    run(application.start(stream_table(spark, scratch, "endpoint_answers", 1), feeds, f"{scratch}/out", f"{scratch}/ck"))
    got = {(r.series, r.ts): r for r in application.served(spark, f"{scratch}/out").collect()}
    # The second answer was counted at first; the third came before it, a day ahead, and closed its windows.
    assert got["STATS_1M", 0].close == 1.0 and got["MOVING_5M_AVG", 60_000].price == 1.0
    assert got["STATS_60M", 90_000_000].intra_avg == (2 + 4 + 5) / 3
    assert read == [1, 1, 2, 1, 1]
