"""Jobs without a plain SQL statement, checked by round trips and brute-force equivalents."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import TABLES, same_rows
from tickwise.operators import store
from tickwise.plans import jobs, market, reference_sql, streams
from tickwise.sources.tables import read_table


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_published_json_parses_back_to_the_ticks(spark, odd):
    out = streams.publish_ticks_json(spark, odd)
    ticks = (read_table(spark, odd, "ticks").where(F.col("ts_ms").isNotNull())
             .dropDuplicates(["offset"]).collect())
    expected = {r.offset: (r.ticker, r.ticker, r.price, r.ts_ms) for r in ticks}
    got = {}
    for r in out.collect():
        value = json.loads(r.value)
        assert set(value) == {"ticker", "price", "ts_ms"}
        assert r.offset not in got
        got[r.offset] = (r.key, value["ticker"], value["price"], value["ts_ms"])
    assert got == expected


def test_published_series_parse_back_to_the_series(spark, odd):
    got = []
    for r in streams.publish_series_json(spark, odd).collect():
        value = json.loads(r.value)
        assert r.key == f"{value['tick']}_{value['ts']}"
        assert set(value) == {"tick", "ts", *(["price"] if r.topic.startswith("MOVING") else store.CANDLE_FIELDS)}
        got.append((r.topic, value["tick"], value["ts"], *[value.get(f) for f in ["low", "high", "open", "close", "intra_avg", "price"]]))
    assert same_rows(got, rows(market.all_series(spark, odd))) is None


def test_routed_series_read_back_by_name(spark, odd):
    first_count = jobs.route_series(spark, odd).count()
    again = jobs.route_series(spark, odd)
    defs = read_table(spark, odd, "series_defs")
    stored = store.present(store.valid_writes(read_table(spark, odd, "sink_records"), defs))
    expected = stored.select("series", "tick", "ts", *store.DOC_FIELDS)
    assert same_rows(rows(again.select(*expected.columns)), rows(expected)) is None
    assert first_count == again.count()
    path = f"{streams.job_folder(spark, 'route_series', odd)}/table"
    for name in ["STATS_1M", "MOVING_30M_AVG"]:
        one = jobs.read_routed(spark, path, name)
        assert same_rows(rows(one.select(*expected.columns)), rows(expected.where(F.col("series") == name))) is None
    dates = again.select("date", F.expr("date_from_unix_date(cast(floor(ts / 86400000) as int))").alias("d"))
    assert dates.where(F.col("date") != F.col("d")).count() == 0


def _all_series_over_bronze(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t}_stored AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    silver = reference_sql("bronze_to_silver_ticks").replace("FROM raw_quotes", "FROM raw_quotes_stored")
    con.execute(f"CREATE VIEW ticks AS {silver}")
    return con.execute(reference_sql("all_series")).fetchall()


def test_rebuild_from_bronze_equals_series_of_decoded_ticks(spark, odd):
    got = jobs.rebuild_serving_from_bronze(spark, odd)
    assert same_rows(rows(got), _all_series_over_bronze(odd)) is None


def test_continuous_job_equals_batch_rebuild(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    streamed = jobs.continuous_stats_job(spark, root)
    assert same_rows(rows(streamed), rows(jobs.rebuild_serving_from_bronze(spark, root))) is None
