"""The polled quote source lands one bronze row per enabled feed and due round."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tickwise.sources.quote_feed import ROUND_SHIFT, PollPartition, QuoteFeedStreamReader, normalize_url
from tickwise.streaming import ingest


def _feeds(spark, scratch):
    # Made-up endpoints and quote bodies for the test, served from local files.
    os.makedirs(f"{scratch}/endpoints", exist_ok=True)
    bodies = {
        1: {"bid": 1.0, "ask": 1.2, "last": 1.1, "volume": {"AAA": 3, "USD": 3.3, "timestamp": 1700000000000}},
        2: {"bid": 5.0, "ask": 5.5, "last": "5.25", "volume": {"BBB": 1, "USD": 5.25, "timestamp": 1700000000500}},
        3: {"last": 9.0, "volume": {"timestamp": 1700000001000}},
    }
    for fid, body in bodies.items():
        with open(f"{scratch}/endpoints/q{fid}.json", "w") as f:
            f.write(json.dumps(body))
    url = f"FILE://{scratch}/endpoints/q{{}}.json  "
    added = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (11, "AAA-USD", "north", url.format(1), None, True, added, None),
        (12, "BBB-USD", "north", url.format(2), 2000, True, added, None),
        (13, "BBB-USD", "north", url.format(2), 1000, True, added, "registered twice"),
        (14, "CCC-USD", "south", url.format(3), 1000, False, added, None),
        (16, "AAA-USD", "south", url.format(1), 1000, None, added, "nobody has enabled it"),
        (15, "DDD-USD", "south", f"file://{scratch}/endpoints/missing.json", 1000, True, added, None),
    ]
    df = spark.createDataFrame(rows, "feed_id long, ticker string, venue string, url string, poll_ms int, "
                                     "enabled boolean, added_at timestamp, note string")
    df.write.mode("overwrite").parquet(f"{scratch}/feeds.parquet")
    return f"{scratch}/feeds.parquet"


def test_normalize_url():
    assert normalize_url(" HTTPS://API.Example/v1/Ticker/AbC ") == "https://api.example/v1/Ticker/AbC"


def test_batch_poll_of_fixed_rounds(spark, scratch):
    landed = ingest.poll_rounds(spark, _feeds(spark, scratch), first_round=10, rounds=4, buckets=3).collect()
    per_feed = {}
    for r in landed:
        per_feed.setdefault(r.feed_id, []).append(r.offset // ROUND_SHIFT)
    assert sorted(per_feed) == [11, 12, 13, 15]
    assert sorted(per_feed[11]) == [10, 11, 12, 13]
    assert sorted(per_feed[12]) == [10, 12]
    assert {r.value for r in landed if r.feed_id == 15} == {None}
    assert json.loads(next(r.value for r in landed if r.feed_id == 12))["last"] == "5.25"
    assert len({r.offset for r in landed}) == len(landed)


def test_stream_asks_each_feed_once_after_a_stop(spark, scratch):
    reader = QuoteFeedStreamReader({"feeds": _feeds(spark, scratch), "interval_ms": "1000", "buckets": "1"})
    landed = list(reader.read(PollPartition(0, 1000, 4600)))
    assert [(r[1], r[0] // ROUND_SHIFT) for r in sorted(landed, key=lambda r: r[1])] == [(11, 4599), (12, 4598), (13, 4599), (15, 4599)]


def test_stream_lands_rounds_as_they_fall_due(spark, scratch):
    feeds = _feeds(spark, scratch)
    query = ingest.start(spark, feeds, f"{scratch}/bronze", f"{scratch}/ck", interval_ms=500, buckets=2)
    try:
        deadline = time.time() + 180
        while time.time() < deadline:
            time.sleep(1)
            assert query.exception() is None, query.exception()
            if os.path.exists(f"{scratch}/bronze") and any(
                    n.endswith(".parquet") for n in os.listdir(f"{scratch}/bronze")):
                # Files that the stream hasn't committed yet have no schema to infer.
                if spark.read.schema("offset long").parquet(f"{scratch}/bronze").select("offset").distinct().count() >= 4:
                    break
    finally:
        query.stop()
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.count() >= 4
    assert bronze.count() == bronze.select("offset").distinct().count()
    assert {r.ticker for r in bronze.select("ticker").distinct().collect()} <= {"AAA-USD", "BBB-USD", "DDD-USD"}
    assert bronze.where(F.col("ticker") == "AAA-USD").where(F.col("value").isNull()).count() == 0
