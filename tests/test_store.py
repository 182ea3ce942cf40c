"""Keyed writes: whole-row replacement, tombstones, the change feed, snapshots and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import store

T0 = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
SCHEMA = ("seq long, batch_id long, series string, tick string, ts long, "
          "doc struct<low:double,high:double,open:double,close:double,intra_avg:double,price:double>, "
          "written_at timestamp")


def doc(price):
    return None if price is None else (None, None, None, None, None, price)


def rows():
    # (seq, key, price); None price is a tombstone
    plan = [(1, "A", 1.0), (2, "A", 2.0), (3, "B", 3.0), (4, "B", None), (5, "B", 4.0), (6, "A", None),
            (7, "C", None)]
    return [(s, 1, "MOVING_5M_AVG", k, 0, doc(p), T0 + dt.timedelta(seconds=s)) for s, k, p in plan]


@pytest.fixture(scope="module")
def writes(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def defs(spark):
    return spark.createDataFrame([("MOVING_5M_AVG",), ("STATS_1M",)], "series string")


def test_ops_and_final_table(writes, defs):
    valid = store.valid_writes(writes, defs)
    ops = {r.seq: r.op for r in store.change_feed(valid, width=2).collect()}
    assert ops == {1: "insert", 2: "replace", 3: "insert", 4: "delete", 5: "insert", 6: "delete"}
    table = store.present(valid).collect()
    assert [(r.tick, r.price) for r in table] == [("B", 4.0)]


def test_applying_a_batch_twice_changes_nothing(spark, writes, defs):
    twice = writes.unionByName(writes)
    once_rows = sorted(map(tuple, store.state(store.valid_writes(writes, defs)).collect()))
    twice_rows = sorted(map(tuple, store.state(store.valid_writes(twice, defs)).collect()))
    assert once_rows == twice_rows
    feed_once = sorted(map(tuple, store.change_feed(store.valid_writes(writes, defs), 3).collect()))
    feed_twice = sorted(map(tuple, store.change_feed(store.valid_writes(twice, defs), 3).collect()))
    assert feed_once == feed_twice


def test_tombstones(writes, defs):
    got = {r.seq: (r.removed_seq, r.final) for r in store.tombstones(store.valid_writes(writes, defs), 2).collect()}
    assert got == {4: (3, False), 6: (2, True), 7: (None, True)}


def test_snapshot_as_of(writes, defs):
    at = T0 + dt.timedelta(seconds=4)
    snap = store.present(store.as_of(store.valid_writes(writes, defs), at)).collect()
    assert sorted((r.tick, r.last_seq, r.price) for r in snap) == [("A", 2, 2.0)]


def test_dead_letters(spark, defs):
    bad = spark.createDataFrame([
        (1, 1, "stats_1m", "A", 0, doc(1.0), T0),
        (2, 1, "STATS_1M", None, 0, doc(1.0), T0),
        (3, 1, "STATS_1M", "A", None, None, T0),
        (4, 1, "STATS_1M", "A", 0, None, T0),
        (1, 1, "stats_1m", "A", 0, doc(1.0), T0),
    ], SCHEMA)
    got = {r.seq: r.error for r in store.dead_letters(bad, defs).collect()}
    assert got == {1: "unknown series", 2: "null key", 3: "null key"}


def test_keyed_documents(writes, defs):
    d = store.keyed_documents(store.valid_writes(writes, defs)).where(F.col("seq") == 4).first()
    assert d._id.tick == "B" and d._id.ts == 0 and d.tombstone and d.price is None
