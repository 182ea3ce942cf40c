"""Request arguments and point-in-time snapshots."""

import datetime as dt
import random

import pytest

from tickwise.functions.numbers import leading_int

T0 = dt.datetime(2025, 2, 3, 1, 0, tzinfo=dt.timezone.utc)


def test_leading_integer(spark):
    values = ["5", "", "0", "abc", " 5", "5.9", "60m", "-5", "500", "1e1", None, "+7", "99999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(leading_int("v").alias("x")).collect()]
    assert got == [5, None, 0, None, 5, 5, 60, -5, 500, 1, None, 7, 2147483647]


WRITES = ("seq long, series string, tick string, ts long, doc struct<low:double,high:double,open:double,close:double,"
          "intra_avg:double,price:double>, written_at timestamp")
REQUESTS = "request_id long, series string, tick string, requested_at timestamp, requested_ms long, cutoff_ms long"


def random_writes_and_requests(seed):
    """Keys labelled up to two days before or after their writes, a third of them deleted at times, and requests of two days."""
    rng = random.Random(seed)
    t = int(T0.timestamp() * 1000)
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    writes = []
    for seq in range(400):
        minute = seq * 7
        ts = t + (minute + rng.choice([-1, -3, -50, -2000, 0, 5, 100, 1500, 2500]) // 5 * 5) * 60000
        doc = None if rng.random() < 0.3 else (1.0, 2.0, 1.0, float(seq), 1.5, None)
        writes.append((seq, "STATS_1M", rng.choice("XY"), ts, doc, at(minute)))
    requests_ = []
    for i in range(60):
        minute = rng.randrange(2900)
        requests_.append((i, "STATS_1M", rng.choice("XYZ"), at(minute), t + minute * 60000, t + (minute - rng.choice([60, 120, 5, -90])) * 60000))
    return writes, requests_


def stored_at(writes, request):
    """ts -> close of the request's ticker at request time."""
    state = {}
    for _, _, tick, ts, doc, written_at in writes:
        if tick == request[2] and written_at <= request[3]:
            state[ts] = doc and doc[3]
    return {ts: close for ts, close in state.items() if close is not None}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small_requests_and_writes(spark):
    reqs = spark.sql("select id request_id, 'STATS_1M' series, 'X' tick, timestamp_seconds(id) requested_at, id * 1000 requested_ms, "
                     "id * 1000 - 3600000 cutoff_ms from range(10)")
    writes = spark.createDataFrame([(1, "STATS_1M", "X", 0, None, T0)], WRITES)
    return reqs, writes
