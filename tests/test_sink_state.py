"""Labels that a key's state gives its writes, channels that follow the feed, and backfills by the newest label."""

import itertools
import os
import time

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from tests.compare import duckdb_rows, same_rows
from tickwise.operators import store
from tickwise.plans import reference_sql, serving
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import channels, sink

# Made-up writes of one key: a doc or a tombstone.
WRITES = [(1, "a", None, None), (2, None, None, None), (3, None, None, None), (4, "b", None, None), (5, "c", None, None)]
LABELS = {1: "insert", 2: "delete", 3: None, 4: "insert", 5: "replace"}


def test_every_order_of_arrival_ends_with_the_same_labels():
    for order in itertools.permutations(WRITES):
        state, newest = [], {}
        for write in [*order, order[0]]:
            state, changed = sink.relabelled(state, [write])
            newest.update({w[0]: w[3] for w in changed})
        assert newest == LABELS and [w[0] for w in state] == [1, 2, 3, 4, 5]


def test_a_full_state_remembers_whether_the_key_was_present():
    state, _ = sink.relabelled([], WRITES, kept=2)
    assert [w[0] for w in state] == [4, 5]
    assert sink.relabelled(state, [(3, "late", None, None)], kept=2) == (state, [])
    assert sink.relabelled(state, [(6, None, None, None)], kept=2)[1] == [(6, None, None, "delete")]


class Stored:
    """State of one group, counting how often it is reached."""

    def __init__(self):
        self.rows, self.reached = [], []

    def getListState(self, name, schema):
        return self

    def get(self):
        self.reached.append("get")
        return iter([(ts, seq, doc and Row(**dict(zip(store.DOC_FIELDS, doc))), *rest) for ts, seq, doc, *rest in self.rows])

    def appendList(self, rows):
        self.reached.append("append")
        self.rows = [*self.rows, *rows]

    def put(self, rows):
        self.reached.append("put")
        self.rows = list(rows)


def test_keys_of_a_block_share_one_state():
    doc = Row(low=1.0, high=2.0, open=1.0, close=2.0, intra_avg=1.5, price=None)
    stored, labels = Stored(), sink.LabelWrites()
    labels.init(stored)

    def applied(*writes):
        rows = [Row(seq=seq, series="S", tick="A", ts=ts, doc=of, written_us=seq) for seq, ts, of in writes]
        return {(r.ts, r.seq): r.op for r in labels.handleInputRows(("S", "A", 0), iter(rows), None)}

    assert applied(*[(ts + 1, ts, doc) for ts in range(100)]) == {(ts, ts + 1): "insert" for ts in range(100)}
    assert applied((201, 7, None), (202, 8, doc), (1, 0, doc)) == {(7, 201): "delete", (8, 202): "replace"}
    assert stored.reached == ["get", "append"] * 2
    assert applied((150, 7, None)) == {(7, 150): "delete", (7, 201): None}
    assert stored.reached[4:] == ["get", "put"] and len(stored.rows) == 103


def test_state_holds_plain_values_and_documents_come_back_exactly(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Made-up documents with numbers at the edges of a double, and one without any.
    docs = [(0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, float("inf"), None), (1e-7, 123456789.12345678, float("nan"), 1 / 3, 1e23, -1e16), (None,) * 6]
    rows = [(seq, 1, "STATS_1M", "A", seq, doc, None) for seq, doc in enumerate(docs)]
    spark.createDataFrame(rows, read_table(spark, root, "sink_records").schema).write.parquet(f"{scratch}/sink_records.parquet")
    sink.start(stream_table(spark, scratch, "sink_records"), read_table(spark, root, "series_defs"), f"{scratch}/s", f"{scratch}/s/ck").awaitTermination()
    got = sink.tables(spark, f"{scratch}/s").orderBy("ts").select(*store.DOC_FIELDS).collect()
    assert [repr(tuple(r)) for r in got] == [repr(doc) for doc in docs]
    assert not any(hasattr(field.dataType, "fields") for field in StructType.fromDDL(sink.STATE_SCHEMA))


def test_channels_follow_the_feed_over_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    records, defs = read_table(spark, root, "sink_records"), read_table(spark, root, "series_defs")
    middle = records.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (records.where(records.seq <= middle), records.where(records.seq > middle), records.where(records.seq <= middle)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/sink_records.parquet")
        time.sleep(0.05)
        for query in (lambda: sink.start(stream_table(spark, scratch, "sink_records", 1), defs, f"{scratch}/s", f"{scratch}/s/ck"),
                      lambda: channels.start(spark, defs, f"{scratch}/s", f"{scratch}/m", f"{scratch}/mck")):
            running = query()
            running.awaitTermination()
            assert running.exception() is None
    got = [tuple(r) for r in channels.sent(spark, f"{scratch}/m").collect()]
    assert same_rows(got, duckdb_rows(reference_sql("live_channels_job"), root)[1]) is None


@pytest.mark.parametrize("job, series", [(serving.candle_backfill, "STATS_5M"), (serving.average_backfill, "MOVING_5M_AVG")])
def test_backfill_reaches_back_from_the_newest_present_label(spark, scratch, job, series):
    # Made-up writes: the newest key was deleted, and one label lies just outside the two hours.
    hour, schema = 3_600_000, read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "sink_records").schema
    doc = (1.0, 2.0, 1.0, 2.0, 1.5, 3.0)
    plan = [(1, "A", 0, doc), (2, "A", hour, doc), (3, "B", 3 * hour, doc), (4, "A", 3 * hour - 1, doc), (5, "A", 9 * hour, doc), (6, "A", 9 * hour, None), (7, "B", hour - 1, doc)]
    rows = [{"seq": seq, "batch_id": 1, "series": series, "tick": tick, "ts": ts, "doc": of, "written_at": None} for seq, tick, ts, of in plan]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/sink_records.parquet")
    assert {r.id for r in job(spark, scratch).collect()} == {f"A_{hour}", f"B_{3 * hour}", f"A_{3 * hour - 1}"}
