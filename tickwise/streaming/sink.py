"""The serving sink as a stream: keyed whole-row upserts with a change feed.

Bad writes are dead-lettered with a reason. Good ones go to state that Spark
keeps: it knows the last writes of each key, so a copy is recognised and every
new write labelled insert, replace or delete without a look at earlier batches.
A series' keys of the same ticker and six hours share one state, as reaching a
state costs far more than a write does. The labelled writes are appended to a
log, which is both the change feed, for readers who follow it, and the store: a
table is the last write of each key.

A write that comes after later ones of its key takes its place among them. If
that changes the label of the next one, that one is appended again; the newest
label of a ``seq`` counts.

Every ``compact_every`` batches the log is folded into a snapshot with the last
write of each key (tombstones included); the tables are read from the newest
snapshot and the log written after it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickwise.operators import store
from tickwise.session import keyed_state
from tickwise.streaming.state import latest_snapshot, read_batches, write_once

DOC = "struct<low:double,high:double,open:double,close:double,intra_avg:double,price:double>"
LOG_SCHEMA = f"seq bigint, series string, tick string, ts bigint, doc {DOC}, written_at timestamp, op string"
LOG_COLUMNS = ["seq", *store.KEY, "doc", "written_at", "op"]
# As in the log, with the time in microseconds and the document as JSON: labelling needn't look into documents, and a state
# takes plain values much faster than nested ones.
STATE_SCHEMA = "ts bigint, seq bigint, doc string, written_us bigint, op string"
DEAD_LETTER_SCHEMA = "seq bigint, series string, tick string, ts bigint, error string"
# Keys whose ts lie in the same span share a state.
BLOCK_MS = 6 * 60 * 60 * 1000
# Writes of a key that its state keeps. One that comes after so many later ones changes nothing.
WRITES_KEPT = 1000


def relabelled(known: list[tuple], arrived: list[tuple], kept: int = WRITES_KEPT) -> tuple[list[tuple], list[tuple]]:
    """(new state, writes to append) of one key, as (seq, doc, time, op) in seq order.

    ``known`` is the state so far. op is null for a tombstone of an absent key.
    """
    full = len(known) >= kept
    seen = {write[0] for write in known}
    new = {write[0]: write for write in arrived if write[0] not in seen and not (full and write[0] < known[0][0])}
    if not new:
        return known, []
    present = full and known[0][3] in ("replace", "delete")
    writes, changed = [], []
    for seq, doc, written, op in sorted([*known, *new.values()], key=lambda write: write[0]):
        label = ("replace" if present else "insert") if doc is not None else "delete" if present else None
        present = doc is not None
        writes.append((seq, doc, written, label))
        if seq in new or label != op:
            changed.append(writes[-1])
    return writes[-kept:], changed


Labelled = Row("series", "tick", "ts", "seq", "doc", "written_us", "op")


class LabelWrites(StatefulProcessor):
    """Labels the writes of each key by what the key's writes before them left; a group is a block of one ticker's keys."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.writes = handle.getListState("writes", STATE_SCHEMA)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known, arrived = defaultdict(list), defaultdict(list)
        for ts, *write in self.writes.get():
            known[ts].append(tuple(write))
        for r in rows:
            arrived[r.ts].append((r.seq, r.doc, r.written_us, None))
        series, tick, _ = key
        added, only_added = [], True
        for ts, writes in arrived.items():
            state, changed = relabelled(known[ts], writes)
            only_added &= state == known[ts] + changed
            known[ts] = state
            added += [(ts, *write) for write in changed]
        if added and only_added:
            self.writes.appendList(added)
        elif added:
            self.writes.put([(ts, *write) for ts, state in known.items() for write in state])
        for write in added:
            yield Labelled(series, tick, *write)

    def close(self) -> None:
        pass


def log(spark: SparkSession, root: str) -> DataFrame:
    """Every applied write with its micro-batch."""
    return read_batches(spark, f"{root}/log", LOG_SCHEMA)


def last_writes(spark: SparkSession, root: str, before_batch: int = 2 ** 62) -> DataFrame:
    """Per key, the last write among batches below ``before_batch`` (tombstones included)."""
    upto = latest_snapshot(spark, f"{root}/compacted", before_batch)
    rows = log(spark, root).where(F.col("batch_id") < before_batch).select("batch_id", "seq", *store.KEY, "doc", "written_at")
    if upto is not None:
        snapshot = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/compacted/upto={upto}")
        rows = rows.where(F.col("batch_id") > upto).drop("batch_id").unionByName(snapshot.drop("op"))
    return (rows.groupBy(*store.KEY)
            .agg(F.max_by(F.struct("seq", "doc", "written_at"), "seq").alias("_l"))
            .select(*store.KEY, "_l.*"))


def compact(spark: SparkSession, root: str, upto_batch: int) -> None:
    """Fold the log up to ``upto_batch`` into a snapshot of each key's last write."""
    last_writes(spark, root, upto_batch + 1).write.mode("overwrite").parquet(f"{root}/compacted/upto={upto_batch}")


def process_batch(batch: DataFrame, batch_id: int, *, root: str, compact_every: int | None = None) -> None:
    batch = batch.persist()
    write_once(batch.where("error is not null").select("seq", *store.KEY, "error"), f"{root}/dead_letters", batch_id)
    write_once(batch.where("error is null").select(*LOG_COLUMNS), f"{root}/log", batch_id)
    batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(batch.sparkSession, root, batch_id)


def start(records: DataFrame, series_defs: DataFrame, root: str, checkpoint: str,
          available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Start applying a stream of keyed writes to the serving store under ``root``."""
    checked = store.with_validity(records, series_defs)
    good = checked.where("error is null").select("seq", *store.KEY, F.to_json("doc").alias("doc"), F.unix_micros("written_at").alias("written_us"))
    blocks = good.withColumn("block", F.floor(F.col("ts") / BLOCK_MS)).groupBy("series", "tick", "block")
    labelled = blocks.transformWithState(LabelWrites(), f"series string, tick string, {STATE_SCHEMA}", "Append", "None") \
        .withColumn("doc", F.from_json("doc", DOC)).withColumn("written_at", F.timestamp_micros("written_us")).select(*LOG_COLUMNS)
    both = labelled.unionByName(checked.where("error is not null").select("seq", *store.KEY, "error"), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(partial(process_batch, root=root, compact_every=compact_every)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with keyed_state(records.sparkSession):
        return writer.start()


def follow(spark: SparkSession, root: str) -> DataFrame:
    """The change feed as a stream: every write that changes the store, with its label, as it is applied."""
    return spark.readStream.schema(f"{LOG_SCHEMA}, batch_id bigint").parquet(f"{root}/log").where("op is not null").drop("batch_id")


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The change feed so far: every write that changes the store, labelled insert, replace or delete."""
    newest = log(spark, root).groupBy("seq").agg(F.max_by(F.struct(*LOG_COLUMNS[1:]), "batch_id").alias("_w")).select("seq", "_w.*")
    return newest.where("op is not null").select("seq", *store.KEY, "op", *store.doc_columns())


def tables(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    """The stored rows (all series, or one by name): last write per key, tombstoned keys absent."""
    last = last_writes(spark, root)
    if series is not None:
        last = last.where(F.col("series") == series)
    return (last.where(F.col("doc").isNotNull())
            .select("series", "tick", "ts", *store.doc_columns()))


def compacted(spark: SparkSession, root: str) -> DataFrame:
    """One row per key ever written: its last write's seq and fields, and whether that deleted the key."""
    return last_writes(spark, root).select(*store.KEY, F.col("seq").alias("last_seq"), F.col("doc").isNull().alias("deleted"),
                                           *store.doc_columns())


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return store.one_per_seq(read_batches(spark, f"{root}/dead_letters", DEAD_LETTER_SCHEMA)).drop("batch_id")
