"""Live price updates from a stream of 1-minute candle writes.

A later update depends on few earlier writes of its ticker: the last one that
passed, and what happened to that candle since. Each micro-batch keeps them, at
most three writes per ticker, and runs the batch gate over the kept and the new
writes together. If a write arrives below its ticker's greatest ``seq``, the
ticker is replayed from all its landed writes, and what earlier batches put out
for it no longer counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import price_feed, store
from tickwise.streaming.state import (newest_generation, not_landed, read_batch, read_batches, read_generation,
                                      write_batch, write_generation)

UPDATE_SCHEMA = ("tick string, seq bigint, ts bigint, price double, prev_price double, "
                 "color string, direction string")
UPDATE_COLUMNS = [c.split()[0] for c in UPDATE_SCHEMA.split(", ")]
WRITE_SCHEMA = "seq bigint, series string, tick string, ts bigint, doc struct<close:double>"
ORDER_SCHEMA = "ticker string, max_seq bigint, since bigint"


def candle_writes(records: DataFrame, series: str = "STATS_1M") -> DataFrame:
    """Writes of one candle series with a full key; ``doc`` has the close, or is null for a tombstone."""
    doc = F.when(F.col("doc").isNotNull(), F.struct(F.col("doc.close").alias("close")))
    return (records.where((F.col("series") == series) & F.col("tick").isNotNull() & F.col("ts").isNotNull())
            .select("seq", "series", "tick", "ts", doc.alias("doc")))


def still_needed(writes: DataFrame, passing: DataFrame) -> DataFrame:
    """The writes that decide how the gate goes on for each ticker.

    They belong to the ticker's newest candle: its last passing change, the last tombstone since and the
    last write. Between two tombstones only the first change can fail to pass, so nothing else matters.
    """
    last = passing.groupBy("tick").agg(F.max("seq").alias("passed_seq"), F.max_by("ts", "seq").alias("ts"))
    row = F.struct(*writes.columns)
    kept = F.array(F.min_by(row, "seq"), F.max_by(row, F.when(F.col("doc").isNull(), F.col("seq"))), F.max_by(row, "seq"))
    return (writes.join(last, ["tick", "ts"]).where(F.col("seq") >= F.col("passed_seq"))
            .groupBy("tick").agg(F.array_distinct(F.array_compact(kept)).alias("kept"))
            .select(F.explode("kept").alias("w")).select("w.*"))


def process_batch(batch: DataFrame, batch_id: int, *, root: str) -> None:
    spark, log = batch.sparkSession, f"{root}/writes"
    batch = batch.persist()
    write_batch(not_landed(batch, read_batches(spark, log, WRITE_SCHEMA), batch_id, "seq"), log, batch_id)
    batch.unpersist()
    fresh = read_batch(spark, log, WRITE_SCHEMA, batch_id)
    order = read_generation(spark, f"{root}/state/order", batch_id - 1, ORDER_SCHEMA)
    kept = read_generation(spark, f"{root}/state/kept", batch_id - 1, WRITE_SCHEMA)

    late = fresh.join(order, fresh.tick == order.ticker).where("seq < max_seq").select("tick").distinct().persist()
    writes = fresh.unionByName(kept)
    if not late.isEmpty():
        landed = read_batches(spark, log, WRITE_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
        kept = kept.join(late, "tick", "left_anti")
        writes = writes.join(late, "tick", "left_anti").unionByName(landed.join(late, "tick", "left_semi"))
    width = store.seq_width(writes)
    gated = price_feed.gate(price_feed.candle_changes(writes, width), width)
    passing = price_feed.updates(gated, width).select(*UPDATE_COLUMNS).persist()
    write_batch(passing.join(kept, "seq", "left_anti").select(*UPDATE_COLUMNS), f"{root}/updates", batch_id)
    write_generation(still_needed(writes, passing), f"{root}/state/kept", batch_id)

    replayed = late.select(F.col("tick").alias("ticker"), F.lit(None).cast("long").alias("max_seq"), F.lit(batch_id).cast("long").alias("since"))
    seen = fresh.select(F.col("tick").alias("ticker"), F.col("seq").alias("max_seq"), F.lit(0).cast("long").alias("since"))
    write_generation(order.unionByName(seen).unionByName(replayed).groupBy("ticker")
                     .agg(F.max("max_seq").alias("max_seq"), F.max("since").alias("since")), f"{root}/state/order", batch_id)
    passing.unpersist()
    late.unpersist()


def start(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping live price updates and the gate's state under ``root``."""
    writer = (candle_writes(records).writeStream.foreachBatch(partial(process_batch, root=root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Every update so far."""
    replayed = newest_generation(spark, f"{root}/state/order", ORDER_SCHEMA).where("since > 0").select(F.col("ticker").alias("tick"), "since")
    return (read_batches(spark, f"{root}/updates", UPDATE_SCHEMA).join(replayed, "tick", "left")
            .where(F.col("since").isNull() | (F.col("batch_id") >= F.col("since"))).select(*UPDATE_COLUMNS))


def gate_state(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: its newest candle, whether that is deleted, and the price that the next update is compared with."""
    kept = newest_generation(spark, f"{root}/state/kept", WRITE_SCHEMA)
    return kept.groupBy("tick").agg(F.max("ts").alias("latest_ts"), F.max_by(F.col("doc").isNull(), F.col("seq")).alias("deleted"),
                                    F.min_by("doc.close", "seq").alias("prev_price"))
