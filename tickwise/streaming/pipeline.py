"""The whole continuous job: bronze quotes to the seven served series.

One query reads bronze records. Each micro-batch decodes them once into silver
ticks (and dead letters), then brings the four candle and three average series
up to date with the new ticks, in one keyed store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import decode
from tickwise.operators.clock import DAY_MS
from tickwise.streaming import live_series, silver
from tickwise.streaming.state import read_batch


def process_batch(batch: DataFrame, batch_id: int, *, root: str, candle_grace_ms: int = DAY_MS,
                  compact_every: int | None = None) -> None:
    silver.process_batch(batch, batch_id, root=f"{root}/bronze")
    fresh = read_batch(batch.sparkSession, f"{root}/bronze/{silver.GOOD}", silver.TICK_SCHEMA, batch_id)
    live_series.process_batch(fresh, batch_id, root=root, kept=live_series.SeriesSet(grace_ms=candle_grace_ms), compact_every=compact_every)


def start(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True,
          compact_every: int | None = 100) -> StreamingQuery:
    """Start the continuous job over a bronze stream, keeping everything under ``root``."""
    writer = (decode.classify(raw).writeStream
              .foreachBatch(partial(process_batch, root=root, compact_every=compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close(spark: SparkSession, root: str) -> None:
    """Store the last averages of quiet tickers once the stream is drained."""
    live_series.close(spark, root, live_series.SeriesSet())


def serving_store(spark: SparkSession, root: str) -> DataFrame:
    """All seven served series as one table: series, tick, ts and the six document fields."""
    return live_series.stored(spark, root)
