"""An updating candle table of one size from a tick stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.numbers import PRICE_SCALE
from tickwise.operators.candles import CANDLE_COLUMNS
from tickwise.operators.clock import DAY_MS
from tickwise.streaming import live_series
from tickwise.streaming.state import read_batches


def of_size(minutes: int, grace_ms: int = DAY_MS, scale: int = PRICE_SCALE) -> live_series.SeriesSet:
    return live_series.SeriesSet({f"STATS_{minutes}M": minutes}, {}, grace_ms, scale)


def process_batch(batch: DataFrame, batch_id: int, *, minutes: int, grace_ms: int, root: str,
                  scale: int = PRICE_SCALE, compact_every: int | None = None) -> None:
    live_series.process_batch(batch, batch_id, root=root, kept=of_size(minutes, grace_ms, scale), compact_every=compact_every)


def start(ticks: DataFrame, root: str, checkpoint: str, minutes: int, grace_ms: int = DAY_MS,
          available_now: bool = True, scale: int = PRICE_SCALE, compact_every: int | None = 100) -> StreamingQuery:
    """Start maintaining ``minutes`` candles from a tick stream under ``root``."""
    return live_series.start(ticks, root, checkpoint, of_size(minutes, grace_ms, scale), available_now, compact_every)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Every candle change with its micro-batch; ``gone`` marks a candle that lost all its ticks."""
    return read_batches(spark, f"{root}/store", live_series.ROW_SCHEMA).select(*CANDLE_COLUMNS, "gone", "batch_id")


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The candle table: per key, the latest change."""
    return live_series.stored(spark, root).select(*CANDLE_COLUMNS)
