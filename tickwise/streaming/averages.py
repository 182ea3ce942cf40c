"""A final moving average of one size from a tick stream, each window written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.numbers import PRICE_SCALE
from tickwise.operators.averages import AVERAGE_COLUMNS
from tickwise.streaming import live_series


def of_size(minutes: int, scale: int = PRICE_SCALE) -> live_series.SeriesSet:
    return live_series.SeriesSet({}, {f"MOVING_{minutes}M_AVG": minutes}, scale=scale)


def start(ticks: DataFrame, root: str, checkpoint: str, minutes: int, available_now: bool = True,
          scale: int = PRICE_SCALE) -> StreamingQuery:
    """Start writing final ``minutes`` moving averages from a tick stream under ``root``."""
    return live_series.start(ticks, root, checkpoint, of_size(minutes, scale), available_now)


def close(spark: SparkSession, root: str, minutes: int, scale: int = PRICE_SCALE) -> None:
    """Write the last windows of quiet tickers once the stream is drained."""
    live_series.close(spark, root, of_size(minutes, scale))


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Every window written so far: tick, ts (window end), price."""
    return live_series.stored(spark, root).select(*AVERAGE_COLUMNS)
