"""Jobs that read silver ticks: candles, moving averages, lateness and latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import averages, candles, series, signals
from tickwise.operators.clock import DAY_MS, clocked_ticks, event_time_high, usable_ticks
from tickwise.operators.scan import chunk_width
from tickwise.sources.tables import read_table


def _clocked(spark: SparkSession, root: str) -> DataFrame:
    return clocked_ticks(read_table(spark, root, "ticks"))


def _moving_avg(spark: SparkSession, root: str, minutes: int) -> DataFrame:
    ticks = read_table(spark, root, "ticks")
    width = chunk_width(ticks.select("offset"), "offset")
    return averages.moving_average(clocked_ticks(ticks, width), minutes, stream_time=event_time_high(ticks), ticks=width.rows)


def candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """1-minute candles over the whole tick history, 24 hours of grace."""
    return candles.candles(_clocked(spark, root), 1)


def candles_5m(spark: SparkSession, root: str) -> DataFrame:
    """5-minute candles over the whole tick history, 24 hours of grace."""
    return candles.candles(_clocked(spark, root), 5)


def candles_30m(spark: SparkSession, root: str) -> DataFrame:
    """30-minute candles over the whole tick history, 24 hours of grace."""
    return candles.candles(_clocked(spark, root), 30)


def candles_60m(spark: SparkSession, root: str) -> DataFrame:
    """60-minute candles over the whole tick history, 24 hours of grace."""
    return candles.candles(_clocked(spark, root), 60)


def candles_1m_zero_grace(spark: SparkSession, root: str) -> DataFrame:
    """1-minute candles that drop a tick once its ticker's clock reached the window end."""
    return candles.candles(_clocked(spark, root), 1, grace_ms=0)


def late_tick_drops(spark: SparkSession, root: str) -> DataFrame:
    """Ticks each candle size drops for arriving beyond 24 hours of grace."""
    return candles.late_drops(_clocked(spark, root))


def candle_changes_1m(spark: SparkSession, root: str) -> DataFrame:
    """The 1-minute candle change stream replayed from the tick history."""
    ticks = read_table(spark, root, "ticks")
    width = chunk_width(ticks.select("offset"), "offset")
    return candles.candle_changes(clocked_ticks(ticks, width), 1, width=width)


def moving_avg_5m(spark: SparkSession, root: str) -> DataFrame:
    """Final 5-minute moving averages, zero grace."""
    return _moving_avg(spark, root, 5)


def moving_avg_15m(spark: SparkSession, root: str) -> DataFrame:
    """Final 15-minute moving averages, zero grace."""
    return _moving_avg(spark, root, 15)


def moving_avg_30m(spark: SparkSession, root: str) -> DataFrame:
    """Final 30-minute moving averages, zero grace."""
    return _moving_avg(spark, root, 30)


def moving_avg_5m_all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every 5-minute moving-average window, 24 hours of grace, closed or not."""
    ticks = read_table(spark, root, "ticks")
    width = chunk_width(ticks.select("offset"), "offset")
    return averages.moving_average_all_windows(clocked_ticks(ticks, width), 5, ticks=width.rows)


def latest_price_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's close, by arrival, of its newest 1-minute window."""
    return candles.latest_close(_clocked(spark, root))


def series_from_clocked(clocked: DataFrame, candle_grace_ms: int = DAY_MS, average_grace_ms: int = 0,
                        stream_time=None, ticks: int | None = None) -> DataFrame:
    """The four candle series and three final average series as one long table, in one pass."""
    return series.all_series(clocked, candle_grace_ms, average_grace_ms, stream_time, ticks=ticks)


def all_series(spark: SparkSession, root: str) -> DataFrame:
    """All seven served series computed from ticks, with a series column."""
    ticks = read_table(spark, root, "ticks")
    width = chunk_width(ticks.select("offset"), "offset")
    return series_from_clocked(clocked_ticks(ticks, width), stream_time=event_time_high(ticks), ticks=width.rows)


def candle_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Candles of all sizes that late ticks changed after their window had closed."""
    return signals.restatements(_clocked(spark, root))


def average_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Where the 5-minute moving average crosses the 30-minute one."""
    ticks = read_table(spark, root, "ticks")
    width = chunk_width(usable_ticks(ticks).select("ts_ms"), "ts_ms")
    return signals.crossovers(clocked_ticks(ticks), 5, 30, event_time_high(ticks), width, width.rows)
