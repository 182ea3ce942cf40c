"""Ticks as the windowed queries see them: one row per offset, with an arrival clock.

A tick's clock is the greatest event time its ticker has shown up to and
including the tick's arrival (its offset). Lateness rules compare a window's
end with this clock, which is what a per-ticker stream clock would have read
when the tick arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.scan import Chunking, Scan, chunk_width, prefix_scan

DAY_MS = 24 * 60 * 60 * 1000
MINUTE_MS = 60 * 1000


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a price and an event time (copies sharing an offset still included)."""
    return (ticks.select("offset", "ticker", "price", "ts_ms")
            .where(F.col("price").isNotNull() & F.col("ts_ms").isNotNull() & F.col("offset").isNotNull()))


def with_clock(ticks: DataFrame, width: int | Chunking | None = None, with_copies: DataFrame | None = None) -> DataFrame:
    """One row per offset with ``clock_ms``: the ticker's greatest ``ts_ms`` over offsets up to this one.

    Rows sharing an offset are copies of one tick; the first is kept, inside
    the same shuffle and window that compute the clock. ``width`` sets the
    scan chunks; by default they are sized from the input. ``with_copies`` is
    the input of the shuffle that removed copies from ``ticks``, if there was one.
    """
    if width is None:
        width = chunk_width(ticks.select("offset"), "offset")
    return prefix_scan(ticks, ["ticker"], "offset",
                       [Scan("clock_ms", F.col("ts_ms"), "max")], width, drop_repeats=True, with_copies=with_copies)


def one_per_offset(ticks: DataFrame) -> DataFrame:
    """One row per offset. The map-side partial aggregate collapses copies before any
    shuffle, so even a record delivered millions of times costs one row per task."""
    return ticks.dropDuplicates(["offset"])


def clocked_ticks(ticks: DataFrame, width: int | Chunking | None = None) -> DataFrame:
    """Usable ticks of a raw ``ticks`` table, one per offset, each with its arrival clock."""
    if width is None:
        width = chunk_width(ticks.select("offset"), "offset")
    return with_clock(one_per_offset(usable_ticks(ticks)), width, with_copies=usable_ticks(ticks))


def event_time_high(ticks: DataFrame):
    """The greatest event time among usable ticks, as a scalar subquery over a plain scan."""
    return usable_ticks(ticks).agg(F.max("ts_ms")).scalar()


def window_start(ts_ms: str, size_ms: int):
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``."""
    return F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
