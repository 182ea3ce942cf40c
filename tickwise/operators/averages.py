"""Moving averages over hopping windows, one point a minute, labelled by window end.

For every whole minute ``e`` the window is ``[e - size, e)``. A tick counts in
window ``e`` while ``e + grace`` is still ahead of its ticker's arrival clock,
so a late tick skips the windows that had already closed when it arrived but
still counts in later ones.

Rather than copy every tick into ``size`` windows, ticks are first summed into
panes keyed by (ticker, minute, first window the tick counts in). Each pane is
then copied into its windows and the copies summed (Li et al., "No Pane, No
Gain", SIGMOD Record 2005). Sums are exact integers of scaled prices, so the
pane route gives the same numbers as summing ticks directly.

Panes are shuffled by ticker and block of window ends before they are copied,
so all panes of a window are in one task: the copies are summed where they are
made, for all sizes at once, and never shuffled. The number of ticks sets the
number of tasks, so that a task holds a bounded number of windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import MEAN_PARTS, PRICE_SCALE, combined_sums, mean_price, price_sums
from tickwise.operators.clock import DAY_MS, MINUTE_MS

AVERAGE_COLUMNS = ["tick", "ts", "price"]

# Window ends that are summed together. A pane is shuffled once for each block that its windows lie in.
BLOCK_MINUTES = 240
# Copies of panes that one task sums at most, if blocks are spread evenly.
COPIES_PER_TASK = 4_000_000


def _block(minute: Column) -> Column:
    return F.floor(minute / BLOCK_MINUTES).cast("long")


def panes(clocked: DataFrame, longest: int, grace_ms: int = 0, scale: int = PRICE_SCALE) -> DataFrame:
    """Mean parts per ticker, minute ``m`` and first window end ``f`` (in minutes) that the ticks count in."""
    minute = F.floor(F.col("ts_ms") / MINUTE_MS).cast("long")
    # first whole minute e with e * 60000 + grace > clock
    first_open = F.floor((F.col("clock_ms") - grace_ms) / MINUTE_MS).cast("long") + 1
    return (clocked
            .select("ticker", minute.alias("m"), "price", "clock_ms")
            .select("ticker", "m", F.greatest(F.col("m") + 1, first_open).alias("f"), "price")
            .where(F.col("f") <= F.col("m") + longest)
            .groupBy("ticker", "m", "f")
            .agg(*price_sums("price", scale)))


def window_sums(panes: DataFrame, sizes: dict[str, int], stream_time: Column | None = None, ticks: int | None = None) -> DataFrame:
    """Per ticker and window end ``ts``: a struct of mean parts for each size, by name; its ``n`` is null if no tick counts.

    With ``stream_time``, only windows that end by then. ``ticks`` is the number of ticks in the panes, if known: adaptive
    execution, which sizes the tasks otherwise, sees the panes but not their copies.
    """
    tasks = [] if ticks is None else [max(1, math.ceil(ticks * max(sizes.values()) / COPIES_PER_TASK))]
    last = F.col("m") + max(sizes.values())
    first_end = F.col("block") * BLOCK_MINUTES
    ends = F.sequence(F.greatest("f", first_end), F.least(last, first_end + (BLOCK_MINUTES - 1)))
    copies = (panes.where(F.col("f") <= last)
              .withColumn("block", F.explode(F.sequence(_block(F.col("f")), _block(last))))
              .repartition(*tasks, "ticker", "block")
              .select("ticker", "block", "m", *MEAN_PARTS, F.explode(ends).alias("e")))
    ts = F.try_multiply(F.col("e"), F.lit(MINUTE_MS))
    if stream_time is not None:
        copies = copies.where(ts <= stream_time)
    sums = copies.groupBy("ticker", "block", "e").agg(
        *[part for name, minutes in sizes.items() for part in combined_sums(F.col("e") <= F.col("m") + minutes, f"{name}_")])
    return sums.select("ticker", ts.alias("ts"), *[F.struct(*[F.col(f"{name}_{part}").alias(part) for part in MEAN_PARTS]).alias(name) for name in sizes])


def mean_of(name: str, scale: int = PRICE_SCALE) -> Column:
    """The mean price of one size of ``window_sums``."""
    return mean_price(scale, *[f"{name}.{part}" for part in MEAN_PARTS])


def moving_average(clocked: DataFrame, minutes: int, grace_ms: int = 0, final_only: bool = True,
                   scale: int = PRICE_SCALE, stream_time: Column | None = None, ticks: int | None = None) -> DataFrame:
    """Mean price per ticker and window end, every tick weighted equally.

    With ``final_only`` a window is reported only once the table's event time
    has reached its end (``e <= max(ts_ms)``), as an append-mode stream would.
    Pass ``stream_time`` (for example ``clock.event_time_high(ticks)``) to read
    that maximum from a plain scan instead of from the clocked ticks, and their
    number as ``ticks`` to bound the memory of a task.
    """
    if not final_only:
        stream_time = None
    elif stream_time is None:
        stream_time = clocked.agg(F.max("ts_ms")).scalar()
    sums = window_sums(panes(clocked, minutes, grace_ms, scale), {"window": minutes}, stream_time, ticks)
    return sums.select(F.col("ticker").alias("tick"), "ts", mean_of("window", scale).alias("price"))


def moving_average_all_windows(clocked: DataFrame, minutes: int, grace_ms: int = DAY_MS,
                               scale: int = PRICE_SCALE, ticks: int | None = None) -> DataFrame:
    """Every window with a counted tick, closed or not."""
    return moving_average(clocked, minutes, grace_ms, final_only=False, scale=scale, ticks=ticks)
