"""All served series from one pass over the clocked ticks.

Computing each of the seven series separately repeats the sort and window
that clock the ticks once per series. Here every clocked tick is read once:
it is copied into its four candle windows and into one moving-average pane,
a single aggregate (combined map-side) builds all candles and panes together,
and the panes are then spread into their 5, 15 and 30-minute windows. The
numbers are the same as computing each series on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import MEAN_PARTS, PRICE_SCALE, mean_price, price_sums
from tickwise.operators.averages import mean_of, window_sums
from tickwise.operators.clock import DAY_MS, MINUTE_MS

CANDLE_SERIES = {"STATS_1M": 1, "STATS_5M": 5, "STATS_30M": 30, "STATS_60M": 60}
AVERAGE_SERIES = {"MOVING_5M_AVG": 5, "MOVING_15M_AVG": 15, "MOVING_30M_AVG": 30}
SERIES_COLUMNS = ["series", "tick", "ts", "low", "high", "open", "close", "intra_avg", "price"]


def all_series(clocked: DataFrame, candle_grace_ms: int = DAY_MS, average_grace_ms: int = 0,
               stream_time: Column | None = None, scale: int = PRICE_SCALE,
               candle_series: dict[str, int] | None = None,
               average_series: dict[str, int] | None = None,
               ticks: int | None = None, mark: Column | None = None) -> DataFrame:
    """Candle and final moving-average series as one long table with a series column.

    ``candle_series`` and ``average_series`` choose series by name and minutes; an empty one leaves its kind out.
    ``ticks`` is the number of ticks, if known (see ``window_sums``). With ``mark``, a condition on ticks, a column ``marked``
    tells the candles that took such a tick; it is null for averages.
    """
    candle_series = CANDLE_SERIES if candle_series is None else candle_series
    average_series = AVERAGE_SERIES if average_series is None else average_series
    longest = max(average_series.values(), default=0)
    if stream_time is None:
        stream_time = clocked.agg(F.max("ts_ms")).scalar()

    minute = F.floor(F.col("ts_ms") / MINUTE_MS).cast("long")
    first_open = F.greatest(minute + 1, F.floor((F.col("clock_ms") - average_grace_ms) / MINUTE_MS).cast("long") + 1)
    copies = [
        F.when(F.coalesce(F.try_add(F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(n * MINUTE_MS)),
                                    F.lit(n * MINUTE_MS + candle_grace_ms)) > F.col("clock_ms"), F.lit(True)),
               F.struct(F.lit(name).alias("series"),
                        (F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(n * MINUTE_MS))).alias("k1"),
                        F.lit(0).cast("long").alias("k2")))
        for name, n in candle_series.items()
    ]
    if average_series:
        copies.append(F.when(first_open <= minute + longest,
                             F.struct(F.lit("").alias("series"), minute.alias("k1"), first_open.alias("k2"))))
    marks = [] if mark is None else ["marked"]
    fanned = (clocked
              .select("ticker", "offset", "price", *[mark.alias(m) for m in marks], F.explode(F.array(*copies)).alias("c"))
              .where(F.col("c").isNotNull())
              .select("ticker", "offset", "price", *marks, "c.*"))
    combined = fanned.groupBy("series", "ticker", "k1", "k2").agg(
        F.min("price").alias("low"), F.max("price").alias("high"),
        F.min_by("price", "offset").alias("open"), F.max_by("price", "offset").alias("close"),
        *price_sums("price", scale), *[F.max(m).alias(m) for m in marks])

    candles = combined.where(F.col("series") != "").select(
        "series", F.col("ticker").alias("tick"), F.col("k1").alias("ts"), "low", "high", "open", "close",
        mean_price(scale).alias("intra_avg"), F.lit(None).cast("double").alias("price"), *marks)
    if not average_series:
        return candles.select(*SERIES_COLUMNS, *marks)

    panes = combined.where(F.col("series") == "").select("ticker", F.col("k1").alias("m"), F.col("k2").alias("f"), *MEAN_PARTS)
    by_size = F.array(*[F.struct(F.lit(name).alias("series"), F.col(name).alias("of")) for name in average_series])
    averages = (window_sums(panes, average_series, stream_time, ticks)
                .select("ticker", "ts", F.explode(by_size).alias("window"))
                .select("window.series", F.col("ticker").alias("tick"), "ts", "window.of")
                .where(F.col("of.n").isNotNull())
                .select("series", "tick", "ts",
                        *[F.lit(None).cast("double").alias(c) for c in ["low", "high", "open", "close", "intra_avg"]],
                        mean_of("of", scale).alias("price"), *[F.lit(None).cast("boolean").alias(m) for m in marks]))
    if not candle_series:
        return averages.select(*SERIES_COLUMNS, *marks)
    return candles.unionByName(averages).select(*SERIES_COLUMNS, *marks)
