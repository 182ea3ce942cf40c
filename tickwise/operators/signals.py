"""What changes in candles and averages tell: restated candles and average crossovers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import MEAN_PARTS, PRICE_SCALE, mean_price, price_sums, scaled_price
from tickwise.operators.averages import mean_of, panes, window_sums
from tickwise.operators.clock import DAY_MS, MINUTE_MS
from tickwise.operators.scan import Chunking, Scan, chunk_width, prefix_scan

SIZES = [1, 5, 30, 60]
SAME_AVERAGE = 1e-9


def restatements(clocked: DataFrame, minutes: list[int] = SIZES, grace_ms: int = DAY_MS) -> DataFrame:
    """Candles that late ticks reached after their window had closed: values at the close and now.

    ``first_*`` columns come from ticks on time, null if there were none; the others from all admitted ticks.
    """
    sized = clocked.withColumn("minutes", F.explode(F.array(*[F.lit(m) for m in minutes])))
    size = F.col("minutes") * F.lit(MINUTE_MS)
    sized = sized.withColumn("ts", F.col("ts_ms") - F.pmod(F.col("ts_ms"), size)).withColumn("end", F.try_add("ts", size))
    late = F.col("end") <= F.col("clock_ms")
    kept = sized.where(F.coalesce(F.try_add("end", F.lit(grace_ms)) > F.col("clock_ms"), F.lit(True))) \
        .withColumn("late", F.coalesce(late, F.lit(False)))
    timely = F.when(~F.col("late"), F.col("price"))
    return kept.groupBy(F.col("ticker").alias("tick"), "minutes", "ts").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_ticks"),
        F.min(timely).alias("first_low"), F.max(timely).alias("first_high"),
        F.max_by("price", F.when(~F.col("late"), F.col("offset"))).alias("first_close"),
        *[part.alias(f"first_{name}") for part, name in zip(
            (F.try_sum(scaled_price(timely)), F.count(scaled_price(timely)), F.count(timely), F.sum(timely)), MEAN_PARTS)],
        F.min("price").alias("low"), F.max("price").alias("high"), F.max_by("price", "offset").alias("close"),
        *price_sums("price")).where("late_ticks > 0").select(
        "tick", "minutes", "ts", "late_ticks", "first_low", "first_high", "first_close",
        F.when(F.col("first_n") > 0, mean_price(PRICE_SCALE, *[f"first_{part}" for part in MEAN_PARTS])).alias("first_avg"),
        "low", "high", "close", mean_price().alias("intra_avg"))


def crossovers(clocked: DataFrame, short: int, long: int, stream_time=None, width: int | Chunking | None = None, ticks: int | None = None) -> DataFrame:
    """Minutes at which a ticker's ``short`` average is on another side of its ``long`` one than before.

    Minutes where the two are equal (to a billionth) are passed over. ``width`` sets the event time chunks (size it from the raw ticks).
    ``ticks`` is the number of ticks, if known (see ``window_sums``).
    """
    if stream_time is None:
        stream_time = clocked.agg(F.max("ts_ms")).scalar()
    if width is None:
        width = chunk_width(clocked.select("ts_ms"), "ts_ms")
    both = window_sums(panes(clocked, max(short, long)), {"short": short, "long": long}, stream_time, ticks) \
        .where("short.n is not null and long.n is not null") \
        .select(F.col("ticker").alias("tick"), "ts", mean_of("short").alias("quick"), mean_of("long").alias("slow"))
    sides = both.where(F.abs(F.col("quick") - F.col("slow")) > SAME_AVERAGE * F.abs("slow")) \
        .withColumn("above", F.col("quick") > F.col("slow"))
    found = prefix_scan(sides, ["tick"], "ts", [Scan("was_above", F.col("above"), "last", exclusive=True)], width)
    return found.where(F.col("above") != F.col("was_above")).select(
        "tick", "ts", F.when(F.col("above"), "up").otherwise("down").alias("direction"),
        F.col("quick").alias(f"avg_{short}m"), F.col("slow").alias(f"avg_{long}m"))
