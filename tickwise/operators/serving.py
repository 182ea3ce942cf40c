"""Read-side shapes of the serving store: served rows, backfills, labels, overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import labels
from tickwise.operators.store import AVERAGE_SERIES, CANDLE_SERIES, DOC_FIELDS

MINUTE_MS = 60_000


def row_id(tick: str = "tick", ts: str = "ts"):
    """Served row id, such as QRTX-USD_1738540800000."""
    return F.concat(F.col(tick), F.lit("_"), F.col(ts).cast("string"))


def served_candles(stored: DataFrame) -> DataFrame:
    """Stored candle rows in the served shape: flattened key, row id, ``avg``."""
    return (stored.where(F.col("series").isin(CANDLE_SERIES))
            .select("series", row_id().alias("id"), F.col("ts").alias("timestamp"),
                    F.col("tick").alias("ticker"), F.col("intra_avg").alias("avg"),
                    "high", "low", "open", "close"))


def served_averages(stored: DataFrame) -> DataFrame:
    """Stored moving-average rows in the served shape."""
    return (stored.where(F.col("series").isin(AVERAGE_SERIES))
            .select("series", row_id().alias("id"), F.col("ts").alias("timestamp"),
                    F.col("tick").alias("ticker"), "price"))


def series_minutes(series: str = "series"):
    """Window size in minutes named by a series, such as 5 for STATS_5M or MOVING_5M_AVG."""
    return F.regexp_extract(F.col(series), r"_([0-9]+)M", 1).cast("int")


def latest_per_tick(stored: DataFrame) -> DataFrame:
    """Per tick, the newest stored 1-minute candle: its ``ts`` and close."""
    return (stored.where(F.col("series") == "STATS_1M")
            .groupBy("tick")
            .agg(F.max("ts").alias("timestamp"),
                 F.max_by(F.col("close"), F.col("ts")).alias("price"))
            .select(F.col("tick").alias("ticker"), "timestamp", "price"))


def price_labels(latest: DataFrame) -> DataFrame:
    """Display labels of each ticker's latest price, grouped and plain."""
    return latest.select("ticker", "price",
                         labels.grouped_price("price").alias("grouped"),
                         labels.plain_price("price").alias("plain"))


def chart_labels(stored: DataFrame) -> DataFrame:
    """Each stored candle with a UTC hour-and-minute label and its body colour."""
    return (stored.where(F.col("series").isin(CANDLE_SERIES))
            .select("series", "tick", "ts",
                    labels.time_label("ts").alias("time_label"),
                    labels.candle_color("open", "close").alias("color")))


def overlays(stored: DataFrame, selections: dict[int, list[int]]) -> DataFrame:
    """Charts of a candle size with some of the averages, side by side on one time axis per ticker.

    ``selections`` maps candle minutes to the minutes of the averages shown with them. A conditional
    aggregate on (candle, tick, ts) rather than a chain of full joins: one scan and one shuffle for all
    charts, and a row for every (tick, ts) present in any series of its chart.
    """
    charts = [F.when(F.col("series").isin(f"STATS_{candle}M", *[f"MOVING_{n}M_AVG" for n in averages]), F.lit(candle))
              for candle, averages in selections.items()]
    rows = stored.withColumn("candle", F.explode(F.array_compact(F.array(*charts))))
    of_candle = F.col("series").isin(CANDLE_SERIES)
    fields = {"open": "open", "high": "high", "low": "low", "close": "close", "avg": "intra_avg"}
    return rows.groupBy("candle", "tick", "ts").agg(
        *[F.max(F.when(of_candle, F.col(field))).alias(name) for name, field in fields.items()],
        *[F.max(F.when(F.col("series") == f"MOVING_{n}M_AVG", F.col("price"))).alias(f"avg_{n}m") for n in (5, 15, 30)])


def routed(stored: DataFrame, series_defs: DataFrame) -> DataFrame:
    """Stored rows with the UTC date of ``ts`` and the series kind, ready to split by both.

    A row of a series without a definition is left out.
    """
    kinds = series_defs.select("series", "kind").dropDuplicates(["series"])
    with_kind = stored.join(kinds, "series")
    return with_kind.select("series", labels.utc_date("ts").alias("date"), "tick", "ts", "kind",
                            *DOC_FIELDS)
