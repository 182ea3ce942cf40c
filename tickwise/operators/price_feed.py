"""Live price updates from 1-minute candle writes.

A subscriber to live prices should only see the newest window move: a
change passes if it opens a newer window than any seen for its ticker, or
replaces the newest one. Each passing change is compared with the ticker's
previous passing change for a colour (a rise is red) and a direction.
Both steps are ordered scans per ticker, run chunked so a hot ticker does not
land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import labels
from tickwise.operators.scan import Scan, prefix_scan
from tickwise.operators.store import as_of, labelled, present, valid_writes


def candle_changes(records: DataFrame, width: int, series: str = "STATS_1M") -> DataFrame:
    """Non-tombstone writes of one candle series with ``op``: insert or replace.

    ``op`` is insert when the key had no earlier write or its previous write
    was a tombstone.
    """
    return (labelled(valid_writes(records, series=[series]), width, key=["tick", "ts"])
            .where(F.col("doc").isNotNull())
            .select("seq", "tick", "ts", "op", F.col("doc.close").alias("price")))


def gate(changes: DataFrame, width: int) -> DataFrame:
    """Mark each change ``passed`` if it belongs to its ticker's newest window."""
    scanned = prefix_scan(changes, ["tick"], "seq",
                          [Scan("latest_ts", F.col("ts"), "max", exclusive=True)], width)
    passed = (F.col("latest_ts").isNull() | (F.col("ts") > F.col("latest_ts"))
              | ((F.col("ts") == F.col("latest_ts")) & (F.col("op") == "replace")))
    return scanned.withColumn("passed", passed)


def updates(gated: DataFrame, width: int) -> DataFrame:
    """Passing changes with the previous passing price (0.0 for the first), colour and direction."""
    passing = gated.where(F.col("passed"))
    scanned = prefix_scan(passing, ["tick"], "seq",
                          [Scan("_prev", F.struct(F.col("price").alias("price")), "last", exclusive=True)],
                          width)
    prev_price = F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(F.col("_prev.price"))
    return (scanned.withColumn("prev_price", prev_price)
            .withColumn("color", labels.price_color("prev_price", "price"))
            .withColumn("direction", labels.direction("prev_price", "price"))
            .drop("_prev"))


def subscription(records: DataFrame, moment, width: int, series: str = "STATS_1M") -> DataFrame:
    """What a subscriber to every ticker's live price gets from ``moment`` on: seq, op, ticker, timestamp, price.

    First the newest candle stored at ``moment`` (op init), then each later change that opens a newer
    candle than any delivered, or replaces the newest one. Tickers with nothing stored get no rows.
    """
    writes = valid_writes(records, series=[series])
    first = newest_at(writes, moment)
    later = (labelled(writes, width, key=["tick", "ts"]).where(F.col("doc").isNotNull() & (F.col("written_at") > F.lit(moment)))
             .select("seq", "op", "tick", "ts", F.col("doc.close").alias("price")))
    beyond = (F.col("ts") > F.col("first_ts")) | ((F.col("ts") == F.col("first_ts")) & (F.col("op") == "replace"))
    live = gate(later, width).where("passed").join(first.select("tick", F.col("ts").alias("first_ts")), "tick").where(beyond)
    columns = ["seq", "op", F.col("tick").alias("ticker"), F.col("ts").alias("timestamp"), "price"]
    return first.select(*columns).unionByName(live.select(*columns))


def newest_at(writes: DataFrame, moment) -> DataFrame:
    """Each ticker's newest candle among those stored at ``moment``, with op init."""
    newest = present(as_of(writes, moment)).groupBy("tick").agg(
        F.max_by(F.struct(F.col("last_seq").alias("seq"), "ts", F.col("close").alias("price")), "ts").alias("c"))
    return newest.select("tick", F.lit("init").alias("op"), "c.*")
