"""Messages to client channels, sent by following the serving store's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.serving import row_id
from tickwise.streaming import sink

PRICE_CHANNEL, PRICE_SERIES = "rt-price", "STATS_1M"
MESSAGE_SCHEMA = ("channel string, seq bigint, op string, series string, id string, ticker string, timestamp bigint, "
                  "low double, high double, open double, close double, avg double, price double")
MESSAGE_COLUMNS = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]


def messages(changes: DataFrame, series_defs: DataFrame) -> DataFrame:
    """One row per channel and change. Each series has its channel; inserts and replaces of 1-minute candles also carry the price."""
    channels = series_defs.dropDuplicates(["series"]).select("series", "channel", (F.col("kind") == "candle").alias("candle"))
    fields = {"low": "low", "high": "high", "open": "open", "close": "close", "avg": "intra_avg"}
    own = F.struct("channel", *[F.when(F.col("candle"), F.col(f"doc.{of}")).alias(name) for name, of in fields.items()],
                   F.when(~F.col("candle"), F.col("doc.price")).alias("price"))
    price = F.struct(F.lit(PRICE_CHANNEL).alias("channel"), *[F.lit(None).cast("double").alias(name) for name in fields], F.col("doc.close").alias("price"))
    also = F.when((F.col("series") == PRICE_SERIES) & (F.col("op") != "delete"), price)
    sent = changes.join(channels, "series").withColumn("m", F.explode(F.array_compact(F.array(own, also))))
    return sent.select("m.channel", "seq", "op", "series", row_id().alias("id"), F.col("tick").alias("ticker"), F.col("ts").alias("timestamp"),
                       *[f"m.{name}" for name in [*fields, "price"]])


def start(spark: SparkSession, series_defs: DataFrame, store_root: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start sending the changes of the serving store under ``store_root`` to ``path``, each once."""
    writer = messages(sink.follow(spark, store_root), series_defs).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sent(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
