"""Land polled quote bodies in the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.scan import Scan, chunk_width, prefix_scan
from tickwise.sources import quote_feed

LANDED_SCHEMA = "answer_id bigint, feed_id bigint, ticker string, value string, received_at timestamp"


def poll_rounds(spark: SparkSession, feeds_path: str, first_round: int, rounds: int,
                interval_ms: int = 1000, buckets: int = 8) -> DataFrame:
    """Bronze rows from polling every enabled feed for a fixed span of rounds (a batch read)."""
    quote_feed.register(spark)
    return (spark.read.format("quote_feed").option("feeds", feeds_path)
            .option("first_round", first_round).option("rounds", rounds)
            .option("interval_ms", interval_ms).option("buckets", buckets).load())


def start(spark: SparkSession, feeds_path: str, bronze_path: str, checkpoint: str,
          interval_ms: int = 1000, buckets: int = 8) -> StreamingQuery:
    """Poll every enabled feed each round and append the bodies to the bronze table."""
    quote_feed.register(spark)
    polled = (spark.readStream.format("quote_feed").option("feeds", feeds_path)
              .option("interval_ms", interval_ms).option("buckets", buckets).load())
    return (polled.writeStream.format("parquet").option("path", bronze_path)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{interval_ms} milliseconds").start())


def due_answers(answers: DataFrame, feeds: DataFrame) -> DataFrame:
    """Recorded answers to the polls of enabled feeds at their interval, bodies as they came."""
    every = F.when(F.col("poll_ms") >= 1, F.col("poll_ms")).otherwise(quote_feed.DEFAULT_POLL_MS)
    polled = feeds.where("enabled").select("feed_id", "ticker", every.alias("every")).dropDuplicates(["feed_id"])
    return (answers.where("body is not null").join(polled, "feed_id").where(F.col("asked_ms") % F.col("every") == 0)
            .select("answer_id", "feed_id", "ticker", F.col("body").alias("value"), F.col("answered_at").alias("received_at")))


def start_recorded(answers: DataFrame, feeds: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Append the due answers of a stream of recorded ones to the bronze table, until it is drained."""
    return (due_answers(answers, feeds).writeStream.format("parquet").option("path", bronze_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def in_order(landed: DataFrame) -> DataFrame:
    """Rows with ``offset``, their place in the order of arrival (``received_at``, then ``answer_id``)."""
    timed = landed.withColumn("_at", F.unix_micros("received_at"))
    return prefix_scan(timed, [], "_at", [Scan("offset", F.lit(1), "sum")], chunk_width(timed, "_at"), tiebreak=[F.col("answer_id")])


def in_arrival_order(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed answers with their place in the order of arrival over all feeds."""
    return in_order(spark.read.schema(LANDED_SCHEMA).parquet(bronze_path)).select("answer_id", "offset", "feed_id", "ticker", "value", "received_at")
