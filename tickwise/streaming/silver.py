"""Bronze quote records to silver ticks, as a stream.

Each micro-batch decodes its records once, writes the good ones to the silver
table and the rest, with a reason, to the dead-letter table. Counts are also published as observed metrics on the
query's progress. A redelivered record is recognised by its offset among those
already landed, so each record lands once, in whatever order records arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import decode
from tickwise.streaming.state import not_landed, read_batches, write_batch

TICK_SCHEMA = "offset bigint, ticker string, price double, ts_ms bigint"
GOOD, REJECTED = "decoded/rejected=false", "decoded/rejected=true"
DEAD_LETTER_SCHEMA = "offset bigint, value string, error string"


def process_batch(batch: DataFrame, batch_id: int, *, root: str) -> None:
    """Land a micro-batch's new records with one write, good ones and dead letters in folders of their own."""
    spark = batch.sparkSession
    # Only dead letters keep their body.
    batch = batch.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value"))).persist()
    landed = silver_rows(spark, root).select("offset", "batch_id") \
        .unionByName(read_batches(spark, f"{root}/{REJECTED}", DEAD_LETTER_SCHEMA).select("offset", "batch_id"))
    fresh = not_landed(batch, landed, batch_id).withColumn("rejected", F.col("error").isNotNull())
    write_batch(fresh, f"{root}/decoded", batch_id, ["rejected"])
    batch.unpersist()


def start(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start decoding a bronze stream into silver ticks and dead letters under ``root``."""
    classified = decode.classify(raw).observe(
        "decode",
        F.count(F.when(F.col("error").isNull(), 1)).alias("good"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("rejected"))
    writer = (classified.writeStream
              .foreachBatch(partial(process_batch, root=root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver ticks with the micro-batch that landed them."""
    return read_batches(spark, f"{root}/{GOOD}", TICK_SCHEMA)


def silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_rows(spark, root).select(*decode.TICK_COLUMNS)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/{REJECTED}", DEAD_LETTER_SCHEMA).select(*decode.DEAD_LETTER_COLUMNS)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Good and rejected records of each micro-batch."""
    both = read_batches(spark, f"{root}/{GOOD}", "offset bigint").withColumn("good", F.lit(1)).unionByName(
        read_batches(spark, f"{root}/{REJECTED}", "offset bigint").withColumn("good", F.lit(0)))
    return both.groupBy("batch_id").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("rejected"))
