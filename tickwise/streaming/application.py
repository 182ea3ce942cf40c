"""The whole application as one stream: from polled answers to the seven served series.

A quote's place in the order of arrival is (received_at, answer_id), given with
the answer and never changed, so files may land in any order. Each micro-batch
lands its answers unparsed, decodes them into silver ticks stored by the hour of
their event time, and computes the touched stretch of each ticker again: from
the hour of its earliest new tick on. Earlier hours aren't read, so a batch
costs what its own ticks and their lateness ask for, however old the stream is.

A tick that lands after later arrivals of its ticker can close windows that
those had counted in. Then the stretch begins at the earliest event time that
arrived after it, and windows left without a counted tick are removed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import decode
from tickwise.operators.clock import MINUTE_MS, with_clock
from tickwise.operators.scan import chunk_width
from tickwise.operators.series import SERIES_COLUMNS, all_series
from tickwise.operators.store import DOC_FIELDS
from tickwise.streaming.ingest import LANDED_SCHEMA, due_answers, in_order
from tickwise.streaming.state import (folders_from, latest_snapshot, newest_generation, read_batch, read_batches, read_folders,
                                      read_generation, write_batch, write_generation)

HOUR_MS = 60 * MINUTE_MS
SILVER_SCHEMA = "answer_id bigint, received_at timestamp, ticker string, price double, ts_ms bigint"
DEAD_LETTER_SCHEMA = "answer_id bigint, ticker string, value string, error string"
ARRIVAL = "struct<received_at:timestamp,answer_id:bigint>"
TICKER_SCHEMA = f"ticker string, last {ARRIVAL}, high_ms bigint"
SPAN_SCHEMA = f"ticker string, last {ARRIVAL}, low_ms bigint"
ROW_SCHEMA = "series string, tick string, ts bigint, " + ", ".join(f"{f} double" for f in DOC_FIELDS) + ", gone boolean"
KEY = ["series", "tick", "ts"]
_END_OF_TIME = 2 ** 62


def land(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store a micro-batch's answers, its silver ticks and its dead letters; returns the ticks."""
    spark = batch.sparkSession
    write_batch(batch.dropDuplicates(["answer_id"]), f"{root}/bronze", batch_id)
    answers = read_batch(spark, f"{root}/bronze", LANDED_SCHEMA, batch_id)
    decoded = decode.classify(answers.withColumnRenamed("answer_id", "offset")).withColumnRenamed("offset", "answer_id").persist()
    write_batch(decoded.where("error is not null").select("answer_id", "ticker", "value", "error"), f"{root}/dead_letters", batch_id)
    ticks = decoded.where("error is null").join(answers.select("answer_id", "received_at"), "answer_id") \
        .withColumn("hour", F.floor(F.col("ts_ms") / HOUR_MS)).select("answer_id", "received_at", "ticker", "price", "ts_ms", "hour").persist()
    write_batch(ticks, f"{root}/silver", batch_id, ["hour"])
    decoded.unpersist()
    return ticks


def stretches(ticks: DataFrame, tickers: DataFrame, spans: DataFrame) -> DataFrame:
    """(ticker, from_ms, late): the hour from which each ticker of a micro-batch is computed again.

    ``tickers`` has the last arrival of each ticker before the batch, ``spans`` the earliest event time of each earlier
    batch. ``late`` marks tickers with a tick that arrived before one that had landed.
    """
    arrived = F.struct("received_at", "answer_id")
    new = ticks.groupBy("ticker").agg(F.min(arrived).alias("first"), F.min("ts_ms").alias("low_ms"))
    new = new.join(tickers.select("ticker", "last"), "ticker", "left").withColumn("late", F.coalesce(F.col("first") < F.col("last"), F.lit(False)))
    if not new.where("late").isEmpty():
        overtaken = new.where("late").select("ticker", "first").join(spans.select("ticker", "last", F.col("low_ms").alias("overtaken_ms")), "ticker") \
            .where(F.col("last") > F.col("first")).groupBy("ticker").agg(F.min("overtaken_ms").alias("overtaken_ms"))
        new = new.join(overtaken, "ticker", "left").withColumn("low_ms", F.least("low_ms", "overtaken_ms"))
    return new.select("ticker", (F.col("low_ms") - F.pmod("low_ms", F.lit(HOUR_MS))).alias("from_ms"), "late")


def computed_again(ticks: DataFrame, stretch: DataFrame) -> DataFrame:
    """The series' rows in each ticker's stretch, with ``gone`` for windows that hold ticks but count none.

    ``ticks`` begins an hour before the stretch, which all windows within it lie in. Earlier ticks can't close them.
    """
    ordered = in_order(ticks).select("offset", "ticker", "price", "ts_ms")
    clocked = with_clock(ordered, chunk_width(ordered, "offset"))
    rows = all_series(clocked, stream_time=F.lit(_END_OF_TIME)).withColumn("gone", F.lit(False))
    if not stretch.where("late").isEmpty():
        late = clocked.join(stretch.where("late").select("ticker"), "ticker", "left_semi").withColumn("clock_ms", F.col("ts_ms"))
        every = all_series(late, stream_time=F.lit(_END_OF_TIME)).select(*KEY)
        rows = rows.unionByName(every.join(rows, KEY, "left_anti").withColumn("gone", F.lit(True)), allowMissingColumns=True)
    # A candle is labelled by its start, an average by its end.
    begins = F.col("ts") - F.when(F.col("series").startswith("MOVING"), 1).otherwise(0)
    return rows.join(stretch.select(F.col("ticker").alias("tick"), "from_ms"), "tick").where(begins >= F.col("from_ms")).select(*SERIES_COLUMNS, "gone")


def process_batch(batch: DataFrame, batch_id: int, *, root: str, compact_every: int | None = None) -> None:
    spark = batch.sparkSession
    ticks = land(batch, batch_id, root)
    tickers = read_generation(spark, f"{root}/state/tickers", batch_id - 1, TICKER_SCHEMA)
    spans = read_batches(spark, f"{root}/state/spans", SPAN_SCHEMA).where(F.col("batch_id") < batch_id)
    stretch = stretches(ticks, tickers, spans).persist()
    earliest = stretch.agg(F.min("from_ms")).first()[0]
    if earliest is not None:
        stored = read_folders(spark, f"{root}/silver", f"{SILVER_SCHEMA}, hour bigint, batch_id bigint",
                              folders_from(spark, f"{root}/silver", "hour", earliest // HOUR_MS - 1))
        # A batch that is tried again finds its own ticks, but none of later batches.
        needed = stored.where(F.col("batch_id") <= batch_id).join(stretch, "ticker").where(F.col("ts_ms") >= F.col("from_ms") - HOUR_MS)
        write_batch(computed_again(needed.select(*[c.split()[0] for c in SILVER_SCHEMA.split(", ")]), stretch), f"{root}/store", batch_id)
    last = F.max(F.struct("received_at", "answer_id")).alias("last")
    write_batch(ticks.groupBy("ticker").agg(last, F.min("ts_ms").alias("low_ms")), f"{root}/state/spans", batch_id)
    write_generation(tickers.unionByName(ticks.groupBy("ticker").agg(last, F.max("ts_ms").alias("high_ms")))
                     .groupBy("ticker").agg(F.max("last").alias("last"), F.max("high_ms").alias("high_ms")), f"{root}/state/tickers", batch_id)
    ticks.unpersist()
    stretch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        _latest(spark, root, batch_id + 1).write.mode("overwrite").parquet(f"{root}/compacted/upto={batch_id}")


def start(answers: DataFrame, feeds: DataFrame, root: str, checkpoint: str, compact_every: int | None = 100) -> StreamingQuery:
    """Serve the series under ``root`` from a stream of recorded answers of ``feeds``, until it is drained."""
    return (due_answers(answers, feeds).writeStream.foreachBatch(partial(process_batch, root=root, compact_every=compact_every))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _latest(spark: SparkSession, root: str, before_batch: int) -> DataFrame:
    """The last row of each key in batches below ``before_batch``: the newest snapshot, and what was written after it."""
    upto = latest_snapshot(spark, f"{root}/compacted", before_batch)
    rows = read_batches(spark, f"{root}/store", ROW_SCHEMA).where(F.col("batch_id") < before_batch)
    if upto is not None:
        rows = rows.where(F.col("batch_id") > upto).unionByName(spark.read.schema(rows.schema).parquet(f"{root}/compacted/upto={upto}"))
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*DOC_FIELDS, "gone", "batch_id"), "batch_id").alias("row")).select(*KEY, "row.*")


def served(spark: SparkSession, root: str) -> DataFrame:
    """The stored series: series, tick, ts and the six document fields. Averages appear once any ticker's time has reached their end."""
    now = newest_generation(spark, f"{root}/state/tickers", TICKER_SCHEMA).agg(F.max("high_ms")).scalar()
    return _latest(spark, root, 2 ** 62).where(~F.col("gone") & (~F.col("series").startswith("MOVING") | (F.col("ts") <= now))).select(*KEY, *DOC_FIELDS)
