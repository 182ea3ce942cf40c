"""Candles and final averages kept up to date by a stream of ticks.

Ticks are stored in folders of six hours of event time. A micro-batch computes again
only what it touches: for each of its tickers the windows from the hour of its
earliest tick that can still count. So a batch costs what its own ticks and
their lateness ask for, however old the stream is.

A candle is written whenever it changes. An average is written once, when its
ticker's own time reaches the window's end. At the end of a drained stream,
``close`` writes the windows of quiet tickers that the stream as a whole has
passed. A written window changes only if a tick lands that counts in it: after
later arrivals of its ticker, or after the stream was closed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.numbers import PRICE_SCALE
from tickwise.operators.clock import DAY_MS, MINUTE_MS, usable_ticks, with_clock
from tickwise.operators.scan import chunk_width
from tickwise.operators.series import AVERAGE_SERIES, CANDLE_SERIES, SERIES_COLUMNS, all_series
from tickwise.operators.store import DOC_FIELDS
from tickwise.streaming.state import (folders_from, latest_snapshot, newest_number, newest_of_keys, read_batches, read_folders, read_generation,
                                      write_batch, write_generation, write_once)

HOUR_MS = 60 * MINUTE_MS
FOLDER_MS = 6 * HOUR_MS
TICK_SCHEMA = "offset bigint, ticker string, price double, ts_ms bigint, folder bigint, batch_id bigint"
TICKER_SCHEMA = "ticker string, last bigint, high_ms bigint"
SPAN_SCHEMA = "ticker string, last bigint, low_ms bigint"
ROW_SCHEMA = "series string, tick string, ts bigint, " + ", ".join(f"{f} double" for f in DOC_FIELDS) + ", gone boolean"
KEY = ["series", "tick", "ts"]
ROW = [*SERIES_COLUMNS, "gone"]
_END_OF_TIME = 2 ** 62


@dataclass(frozen=True)
class SeriesSet:
    """The series that a stream keeps, by name and minutes; candles take ticks up to ``grace_ms`` late."""

    candles: dict[str, int] = field(default_factory=lambda: CANDLE_SERIES)
    averages: dict[str, int] = field(default_factory=lambda: AVERAGE_SERIES)
    grace_ms: int = DAY_MS
    scale: int = PRICE_SCALE

    def __post_init__(self):
        if any(60 % n for n in self.candles.values()) or any(n > 60 for n in self.averages.values()):
            raise ValueError("candles must divide an hour, and averages span an hour at most")

    @property
    def reach_ms(self) -> int:
        """How far behind its ticker's time a tick can be and still count."""
        return max([n * MINUTE_MS + self.grace_ms for n in self.candles.values()] + [n * MINUTE_MS for n in self.averages.values()])

    def is_average(self):
        return F.col("series").isin(list(self.averages))

    def rows(self, clocked: DataFrame, ticks: int | None = None, mark: Column | None = None) -> DataFrame:
        """Every window with a counted tick, ended or not. ``ticks`` and ``mark`` as in ``all_series``."""
        return all_series(clocked, self.grace_ms, stream_time=F.lit(_END_OF_TIME), scale=self.scale,
                          candle_series=self.candles, average_series=self.averages, ticks=ticks, mark=mark).withColumn("gone", F.lit(False))


def _hour_start(ms):
    return F.floor(ms / HOUR_MS) * HOUR_MS


def _folder(ms):
    return F.floor(ms / FOLDER_MS)


def land(batch: DataFrame, batch_id: int, root: str, tickers: DataFrame) -> DataFrame:
    """Store a micro-batch's usable ticks that no earlier batch has, by event time, and return them (persisted)."""
    spark, path = batch.sparkSession, f"{root}/ticks"
    ticks = usable_ticks(batch).dropDuplicates(["offset"]).withColumn("folder", _folder(F.col("ts_ms"))).persist()
    # Only a tick at or below its ticker's last offset can be a copy.
    overdue = ticks.join(tickers.select("ticker", "last"), "ticker").where(F.col("offset") <= F.col("last")).select("folder", "offset")
    lowest = overdue.agg(F.min("folder")).first()[0]
    fresh = ticks
    if lowest is not None:
        stored = read_folders(spark, path, TICK_SCHEMA, folders_from(spark, path, "folder", lowest)).where(F.col("batch_id") < batch_id)
        fresh = ticks.join(stored.join(overdue, ["folder", "offset"], "left_semi").select("offset"), "offset", "left_anti").persist()
    write_batch(fresh.hint("rebalance", "folder"), path, batch_id, ["folder"])
    if fresh is not ticks:
        ticks.unpersist()
    return fresh


def stretches(ticks: DataFrame, tickers: DataFrame, spans: DataFrame, reach_ms: int) -> DataFrame:
    """Per ticker of a micro-batch, what has to be computed again.

    prior_ms and high_ms: its time before and after the batch; low_ms: the earliest event time that can change a window;
    from_ms: the hour at which the stretch begins; late: whether a tick arrived before one that had landed. Such a tick
    may close windows for all that arrived after it, so its stretch takes in the earliest of those (from ``spans``).
    """
    counts = F.coalesce(F.col("ts_ms") > F.col("prior_ms") - reach_ms, F.lit(True))
    new = (ticks.join(tickers.select("ticker", "last", F.col("high_ms").alias("prior_ms")), "ticker", "left").groupBy("ticker")
           .agg(F.min("offset").alias("first"), F.max("last").alias("last"), F.max("prior_ms").alias("prior_ms"),
                F.greatest(F.max("ts_ms"), F.max("prior_ms")).alias("high_ms"), F.min("ts_ms").alias("any_ms"),
                F.min(F.when(counts, F.col("ts_ms"))).alias("low_ms"))
           .withColumn("late", F.coalesce(F.col("first") < F.col("last"), F.lit(False))))
    if not new.where("late").isEmpty():
        overtaken = new.where("late").select("ticker", "first").join(spans.select("ticker", "last", F.col("low_ms").alias("overtaken_ms")), "ticker") \
            .where(F.col("last") > F.col("first")).groupBy("ticker").agg(F.min("overtaken_ms").alias("overtaken_ms"))
        new = new.join(overtaken, "ticker", "left").withColumn("low_ms", F.when(F.col("late"), F.least("any_ms", "overtaken_ms")).otherwise(F.col("low_ms")))
    return new.select("ticker", "prior_ms", "high_ms", "low_ms", _hour_start(F.least("low_ms", "prior_ms")).alias("from_ms"), "late")


def clocked_stretch(spark: SparkSession, root: str, stretch: DataFrame, batch_id: int) -> DataFrame:
    """The stored ticks of each ticker from an hour before its stretch on, with their clocks.

    All windows of the stretch lie in these, and earlier ticks can't close them. Of the folders before the earliest
    touched one, only those around a ticker's own time are read.
    """
    path = f"{root}/ticks"
    lowest = stretch.agg(F.min("low_ms")).first()[0]
    cutoff = _END_OF_TIME if lowest is None else (lowest // HOUR_MS - 1) * HOUR_MS // FOLDER_MS
    around = F.array(_folder(_hour_start(F.col("prior_ms")) - HOUR_MS), _folder(F.col("prior_ms")))
    tails = {r[0] for r in stretch.where("prior_ms is not null").select(F.explode(around)).distinct().collect()}
    folders = [f for f in folders_from(spark, path, "folder", min([cutoff, *tails])) if (at := int(f.rsplit("=", 1)[1])) >= cutoff or at in tails]
    # A batch that is tried again finds its own ticks, but none of later batches.
    ticks = (read_folders(spark, path, TICK_SCHEMA, folders).where(F.col("batch_id") <= batch_id).join(stretch.select("ticker", "from_ms"), "ticker")
             .where(F.col("ts_ms") >= F.col("from_ms") - HOUR_MS).select("offset", "ticker", "price", "ts_ms", "batch_id"))
    return with_clock(ticks, chunk_width(ticks.select("offset"), "offset"))


def changed_rows(spark: SparkSession, root: str, clocked: DataFrame, stretch: DataFrame, batch_id: int, kept: SeriesSet) -> DataFrame:
    """What a micro-batch writes: changed candles, averages that became final, and ``gone`` for windows that lost all their ticks."""
    # A candle is labelled by its start, an average by its end.
    begins = F.col("ts") - F.when(kept.is_average(), 1).otherwise(0)
    rows = kept.rows(clocked, clocked.count(), F.col("batch_id") == batch_id).join(stretch.withColumnRenamed("ticker", "tick"), "tick").where(begins >= F.col("from_ms"))
    final = kept.is_average() & (F.col("ts") <= F.col("high_ms"))
    due = final & F.coalesce(F.col("ts") > F.col("prior_ms"), F.lit(True))
    out = rows.where("not late").where(due | F.col("marked")).select(*ROW)
    closed = read_batches(spark, f"{root}/closed", ROW_SCHEMA).where(F.col("batch_id") < batch_id)
    if kept.averages and not closed.isEmpty():
        out = out.subtract(_newest_rows(closed, "batch_id").select(*ROW))
    late = stretch.where("late").select(F.col("ticker").alias("tick"), "from_ms")
    if not late.isEmpty():
        before = latest(spark, root, batch_id).join(late, "tick").where(begins >= F.col("from_ms")).select(*ROW)
        again = rows.where("late")
        lost = before.where("not gone").join(again.select(*KEY), KEY, "left_anti")
        out = out.unionByName(again.where(final | ~kept.is_average()).select(*ROW).subtract(before)) \
            .unionByName(lost.select(*KEY, *[F.lit(None).cast("double").alias(f) for f in DOC_FIELDS], F.lit(True).alias("gone")))
    return out


def process_batch(batch: DataFrame, batch_id: int, *, root: str, kept: SeriesSet, compact_every: int | None = None) -> None:
    spark = batch.sparkSession
    tickers = read_generation(spark, f"{root}/state/tickers", batch_id - 1, TICKER_SCHEMA)
    ticks = land(batch, batch_id, root, tickers)
    spans = read_batches(spark, f"{root}/state/spans", SPAN_SCHEMA).where(F.col("batch_id") < batch_id)
    stretch = stretches(ticks, tickers, spans, kept.reach_ms).persist()
    # Counted in whole, so that its size is known and joins needn't shuffle the ticks.
    if stretch.count():
        clocked = clocked_stretch(spark, root, stretch, batch_id).persist()
        write_batch(changed_rows(spark, root, clocked, stretch, batch_id, kept), f"{root}/store", batch_id)
        clocked.unpersist()
    seen = ticks.groupBy("ticker").agg(F.max("offset").alias("last"), F.min("ts_ms").alias("low_ms"), F.max("ts_ms").alias("high_ms"))
    write_batch(seen.select("ticker", "last", "low_ms"), f"{root}/state/spans", batch_id)
    write_generation(tickers.unionByName(seen.drop("low_ms")).groupBy("ticker").agg(F.max("last").alias("last"), F.max("high_ms").alias("high_ms")),
                     f"{root}/state/tickers", batch_id)
    stretch.unpersist()
    ticks.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        latest(spark, root, batch_id + 1).write.mode("overwrite").parquet(f"{root}/compacted/upto={batch_id}")


def start(ticks: DataFrame, root: str, checkpoint: str, kept: SeriesSet, available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Start keeping the series of a tick stream under ``root``."""
    writer = (ticks.select("offset", "ticker", "price", "ts_ms").writeStream.foreachBatch(partial(process_batch, root=root, kept=kept, compact_every=compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close(spark: SparkSession, root: str, kept: SeriesSet) -> int | None:
    """Write the averages of quiet tickers whose end the drained stream has passed; returns the last micro-batch, if any.

    Closing again before the next micro-batch writes nothing.
    """
    batch_id = newest_number(spark, f"{root}/state/tickers")
    if batch_id is None:
        return None
    tickers = read_generation(spark, f"{root}/state/tickers", batch_id, TICKER_SCHEMA)
    now = tickers.agg(F.max("high_ms")).first()[0]
    quiet = tickers.where(F.col("high_ms") < now).select("ticker", F.col("high_ms").alias("prior_ms"), F.lit(None).cast("long").alias("low_ms"),
                                                         _hour_start(F.col("high_ms")).alias("from_ms"))
    if now is not None and not quiet.isEmpty():
        clocked = clocked_stretch(spark, root, quiet, batch_id).persist()
        rows = kept.rows(clocked, clocked.count()).where(kept.is_average() & (F.col("ts") <= now))
        rows = rows.join(quiet.select(F.col("ticker").alias("tick"), "prior_ms"), "tick").where(F.col("ts") > F.col("prior_ms")).select(*ROW)
        earlier = _newest_rows(read_batches(spark, f"{root}/closed", ROW_SCHEMA).where(F.col("batch_id") < batch_id), "batch_id")
        write_once(rows.subtract(earlier.select(*ROW)), f"{root}/closed", batch_id)
        clocked.unpersist()
    return batch_id


def _newest_rows(rows: DataFrame, step: str) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*DOC_FIELDS, "gone", step), step).alias("row")).select(*KEY, "row.*")


def latest(spark: SparkSession, root: str, before_batch: int = _END_OF_TIME) -> DataFrame:
    """The last row of each key written before a micro-batch, with its ``step``: the batch, and a half more if written on closing."""
    def written(lowest: int, below: int) -> DataFrame:
        folders = [f for f in folders_from(spark, f"{root}/store", "batch_id", lowest) if int(f.rsplit("=", 1)[1]) < below]
        return read_folders(spark, f"{root}/store", f"{ROW_SCHEMA}, batch_id bigint", folders).withColumn("step", F.col("batch_id").cast("double")).drop("batch_id")

    upto = latest_snapshot(spark, f"{root}/compacted", before_batch)
    if upto is None:
        base, later = written(0, min(1, before_batch)), written(1, before_batch)
    else:
        base, later = spark.read.schema(f"{ROW_SCHEMA}, step double").parquet(f"{root}/compacted/upto={upto}"), written(upto + 1, before_batch)
    closed = read_batches(spark, f"{root}/closed", ROW_SCHEMA).where(F.col("batch_id") < before_batch) \
        .withColumn("step", F.col("batch_id") + F.lit(0.5)).where(F.col("step") > (-1 if upto is None else upto)).drop("batch_id")
    return newest_of_keys(base, later.unionByName(closed), KEY, "step")


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The kept series: series, tick, ts and the six document fields."""
    return latest(spark, root).where("not gone").select(*KEY, *DOC_FIELDS)
