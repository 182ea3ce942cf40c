"""Publish derived streams as keyed JSON records.

A record is a key column and a JSON object of chosen fields, with nulls
written as JSON null so every record carries the same fields. Ticks are
keyed by ticker. The seven series go to a topic each, keyed by ticker and time:
a candle again whenever it changes, an average once, when its window is final.
A window that lost all its ticks is taken back by a record without a value.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.serving import row_id
from tickwise.operators.store import CANDLE_FIELDS
from tickwise.streaming import live_series
from tickwise.streaming.state import folders_from, newest_of_keys, not_landed, read_batch, read_batches, read_folders, write_batch

RECORD_SCHEMA = "offset bigint, key string, value string"

TOPIC_SCHEMA = "topic string, key string, value string, batch_id bigint"

ALL_SERIES = live_series.SeriesSet()

TICK_FIELDS = ["ticker", "price", "ts_ms"]


def to_records(df: DataFrame, key: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``key`` as the record key and ``fields`` as a JSON object ``value``."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(*(keep or []), F.col(key).alias("key"), value.alias("value"))


def keyed_json(ticks: DataFrame) -> DataFrame:
    """Ticks with an event time as records: offset, key = ticker, value = {ticker, price, ts_ms}."""
    return to_records(ticks.where(F.col("ts_ms").isNotNull()), "ticker", TICK_FIELDS, keep=["offset"])


def process_batch(batch: DataFrame, batch_id: int, *, root: str) -> None:
    batch = batch.persist()
    landed = read_batches(batch.sparkSession, f"{root}/records", RECORD_SCHEMA)
    write_batch(keyed_json(not_landed(batch, landed, batch_id)), f"{root}/records", batch_id)
    batch.unpersist()


def start(ticks: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (ticks.writeStream.foreachBatch(partial(process_batch, root=root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/records", RECORD_SCHEMA).select("offset", "key", "value")


def series_records(rows: DataFrame) -> DataFrame:
    """Rows of the series as records of their topics: key = tick_ts, value = tick, ts and the series' own fields."""
    as_json = lambda *fields: F.to_json(F.struct("tick", "ts", *fields), {"ignoreNullFields": "false"})
    value = F.when(~F.col("gone"), F.when(ALL_SERIES.is_average(), as_json("price")).otherwise(as_json(*CANDLE_FIELDS)))
    return rows.select(F.col("series").alias("topic"), row_id().alias("key"), value.alias("value"))


def process_series_batch(batch: DataFrame, batch_id: int, *, root: str) -> None:
    live_series.process_batch(batch, batch_id, root=root, kept=ALL_SERIES)
    written = read_batch(batch.sparkSession, f"{root}/store", live_series.ROW_SCHEMA, batch_id)
    write_batch(series_records(written), f"{root}/topics", 2 * batch_id, ["topic"])


def start_series(ticks: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start publishing the seven series computed from a tick stream under ``root``."""
    writer = (ticks.select("offset", "ticker", "price", "ts_ms").writeStream
              .foreachBatch(partial(process_series_batch, root=root)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close_series(spark: SparkSession, root: str) -> None:
    """Publish the last averages of quiet tickers once the stream is drained."""
    batch_id = live_series.close(spark, root, ALL_SERIES)
    if batch_id is not None:
        # Odd numbers stand between the micro-batches' even ones.
        write_batch(series_records(read_batch(spark, f"{root}/closed", live_series.ROW_SCHEMA, batch_id)), f"{root}/topics", 2 * batch_id + 1, ["topic"])


def newest_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of each topic and key that has a value."""
    path = f"{root}/topics"
    folders = [f for topic in (*ALL_SERIES.candles, *ALL_SERIES.averages) for f in folders_from(spark, f"{path}/topic={topic}", "batch_id", 0)]
    first, later = (read_folders(spark, path, TOPIC_SCHEMA, [f for f in folders if f.endswith("/batch_id=0") == is_first]) for is_first in (True, False))
    return newest_of_keys(first, later, ["topic", "key"], "batch_id").select("topic", "key", "value").where("value is not null")
