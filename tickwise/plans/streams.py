"""Streaming jobs run over a stored table until it is drained.

Each job keeps its checkpoint and outputs in a folder of its own under the
session's shared checkpoint location, keyed by the input folder, so running a
job again resumes from its checkpoint and returns the same stored result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.clock import DAY_MS
from tickwise.session import checkpoint_root
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import application, averages, candles, channels, ingest, price, publish, silver, sink


def job_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """This job's folder for the given input, under the shared checkpoint location."""
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tickwise/{job}/{digest}"


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def publish_ticks_json(spark: SparkSession, root: str) -> DataFrame:
    """Silver ticks published as keyed JSON records by a checkpointed stream."""
    folder = job_folder(spark, "publish_ticks_json", root)
    drain(publish.start(stream_table(spark, root, "ticks"), folder, f"{folder}/checkpoint"))
    return publish.records(spark, folder)


def publish_series_json(spark: SparkSession, root: str) -> DataFrame:
    """The newest keyed JSON record of every candle and average, each series in its own topic."""
    folder = job_folder(spark, "publish_series_json", root)
    drain(publish.start_series(stream_table(spark, root, "ticks"), folder, f"{folder}/checkpoint"))
    publish.close_series(spark, folder)
    return publish.newest_records(spark, folder)


def bronze_to_silver_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Silver ticks written by the bronze-to-silver stream once it is drained."""
    folder = job_folder(spark, "bronze_to_silver_ticks", root)
    drain(silver.start(stream_table(spark, root, "raw_quotes"), folder, f"{folder}/checkpoint"))
    return silver.silver(spark, folder)


def _stream_candles(spark: SparkSession, root: str, minutes: int) -> DataFrame:
    folder = job_folder(spark, f"stream_candles_{minutes}m", root)
    drain(candles.start(stream_table(spark, root, "ticks"), folder, f"{folder}/checkpoint", minutes, DAY_MS))
    return candles.stored(spark, folder)


def stream_candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """1-minute candle table maintained by a stream of tick changes."""
    return _stream_candles(spark, root, 1)


def stream_candles_5m(spark: SparkSession, root: str) -> DataFrame:
    """5-minute candle table maintained by a stream of tick changes."""
    return _stream_candles(spark, root, 5)


def stream_candles_30m(spark: SparkSession, root: str) -> DataFrame:
    """30-minute candle table maintained by a stream of tick changes."""
    return _stream_candles(spark, root, 30)


def stream_candles_60m(spark: SparkSession, root: str) -> DataFrame:
    """60-minute candle table maintained by a stream of tick changes."""
    return _stream_candles(spark, root, 60)


def _stream_averages(spark: SparkSession, root: str, minutes: int) -> DataFrame:
    folder = job_folder(spark, f"stream_moving_avg_{minutes}m", root)
    drain(averages.start(stream_table(spark, root, "ticks"), folder, f"{folder}/checkpoint", minutes))
    averages.close(spark, folder, minutes)
    return averages.stored(spark, folder)


def stream_moving_avg_5m(spark: SparkSession, root: str) -> DataFrame:
    """Final 5-minute moving averages emitted once each by a stream."""
    return _stream_averages(spark, root, 5)


def stream_moving_avg_15m(spark: SparkSession, root: str) -> DataFrame:
    """Final 15-minute moving averages emitted once each by a stream."""
    return _stream_averages(spark, root, 15)


def stream_moving_avg_30m(spark: SparkSession, root: str) -> DataFrame:
    """Final 30-minute moving averages emitted once each by a stream."""
    return _stream_averages(spark, root, 30)


def serving_sink(spark: SparkSession, root: str) -> DataFrame:
    """The seven serving tables after a stream of keyed writes is applied."""
    folder = job_folder(spark, "serving_sink", root)
    drain(sink.start(stream_table(spark, root, "sink_records"), read_table(spark, root, "series_defs"), folder, f"{folder}/checkpoint"))
    return sink.tables(spark, folder)


def serving_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The last write of each key, deletions kept, after a stream that compacts its log every other batch."""
    folder = job_folder(spark, "serving_store_compaction", root)
    drain(sink.start(stream_table(spark, root, "sink_records"), read_table(spark, root, "series_defs"), folder,
                     f"{folder}/checkpoint", compact_every=2))
    return sink.compacted(spark, folder)


def rt_price_updates(spark: SparkSession, root: str) -> DataFrame:
    """Live price updates emitted by the stateful price stream."""
    folder = job_folder(spark, "rt_price_updates", root)
    drain(price.start(stream_table(spark, root, "sink_records"), folder, f"{folder}/checkpoint"))
    return price.stored(spark, folder)


def stream_price_gate_state(spark: SparkSession, root: str) -> DataFrame:
    """What the live price gate remembers of each ticker after all writes."""
    folder = job_folder(spark, "stream_price_gate_state", root)
    drain(price.start(stream_table(spark, root, "sink_records"), folder, f"{folder}/checkpoint"))
    return price.gate_state(spark, folder)


def quote_feed_ingest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every answer to a due poll of an enabled feed, landed unparsed in the bronze table by a stream."""
    folder = job_folder(spark, "quote_feed_ingest_rows", root)
    drain(ingest.start_recorded(stream_table(spark, root, "endpoint_answers"), read_table(spark, root, "feeds"),
                                f"{folder}/bronze", f"{folder}/checkpoint"))
    return ingest.in_arrival_order(spark, f"{folder}/bronze")


def poll_to_series_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole application over all recorded answers: polled, landed, decoded, and served as seven series."""
    folder = job_folder(spark, "poll_to_series_job", root)
    drain(application.start(stream_table(spark, root, "endpoint_answers"), read_table(spark, root, "feeds"), folder, f"{folder}/checkpoint"))
    return application.served(spark, folder)


def live_channels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the client channels: a stream keeps the store and its change feed, a second one follows the feed."""
    folder = job_folder(spark, "live_channels_job", root)
    defs = read_table(spark, root, "series_defs")
    drain(sink.start(stream_table(spark, root, "sink_records"), defs, f"{folder}/store", f"{folder}/store/checkpoint"))
    drain(channels.start(spark, defs, f"{folder}/store", f"{folder}/messages", f"{folder}/messages_checkpoint"))
    return channels.sent(spark, f"{folder}/messages")
