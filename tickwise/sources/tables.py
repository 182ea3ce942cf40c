"""Declared schemas of the stored tables, and a reader that uses them.

Schemas are fixed here rather than inferred, so a stream over new files and a
batch replay see exactly the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # bronze: one row per landed poll response, body unparsed
    "raw_quotes": "offset bigint, feed_id bigint, ticker string, value string, received_at timestamp",
    # silver: one row per decoded tick
    "ticks": "offset bigint, ticker string, price double, ts_ms bigint",
    # polled quote endpoints
    "feeds": ("feed_id bigint, ticker string, venue string, url string, poll_ms int, "
              "enabled boolean, added_at timestamp, note string"),
    # what each endpoint answered when it was asked
    "endpoint_answers": "answer_id bigint, feed_id bigint, asked_ms bigint, answered_at timestamp, body string",
    # keyed writes to the serving tables, in write order
    "sink_records": ("seq bigint, batch_id bigint, series string, tick string, ts bigint, "
                     "doc struct<low:double,high:double,open:double,close:double,"
                     "intra_avg:double,price:double>, written_at timestamp"),
    # client requests to the serving channels
    "subscriptions": ("request_id bigint, client_id string, channel string, ticker string, "
                      "frequency string, backfill string, requested_at timestamp"),
    # when the sessions of client requests ended
    "disconnects": "request_id bigint, closed_at timestamp, reason string",
    # the seven served series
    "series_defs": ("series string, kind string, minutes int, advance_minutes int, "
                    "label string, emit string, channel string"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table under ``root`` as a stream of new files.

    A table stored as a folder of part files is followed as that folder; a
    table stored as one file is followed through its parent folder, filtered
    to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
