"""Whole-pipeline jobs: the continuous job, a batch rebuild from bronze, and routed storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import decode, serving, store
from tickwise.operators.clock import with_clock
from tickwise.operators.scan import chunk_width
from tickwise.plans.market import series_from_clocked
from tickwise.plans.streams import drain, job_folder
from tickwise.sources.tables import read_table, stream_table
from tickwise.streaming import pipeline

ROUTED_SCHEMA = ("series string, date date, tick string, ts bigint, kind string, low double, high double, "
                 "open double, close double, intra_avg double, price double")
ROUTED_COLUMNS = [c.split()[0] for c in ROUTED_SCHEMA.split(", ")]


def write_routed(rows: DataFrame, path: str) -> None:
    """Store rows split by series and UTC date, replacing what the table held.

    Rows of a date meet before they are written, so a folder has few files; a large date is split by size.
    """
    (rows.select(*ROUTED_COLUMNS).hint("rebalance", "series", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("series", "date").parquet(path))


def read_routed(spark: SparkSession, path: str, series: str | None = None) -> DataFrame:
    """Routed rows, all or one series by name (only that series' folders are read)."""
    out = spark.read.schema(ROUTED_SCHEMA).parquet(path)
    if series is not None:
        out = out.where(F.col("series") == series)
    return out.select(*ROUTED_COLUMNS)


def route_series(spark: SparkSession, root: str) -> DataFrame:
    """The serving rows of all seven series stored split by series and date, read back."""
    defs = read_table(spark, root, "series_defs")
    stored = store.present(store.valid_writes(read_table(spark, root, "sink_records"), defs))
    path = f"{job_folder(spark, 'route_series', root)}/table"
    write_routed(serving.routed(stored, defs), path)
    return read_routed(spark, path)


def rebuild_serving_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Replay all bronze history in batch and rebuild the seven serving tables."""
    raw = read_table(spark, root, "raw_quotes")
    defs = read_table(spark, root, "series_defs")
    ticks = decode.to_ticks(raw)
    width = chunk_width(raw.select("offset"), "offset")
    rows = series_from_clocked(with_clock(ticks, width), stream_time=ticks.agg(F.max("ts_ms")).scalar(), ticks=width.rows)
    path = f"{job_folder(spark, 'rebuild_serving_from_bronze', root)}/table"
    write_routed(serving.routed(rows, defs), path)
    return read_routed(spark, path).drop("date", "kind")


def continuous_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the continuous job over the bronze table until drained; return the serving store."""
    folder = job_folder(spark, "continuous_stats_job", root)
    drain(pipeline.start(stream_table(spark, root, "raw_quotes"), folder, f"{folder}/checkpoint"))
    pipeline.close(spark, folder)
    return pipeline.serving_store(spark, folder)
