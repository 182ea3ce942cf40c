"""Jobs that read the serving store's write log (sink_records)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import price_feed, serving, store
from tickwise.operators.store import AVERAGE_SERIES, CANDLE_SERIES, DOC_FIELDS
from tickwise.sources.tables import read_table

# The fixed moment that splits snapshot from follow in the snapshot-then-follow jobs.
SNAPSHOT_AS_OF = datetime(2025, 2, 10, 0, 0, 0, tzinfo=timezone.utc)
FOLLOW_SERIES = "STATS_1M"
FOLLOW_TICKER = "QRTX-USD"
FOLLOW_LOOKBACK_MINUTES = 120
BACKFILL_MINUTES = 120
# Candle minutes, and the averages shown with them.
CHARTS = {1: [], 5: [5], 30: [15, 30], 60: [5, 15, 30]}


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sink_records")


def _writes(spark: SparkSession, root: str) -> DataFrame:
    """Storable writes of every served series, one per seq."""
    return store.valid_writes(_records(spark, root), read_table(spark, root, "series_defs"))


def _stored(spark: SparkSession, root: str, series: list[str]) -> DataFrame:
    """The stored table of the named series after all writes."""
    writes = store.valid_writes(_records(spark, root), series=series)
    return store.present(writes)


def keyed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes as stored documents with a composite ``_id``."""
    return store.keyed_documents(_writes(spark, root))


def upsert_table(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the state its latest write left, deletions included."""
    return store.state(_writes(spark, root))


def tombstone_delete(spark: SparkSession, root: str) -> DataFrame:
    """Keys removed by tombstones, with the removing write and the version removed."""
    records = _records(spark, root)
    return store.tombstones(_writes(spark, root), store.seq_width(records))


def sink_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Writes that cannot be stored, with the reason."""
    return store.dead_letters(_records(spark, root), read_table(spark, root, "series_defs"))


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every applied write as insert, replace or delete with the full new row."""
    records = _records(spark, root)
    return store.change_feed(_writes(spark, root), store.seq_width(records)).drop("written_at")


def latest_price(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's close of its newest stored 1-minute candle."""
    return serving.latest_per_tick(_stored(spark, root, ["STATS_1M"]))


def price_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's latest price formatted for display."""
    return serving.price_labels(latest_price(spark, root))


def chart_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each stored candle with a UTC time label and a body colour."""
    return serving.chart_labels(_stored(spark, root, CANDLE_SERIES))


def chart_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Stored 1-minute candles and the three averages on one time axis per ticker."""
    return serving.overlays(_stored(spark, root, ["STATS_1M", *AVERAGE_SERIES]), {1: [5, 15, 30]}).drop("candle")


def chart_overlay_selections(spark: SparkSession, root: str) -> DataFrame:
    """Charts of every candle size, each with its own choice of averages."""
    return serving.overlays(_stored(spark, root, [*CANDLE_SERIES, *AVERAGE_SERIES]), CHARTS)


def served_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored candle series in the served shape."""
    return serving.served_candles(_stored(spark, root, CANDLE_SERIES))


def served_averages(spark: SparkSession, root: str) -> DataFrame:
    """Stored moving-average series in the served shape."""
    return serving.served_averages(_stored(spark, root, AVERAGE_SERIES))


def _recent(records: DataFrame, series: list[str]) -> DataFrame:
    """Stored rows labelled within the last minutes before the store's clock, the newest label of any present row.

    Series are filtered before the store is derived; its rows are few beside the writes, so they are aggregated once for the clock.
    """
    rows = store.present(store.valid_writes(records, series=series))
    return rows.where(F.col("ts") >= rows.agg(F.max("ts")).scalar() - BACKFILL_MINUTES * 60_000)


def candle_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recent stored candles of every ticker at all four frequencies."""
    rows = _recent(_records(spark, root), CANDLE_SERIES)
    return rows.select(serving.series_minutes().alias("frequency"), serving.row_id().alias("id"),
                       F.col("ts").alias("timestamp"), F.col("tick").alias("ticker"),
                       F.col("intra_avg").alias("avg"), "high", "low", "open", "close")


def average_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Recent stored moving averages of every ticker at all three sizes."""
    rows = _recent(_records(spark, root), AVERAGE_SERIES)
    return rows.select(serving.series_minutes().alias("frequency"), serving.row_id().alias("id"),
                       F.col("ts").alias("timestamp"), F.col("tick").alias("ticker"), "price")


def snapshot_at_time(spark: SparkSession, root: str) -> DataFrame:
    """The store as it stood at a fixed moment, every row tagged init."""
    writes = store.as_of(_writes(spark, root), SNAPSHOT_AS_OF)
    return (store.present(writes)
            .select(*store.KEY, F.lit("init").alias("op"), "last_seq", *DOC_FIELDS))


def follow_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes after the snapshot moment to one series and ticker from a lookback cutoff."""
    cutoff_ms = int(SNAPSHOT_AS_OF.timestamp() * 1000) - FOLLOW_LOOKBACK_MINUTES * 60_000
    # The key alone decides these filters, so they leave each key's history whole and reach the file scan.
    records = _records(spark, root).where((F.col("series") == FOLLOW_SERIES) & (F.col("tick") == FOLLOW_TICKER)
                                          & (F.col("ts") >= cutoff_ms))
    writes = store.valid_writes(records, read_table(spark, root, "series_defs"))
    return (store.change_feed(writes, store.seq_width(records)).where(F.col("written_at") > F.lit(SNAPSHOT_AS_OF))
            .select("seq", "op", serving.row_id().alias("id"), F.col("ts").alias("timestamp"),
                    F.col("tick").alias("ticker"), "low", "high", "open", "close", "intra_avg"))


def fold_series(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot plus later changes folded by row id: the store after all writes."""
    return (store.present(_writes(spark, root))
            .select("series", serving.row_id().alias("id"), F.col("ts").alias("timestamp"),
                    F.col("tick").alias("ticker"), *DOC_FIELDS))


def price_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which 1-minute candle changes reach live price subscribers."""
    records = _records(spark, root)
    width = store.seq_width(records)
    gated = price_feed.gate(price_feed.candle_changes(records, width), width)
    return gated.select("seq", "tick", "ts", "op", "latest_ts", "passed", "price")


def price_direction(spark: SparkSession, root: str) -> DataFrame:
    """Each passing live price update with its colour and direction."""
    records = _records(spark, root)
    width = store.seq_width(records)
    gated = price_feed.gate(price_feed.candle_changes(records, width), width)
    return (price_feed.updates(gated, width)
            .select("seq", "tick", "price", "prev_price", "color", "direction"))


def price_subscription_at_time(spark: SparkSession, root: str) -> DataFrame:
    """A live price subscription opened at a fixed moment: each ticker's stored price, then the changes that pass."""
    records = _records(spark, root)
    return price_feed.subscription(records, SNAPSHOT_AS_OF, store.seq_width(records))
