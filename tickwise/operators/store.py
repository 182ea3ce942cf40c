"""The keyed serving store, derived from its write log.

Every write names a series, a key (tick, ts) and the full new row (``doc``);
a null ``doc`` is a tombstone that deletes the key. The write log is the
source of truth: the stored table is the last write per key, the change feed
labels each write against the key's previous write, and the store at any
moment is the last write per key among those made by then. Retried batches
repeat writes exactly, so every derivation first keeps one row per ``seq``,
which makes replays idempotent.

Per-key "previous write" lookups use the chunked scan, so a key written a
huge number of times is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.scan import Chunking, Scan, chunk_width, prefix_scan

DOC_FIELDS = ["low", "high", "open", "close", "intra_avg", "price"]
KEY = ["series", "tick", "ts"]
CANDLE_SERIES = ["STATS_1M", "STATS_5M", "STATS_30M", "STATS_60M"]
AVERAGE_SERIES = ["MOVING_5M_AVG", "MOVING_15M_AVG", "MOVING_30M_AVG"]
CANDLE_FIELDS = ["low", "high", "open", "close", "intra_avg"]

UNKNOWN_SERIES = "unknown series"
NULL_KEY = "null key"


def doc_columns(doc: str = "doc") -> list[Column]:
    return [F.col(f"{doc}.{f}").alias(f) for f in DOC_FIELDS]


def one_per_seq(records: DataFrame) -> DataFrame:
    """Writes, one row per ``seq`` (rows sharing a seq are copies of one write)."""
    return records.dropDuplicates(["seq"])


def with_validity(records: DataFrame, series_defs: DataFrame) -> DataFrame:
    """Add ``error``: 'unknown series', 'null key', or null for a storable write."""
    defs = series_defs.select("series").distinct().withColumn("_known", F.lit(True))
    flagged = records.join(defs, "series", "left").fillna({"_known": False}).select(*records.columns, "_known")
    error = (F.when(~F.col("_known") | F.col("series").isNull(), UNKNOWN_SERIES)
             .when(F.col("tick").isNull() | F.col("ts").isNull(), NULL_KEY))
    return flagged.withColumn("error", error).drop("_known")


def valid_writes(records: DataFrame, series_defs: DataFrame | None = None,
                 series: list[str] | None = None) -> DataFrame:
    """Storable writes, one per seq: a served series and a full key.

    Pass ``series_defs`` to accept every served series, or ``series`` to keep
    only the named ones.
    """
    if series is not None:
        out = records.where(F.col("series").isin(series))
    else:
        out = with_validity(records, series_defs).where(F.col("error").isNull()).drop("error")
    out = out.where(F.col("tick").isNotNull() & F.col("ts").isNotNull())
    return one_per_seq(out)


def dead_letters(records: DataFrame, series_defs: DataFrame) -> DataFrame:
    """Writes that cannot be stored, with the first failing check."""
    bad = with_validity(records, series_defs).where(F.col("error").isNotNull())
    return one_per_seq(bad).select("seq", "series", "tick", "ts", "error")


def keyed_documents(writes: DataFrame) -> DataFrame:
    """Writes as stored documents: the key promoted into ``_id``, the body flattened."""
    return writes.select(
        "seq", "series",
        F.struct("tick", "ts").alias("_id"),
        F.col("doc").isNull().alias("tombstone"),
        *doc_columns(),
    )


def state(writes: DataFrame) -> DataFrame:
    """Per key, the row its latest write left: ``last_seq``, ``writes``, ``deleted``, doc fields.

    A hash aggregate with partial aggregation, so a hot key costs one row per
    task before the shuffle.
    """
    agg = writes.groupBy(*KEY).agg(
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("writes"),
        F.max_by(F.struct(F.col("doc").isNull().alias("deleted"), "doc"), "seq").alias("_last"),
    )
    return agg.select(*KEY, "last_seq", "writes", F.col("_last.deleted").alias("deleted"),
                      *doc_columns("_last.doc"))


def present(writes: DataFrame) -> DataFrame:
    """The stored table: keys whose latest write has a document."""
    return state(writes).where(~F.col("deleted")).drop("deleted")


def as_of(writes: DataFrame, moment) -> DataFrame:
    """Writes made up to ``moment`` (inclusive)."""
    return writes.where(F.col("written_at") <= F.lit(moment))


def with_previous(writes: DataFrame, width: int, key: list[str] | None = None) -> DataFrame:
    """Add ``prev``: struct(seq, tombstone) of the key's previous write in seq order, or null."""
    key = key or KEY
    prev = F.struct(F.col("seq").alias("seq"), F.col("doc").isNull().alias("tombstone"))
    return prefix_scan(writes, key, "seq", [Scan("prev", prev, "last", exclusive=True)], width)


def labelled(writes: DataFrame, width: int, key: list[str] | None = None) -> DataFrame:
    """Writes with ``op``: insert, replace, delete, or null for a tombstone of an absent key."""
    w = with_previous(writes, width, key)
    was_present = F.col("prev").isNotNull() & ~F.col("prev.tombstone")
    op = (F.when(F.col("doc").isNotNull() & was_present, "replace")
          .when(F.col("doc").isNotNull(), "insert")
          .when(was_present, "delete"))
    return w.withColumn("op", op)


def change_feed(writes: DataFrame, width: int) -> DataFrame:
    """Every write that changes the store, labelled insert, replace or delete."""
    return (labelled(writes, width).where(F.col("op").isNotNull())
            .select("seq", *KEY, "op", *doc_columns(), "written_at"))


def tombstones(writes: DataFrame, width: int | Chunking) -> DataFrame:
    """Each tombstone with the write whose row it removed, and whether it is the key's last write."""
    w = with_previous(writes, width)
    chunks = width if isinstance(width, Chunking) else Chunking(0, width)
    later = prefix_scan(
        w.withColumn("_rev", -F.col("seq")), KEY, "_rev",
        [Scan("_next", F.col("seq"), "last", exclusive=True)], chunks.reversed())
    removed = F.when(F.col("prev").isNotNull() & ~F.col("prev.tombstone"), F.col("prev.seq"))
    return (later.where(F.col("doc").isNull())
            .select(*KEY, "seq", removed.alias("removed_seq"), F.col("_next").isNull().alias("final")))


def seq_width(records: DataFrame) -> Chunking:
    """Chunks for scans in seq order, sized from the raw write log."""
    return chunk_width(records.select("seq"), "seq")
