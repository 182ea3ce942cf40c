"""Comparing all rows of a bucket with each other without bringing a large bucket into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TILE = 4096


def tile_pairs(rows: DataFrame, order: str, rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """Deal the rows of each ``bucket`` to groups (bucket, tile_a, tile_b) in which every pair meets once.

    A bucket is cut into tiles of about ``rows_per_tile`` rows by a hash of
    ``order``; a group has the rows of one tile, or of two tiles whose rows are to
    be compared across only. ``tile`` is the row's own tile. A bucket of one
    tile, the usual case, is one group.
    """
    large = rows.groupBy("bucket").agg(F.ceil(F.count("*") / rows_per_tile).cast("int").alias("tiles")).where("tiles > 1")
    dealt = rows.join(large, "bucket", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), order), F.col("tiles")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other")) \
        .drop("tiles", "other")
