"""Near-duplicate embeddings by exact products of quantised tiles.

Vectors are scaled to length 1 and rounded to 8-bit integers with a scale of
their own. For vectors u, v with rounded forms p, q, the product p.q misses u.v
by at most |u - p| |v| + |p| |v - q|, both measured when rounding; the bound is
added to every product, and only pairs that may reach the threshold are
computed again in double precision.

Candidates come from signs of random projections: a few tables of buckets whose
number and width follow from the number of vectors and the wanted recall at the
threshold, so that buckets keep their size when the input grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components, local_roots
from tickwise.llm.storage import stored
from tickwise.llm.tiles import tile_pairs

BUCKET_ROWS = 1024
RECALL = 0.999
_BLOCK = 1024


def projection_tables(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(tables, bits per table): a pair at ``threshold`` shares a bucket in some table with probability ``recall``."""
    same_sign = 1 - math.acos(threshold) / math.pi
    bits = max(1, round(math.log2(max(2, vectors) / BUCKET_ROWS)))
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_sign**bits))), bits


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit rows as float32, scale, |row - rounded row|) of rows of length 1.

    Products of up to 1,000 such rounded components are whole numbers that float32 adds exactly.
    """
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    return rounded.astype(np.float32), scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def _tile_links(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Of each vector: links counted here and the smallest vector that it reaches in the tile pair."""
        rows = rows.sort_values("vec_id", ignore_index=True)
        table, across = int(rows["table"].iloc[0]), rows["tile_a"].iloc[0] != rows["tile_b"].iloc[0]
        unit = np.stack(rows["embedding"]).astype(np.float64)
        unit /= np.abs(unit).max(axis=1)[:, None]
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        small, scale, missed = quantised(unit)
        keys, tile, copies = np.stack(rows["keys"]), rows["tile"].to_numpy(), rows["copies"].to_numpy()
        n, root, count = len(rows), np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for i in range(0, n, _BLOCK):
            for j in range(i, n, _BLOCK):
                a, b = slice(i, i + _BLOCK), slice(j, j + _BLOCK)
                near = (small[a] @ small[b].T) * (scale[a, None] * scale[None, b])
                # |p| is at most |u| + |u - p|; the last term is for the rounding of these sums themselves.
                near += missed[a, None] + (1 + missed[a, None]) * missed[None, b] + 1e-6
                left, right = np.nonzero(near >= threshold)
                left, right = left + i, right + j
                keep = left < right
                if across:
                    keep &= tile[left] != tile[right]
                left, right = left[keep], right[keep]
                # A pair counts in the first table whose bucket it shares.
                for t in range(table):
                    first = keys[left, t] != keys[right, t]
                    left, right = left[first], right[first]
                sure = np.concatenate([np.einsum("ij,ij->i", unit[left[k:k + 65536]], unit[right[k:k + 65536]]) >= threshold
                                       for k in range(0, len(left), 65536)] or [np.zeros(0, bool)])
                left, right = left[sure], right[sure]
                count += np.bincount(left, copies[right], n).astype(np.int64) + np.bincount(right, copies[left], n).astype(np.int64)
                root = local_roots(n, np.concatenate([np.arange(n), left]), np.concatenate([root, right]))
        some = count > 0
        ids = rows["vec_id"].to_numpy()
        return pd.DataFrame({"a": ids[some], "b": ids[root[some]], "links": count[some]})
    return links


def _signs(embedding: Column, tables: dict[int, tuple[int, int]], seed: int) -> Column:
    """The key of each vector in each table of its length; none for lengths that ``tables`` leaves out."""
    directions: dict[int, np.ndarray] = {}

    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        out, lengths = [[]] * len(vectors), np.array([len(v) for v in vectors], int)
        for length in set(lengths.tolist()) & tables.keys():
            count, bits = tables[length]
            if length not in directions:
                directions[length] = np.random.default_rng(seed).standard_normal((length, count * bits))
            own = np.flatnonzero(lengths == length)
            above = (np.stack(vectors.iloc[own]).astype(np.float64) @ directions[length] > 0).reshape(len(own), -1, bits)
            for i, key in zip(own.tolist(), above @ (1 << np.arange(bits, dtype=np.int64))):
                out[i] = key
        return pd.Series(out, dtype=object)
    return keys(embedding)


def near_vectors(embeddings: DataFrame, threshold: float, seed: int = 7) -> DataFrame:
    """Links of all rows of ``embeddings`` (vec_id, embedding) with cosine ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept (whether
    that is the vector itself). Equal vectors are compared once and counted by
    their number. Vectors link with others of their own length only. A vector
    that is null, all zero, or has a null or non-finite component links with nothing. Rows
    without a vec_id are left out of the comparison; rows that repeat a vec_id
    with an equal vector are vectors of their own.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.coalesce(F.exists("embedding", lambda x: x != 0)
                        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    distinct = stored(rows.where(usable & F.col("vec_id").isNotNull()).groupBy("embedding")
                      .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    # Few rows: n different lengths take n * n / 2 components at least.
    lengths = distinct.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows")).where("rows > 1").collect()
    tables = {r["n"]: projection_tables(r["rows"], threshold) for r in lengths}
    buckets = distinct.withColumn("keys", _signs(F.col("embedding"), tables, seed)).select("*", F.posexplode("keys").alias("table", "key")) \
        .withColumn("bucket", F.struct(F.size("embedding").alias("length"), "table", "key")).drop("table", "key") \
        .withColumn("embedding", F.col("embedding").cast("array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"))
    found = stored(tile_pairs(buckets, "vec_id").select("*", "bucket.*").drop("bucket").groupBy("length", "table", "key", "tile_a", "tile_b")
                   .applyInPandas(_tile_links(threshold), "a long, b long, links long"), "found")
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    of_vector = distinct.join(links, distinct.vec_id == links.node, "left").drop("node") \
        .join(groups, distinct.vec_id == groups.node, "left") \
        .select(F.col("embedding").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(of_vector, F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")) == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
