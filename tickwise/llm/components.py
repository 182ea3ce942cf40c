"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links (left[i], right[i])."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Alternates two steps until the links no longer change: every node links its
    larger neighbours to its smallest one, then its smaller neighbours to the
    smallest one. The links end as stars around each component's smallest node
    after a number of rounds that grows with the logarithm of a component's
    size. Each round works on link rows with aggregates that combine before
    the shuffle, and is written to the shared checkpoint folder. Links between
    a node and itself are ignored; nulls must be filtered before.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a != b").distinct()
        links = stored(large, "large")
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")) \
            .select("l.*").where("a != b").distinct()
        links = stored(small, "small")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
