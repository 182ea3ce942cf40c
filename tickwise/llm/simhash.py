"""SimHash near-duplicates, compared on vertical bit planes.

Fingerprints within ``radius`` bits must agree on at least one of ``radius + 1``
blocks of bits, so only fingerprints that share (the low bits of) a block are
compared. Inside a bucket, bit ``p`` of all fingerprints is stored side by side
in plane ``p``: one XOR compares that bit of 64 documents, and two counters with
carries, also one bit per document, add up the differences. A block of
documents is left as soon as all its distances are over the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components, local_roots
from tickwise.llm.storage import stored
from tickwise.llm.tiles import tile_pairs
from tickwise.llm.words import Words, word_slices

SEED = 42
BITS = 64
BUCKET_ROWS = 1024
_LANES = np.uint64(0x0001000100010001)
_MOST_IN_A_LANE = 65535


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each ``length`` consecutive words joined by a space, and their number per text.

    A text with fewer words has one shingle of all its words; without words it has none.
    """
    sizes = words.ends - words.starts
    gaps = np.arange(len(sizes))
    spaced = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    inside = np.repeat(words.starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    spaced[np.arange(int(sizes.sum())) + np.repeat(gaps, sizes)] = words.data[inside]
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes

    in_text = np.diff(words.bounds)
    counts = np.where(in_text >= length, in_text - length + 1, np.minimum(in_text, 1))
    first = np.repeat(words.bounds[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    last = first + np.repeat(np.minimum(in_text, length), counts) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())]
    return np.array(hashes, np.uint64), counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text: the bits set in over half of its hashes; 0 for a text without any."""
    starts = np.cumsum(counts) - counts
    cuts = np.unique(np.concatenate([starts[counts > 0], np.arange(0, len(hashes), _MOST_IN_A_LANE)])).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return out
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)  # four counters of 16 bits
        for lane in range(4):
            total = np.bincount(owner[cuts], (sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF), len(counts))
            out |= (total * 2 > counts).astype(np.uint64) << np.uint64(16 * lane + shift)
    return out


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every document; fingerprint is a signed long.

    Words are runs without white space in the whole text, with A-Z in lower case. Null and empty texts
    have fingerprint 0. ``text_hash`` tells apart rows that share a doc_id.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(*shingle_hashes(w, shingle_words)) for w in word_slices(batch["text"], lower=True)]
            bits = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(digest, "doc_id long, text_hash long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``[BITS, ceil(n / 64)]``: plane ``p`` holds bit ``p`` of every value, 64 values to a word."""
    columns = np.zeros((-(-len(values) // 64) * 64, 8), np.uint8)
    columns[:len(values)] = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(columns, axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int, block: int = 64) -> np.ndarray:
    """``[queries, planes.shape[1]]``: a set bit marks a value at most ``radius`` bits from the query."""
    out = np.zeros((len(queries), planes.shape[1]), np.uint64)
    digits = (radius + 1).bit_length()
    for q in range(0, len(queries), block):
        some = queries[q:q + block]
        for c in range(0, planes.shape[1], block):
            part = planes[:, c:c + block]
            # The counter starts so that it overflows with the (radius + 1)th difference.
            start = (1 << digits) - radius - 1
            counter = [np.full((len(some), part.shape[1]), ~np.uint64(0) if start >> d & 1 else np.uint64(0)) for d in range(digits)]
            over = np.zeros((len(some), part.shape[1]), np.uint64)
            for p in range(BITS):
                asked = np.where(some >> np.uint64(p) & np.uint64(1), ~np.uint64(0), np.uint64(0))
                carry = part[p][None, :] ^ asked[:, None]
                for d in range(digits):
                    counter[d], carry = counter[d] ^ carry, counter[d] & carry
                over |= carry
                if p % 4 == 3 and over.min() == ~np.uint64(0):
                    break
            out[q:q + block, c:c + block] = ~over
    return out


def _marked_pairs(marks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    rows, at = np.nonzero(marks)
    lanes = np.unpackbits(marks[rows, at].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, lane = np.nonzero(lanes)
    left, right = rows[pair], at[pair] * 64 + lane
    return left[right < n], right[right < n]


def _tile_links(radius: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Each fingerprint with the smallest one that it reaches inside the tile pair."""
        values = np.sort(rows["fingerprint"].unique())
        bits = values.view(np.uint64)
        planes, root = bit_planes(bits), np.arange(len(bits))
        for q in range(0, len(bits), 256):
            left, right = _marked_pairs(within_radius(bits[q:q + 256], planes, radius), len(bits))
            root = local_roots(len(bits), np.concatenate([np.arange(len(bits)), left + q]), np.concatenate([root, right]))
        linked = root != np.arange(len(bits))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})
    return links


def near_groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, group) of all fingerprints that link with another one at ``radius`` or fewer bits.

    ``group`` names the smallest fingerprint reachable over links. Equal
    fingerprints are compared once, however many documents have them.
    """
    distinct = stored(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    width = BITS // (radius + 1)
    # As many bits of a block as leave about BUCKET_ROWS fingerprints to a bucket.
    used = min(width, max(1, round(math.log2(max(2, distinct.count()) / BUCKET_ROWS))))
    blocks = [F.shiftright("fingerprint", i * width).bitwiseAND(F.lit((1 << used) - 1)) + F.lit(i << width)
              for i in range(radius + 1)]
    buckets = distinct.select("fingerprint", F.explode(F.array(*blocks)).alias("bucket"))
    links = tile_pairs(buckets, "fingerprint").groupBy("bucket", "tile_a", "tile_b") \
        .applyInPandas(_tile_links(radius), "a long, b long")
    return connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))


def near_duplicates(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, first) of every row of ``documents`` (doc_id, text).

    Documents link if their fingerprints differ in ``radius`` bits or fewer;
    component_id is the smallest doc_id reachable over links, null only if no
    document of the component has a doc_id. ``first`` marks the row that stands
    for its component: the one with that doc_id (of several, the smallest
    text_hash; fully equal rows are all marked).
    """
    prints = stored(fingerprints(documents, shingle_words), "prints")
    groups = near_groups(prints, radius)
    grouped = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    grouped = stored(grouped, "grouped")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = grouped.groupBy("group").agg(F.min(order).alias("first"))
    return grouped.join(firsts, "group").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("first"))


def one_of_each_group(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates; all columns stay as they are."""
    stays = near_duplicates(documents, shingle_words, radius).where("first") \
        .select(F.col("doc_id").alias("stay_id"), F.col("text_hash").alias("stay_hash")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(stays, F.xxhash64("row.text").eqNullSafe(F.col("stay_hash")) & F.col("row.doc_id").eqNullSafe(F.col("stay_id"))) \
        .dropDuplicates(["stay_id", "stay_hash"]).select("row.*")
