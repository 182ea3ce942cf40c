"""Removing passages that an earlier document already has.

A window is a fixed number of consecutive words. Every window has a Rabin-Karp
hash; the hashes are counted in Spark, and a word goes if it lies in a window
that also starts in a document with a smaller doc_id. Overlapping windows merge
into maximal removal intervals.

Most windows occur once, and shuffling them all would move several times the
input. So each window first names its smallest inner hash, of a few words:
equal windows name the same one, and neighbours mostly share it. Only windows
whose inner hash occurs in several documents can repeat, and only they are
counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import Words, whole_windows, window_hashes, word_hashes, word_slices

INNER_WORDS = 5
HASH_ROWS = "key long, hash long, doc_id long, state int"
ALONE, FIRST, LATER = range(3)


def inner_hashes(hashes: np.ndarray, length: int, inner: int = INNER_WORDS) -> np.ndarray:
    """For each window of ``length`` words the smallest hash of ``inner`` consecutive words in it."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    inner = min(inner, length)
    low, width, wanted = window_hashes(hashes, inner), 1, length - inner + 1
    while width < wanted:  # the minimum of ``width`` hashes from two shorter runs that may overlap
        step = min(width, wanted - width)
        low, width = np.minimum(low[:len(low) - step], low[step:]), width + step
    return low


def _each_text(lists: pa.Array, first: int, words: Words, of_window: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each window's hash is in its text's list (``lists`` has one sorted list per row, or null)."""
    out = np.zeros(len(hashes), bool)
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(np.diff(offsets)[first:first + words.texts]):
        own = slice(*np.searchsorted(of_window, [i, i + 1]))
        out[own] = np.isin(hashes[own].view(np.int64), values[offsets[first + i]:offsets[first + i + 1]])
    return out


def _slices(batch: pa.RecordBatch, length: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of each slice of texts, the start of each whole window, its text and the hash of each word."""
    for words in word_slices(batch["text"]):
        starts = np.flatnonzero(whole_windows(words, length))
        yield words, starts, words.text_of_word()[starts], word_hashes(words)


def _hash_rows(length: int, pick: Callable) -> Callable:
    """Rows (key, hash, doc_id, state) of the hashes that ``pick`` gives for the windows of each text.

    Documents of a slice that share a hash are told apart here: ALONE has no other, FIRST is the first of
    several and LATER is one of the rest. Only the first two must meet the rest of the table under their
    hash; later ones have a key of their own, so a passage in a large part of all documents sends one row
    per slice to one key.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, named = batch["doc_id"].fill_null(0).to_numpy(), batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            for words, starts, text, hashes in _slices(batch, length):
                found, text = pick(batch, words, starts, text, hashes)
                new = named[words.first_row + text]
                new[1:] &= (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                found, docs = found[new].view(np.int64), ids[words.first_row + text[new]]
                order = np.lexsort((docs, found))
                found, docs = found[order], docs[order]
                again = np.zeros(len(found), bool)
                again[1:] = found[1:] == found[:-1]
                copy = again.copy()
                copy[1:] &= docs[1:] == docs[:-1]
                first = np.maximum.accumulate(np.where(again, 0, np.arange(len(found))))
                found, docs, later = found[~copy], docs[~copy], (docs > docs[first])[~copy]
                shared = np.append(later[1:] & (found[1:] == found[:-1]), False) & ~later if len(later) else later
                state = np.where(later, LATER, np.where(shared, FIRST, ALONE)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.where(later, docs, found)), pa.array(found), pa.array(docs), pa.array(state)],
                                                 ["key", "hash", "doc_id", "state"])
    return rows


def _shared(rows: DataFrame, first_too: bool) -> DataFrame:
    """(of_doc, hashes): per document its hashes that earlier documents have too; with ``first_too`` also
    those that only later ones have."""
    of_key = Window.partitionBy("key", "apart")
    seen = rows.withColumn("apart", F.col("state") == LATER)
    seen = seen.withColumn("first", F.min("doc_id").over(of_key)) \
        .withColumn("last", F.max("doc_id").over(of_key))
    shared = (F.col("state") != ALONE) | (F.col("first") < F.col("last"))
    earlier = (F.col("state") == LATER) | (F.col("first") < F.col("doc_id"))
    return seen.where(shared if first_too else earlier) \
        .groupBy(F.col("doc_id").alias("of_doc")).agg(F.sort_array(F.collect_set("hash")).alias("hashes"))


def _joined(documents: DataFrame, lists: DataFrame) -> DataFrame:
    return documents.join(lists, documents.doc_id == lists.of_doc, "left").select("doc_id", "text", "hashes")


def remove_repeats(documents: DataFrame, window_words: int) -> DataFrame:
    """What is left of each row of ``documents`` (doc_id, text) without passages of earlier documents.

    Returns doc_id, n_words, n_removed, removed (the maximal intervals, as
    [first word, word after the last]) and kept_sha256 (of the kept words,
    joined by one space). Words are runs without white space, compared as they
    are. All windows are judged on the input. Null and empty texts have no
    words; texts shorter than a window lose none. Documents without a doc_id
    neither lose words nor take them from others. Rows with the same doc_id
    are one document: they don't take words from each other.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")

    def inner(batch, words, starts, text, hashes):
        return inner_hashes(hashes, window_words)[starts], text

    def candidates(batch, words, starts, text, hashes):
        may = _each_text(batch["hashes"], words.first_row, words, text, inner_hashes(hashes, window_words)[starts])
        return window_hashes(hashes, window_words)[starts[may]], text[may]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, starts, text, hashes in _slices(batch, window_words):
                gone = _each_text(batch["hashes"], words.first_row, words, text, window_hashes(hashes, window_words)[starts])
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, starts[gone], 1)
                np.add.at(depth, starts[gone] + window_words, -1)
                removed = np.cumsum(depth)[:-1] > 0
                yield pa.RecordBatch.from_arrays(_results(batch, words, removed), ["doc_id", "n_words", "n_removed", "removed", "kept_sha256"])

    # Both joins read the same texts, which are dealt out by doc_id once.
    several = _shared(docs.mapInArrow(_hash_rows(window_words, inner), HASH_ROWS), first_too=True)
    earlier = _shared(_joined(docs, several).mapInArrow(_hash_rows(window_words, candidates), HASH_ROWS), first_too=False)
    return _joined(docs, earlier).mapInArrow(
        digests, "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept_sha256 string")


def _results(batch: pa.RecordBatch, words: Words, removed: np.ndarray) -> list[pa.Array]:
    intervals, hexes, lost = [], [], []
    data, starts, ends = words.data.tobytes(), words.starts.tolist(), words.ends.tolist()
    for i in range(words.texts):
        a, b = int(words.bounds[i]), int(words.bounds[i + 1])
        own = removed[a:b]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
        intervals.append(edges.reshape(-1, 2).tolist())
        lost.append(int(own.sum()))
        kept = b" ".join([data[starts[w]:ends[w]] for w in (np.flatnonzero(~own) + a).tolist()])
        hexes.append(hashlib.sha256(kept).hexdigest())
    return [batch["doc_id"].slice(words.first_row, words.texts), pa.array(np.diff(words.bounds).astype(np.int64)),
            pa.array(lost, pa.int64()), pa.array(intervals, pa.list_(pa.list_(pa.int64()))), pa.array(hexes, pa.string())]
