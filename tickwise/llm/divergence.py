"""How far the vocabularies of a language's sources differ.

Each group (a language's documents from one source) gives every term a price:
its smoothed share of the group's words, in billionths. Groups are compared by
the chi-squared distance of their prices, and each group's own terms are those
that it uses more than its language does. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.quadtree import pair_sums
from tickwise.llm.storage import stored
from tickwise.llm.words import word_slices

# Letters of ASCII and every byte of other characters make up terms.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[0x41:0x5B] = TERM_BYTES[0x61:0x7B] = TERM_BYTES[0x80:] = True
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
ROWS_PER_TILE = 64
COLUMNS_PER_TILE = 4096
_SLICE_BYTES = 16 << 20


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) of slices of the table: occurrences, and how many documents hold the term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            group_of_text = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            for words in word_slices(batch["text"], TERM_BYTES, lower=True, max_bytes=_SLICE_BYTES):
                bounds = np.append(0, np.cumsum(words.ends - words.starts))
                letters = pa.py_buffer(words.data[TERM_BYTES[words.data]])
                terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(bounds), letters]).dictionary_encode()
                different = max(1, len(terms.dictionary))
                in_text, count = np.unique(words.text_of_word() * different + terms.indices.to_numpy(), return_counts=True)
                group = group_of_text[words.first_row:][in_text // different]
                cells, cell = np.unique(group * different + in_text % different, return_inverse=True)
                total = np.zeros(len(cells), np.int64)
                np.add.at(total, cell, count)
                group, term = np.divmod(cells, different)
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(group // max(1, len(sources.dictionary)))),
                    sources.dictionary.take(pa.array(group % max(1, len(sources.dictionary)))),
                    terms.dictionary.take(pa.array(term)).cast(pa.binary()).cast(pa.string()),
                    pa.array(total), pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64))],
                    ["lang", "source", "term", "count", "docs"])

    return documents.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, count long, docs long")


def _price(count: str, words: str, terms: str) -> Column:
    """A term's smoothed share of the words, in billionths; decimals hold any count exactly."""
    return F.expr(f"1 + (cast(1000000000 as decimal(20, 0)) * (coalesce({count}, 0) + 1)) div ({words} + {terms})")


def _tile_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, row, other, part, seen): each tile's sum for pairs of groups, over the ``seen`` terms that it has cells of.

    ``cells`` has lang, number, terms, term and price; ``groups`` lang, number, groups, terms and absent. A tile holds the
    terms of one share of a language, and two bands of its groups.
    """
    tiles = F.ceil(F.col("terms") / COLUMNS_PER_TILE)
    bands = F.ceil(F.col("groups") / ROWS_PER_TILE).cast("int")
    band = F.floor(F.col("number") / ROWS_PER_TILE).cast("int")
    marked = (cells.withColumn("tile", F.pmod(F.xxhash64("term"), tiles)).select("lang", "tile", "number", "groups", "term", "price")
              .unionByName(groups.where("terms > 0").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
                           .select("lang", "tile", "number", "groups", F.lit(None).cast("string").alias("term"), F.col("absent").alias("price"))))
    paired = marked.withColumn("other", F.explode(F.sequence(F.lit(0), bands - 1))) \
        .select("lang", "tile", "number", "term", "price", F.least(band, "other").alias("left"), F.greatest(band, "other").alias("right"))

    def summed(tile: pa.Table) -> pa.Table:
        left, right = tile["left"][0].as_py(), tile["right"][0].as_py()
        number, price = tile["number"].to_numpy(), tile["price"].to_numpy()
        terms = tile["term"].combine_chunks().dictionary_encode()
        absent_row = terms.indices.is_null().to_numpy(zero_copy_only=False)
        column = terms.indices.fill_null(0).to_numpy()
        sides = []
        for band in (left, right):
            here = number // ROWS_PER_TILE == band
            row = number - band * ROWS_PER_TILE
            absent = np.zeros(row[here].max() + 1, np.int64)
            absent[row[here & absent_row]] = price[here & absent_row]
            matrix = np.zeros((len(absent), len(terms.dictionary)), np.int64)
            matrix[row[here & ~absent_row], column[here & ~absent_row]] = price[here & ~absent_row]
            sides.append((matrix, absent))
        out = []
        for a, b in {(0, 0)} if left == right else {(0, 1), (1, 0)}:
            sums = pair_sums(*sides[a], *sides[b])
            row, other = np.divmod(np.arange(sums.size), sums.shape[1])
            out.append(pa.table({"row": row + (left, right)[a] * ROWS_PER_TILE, "other": other + (left, right)[b] * ROWS_PER_TILE, "part": sums.ravel()}))
        found = pa.concat_tables(out)
        same = [pa.array([value] * len(found), kind) for value, kind in ((tile["lang"][0].as_py(), pa.string()), (len(terms.dictionary), pa.int64()))]
        return found.append_column("lang", same[0]).append_column("seen", same[1]).select(["lang", "row", "other", "part", "seen"])

    return paired.groupBy("lang", "tile", "left", "right").applyInArrow(summed, "lang string, row long, other long, part long, seen long")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``documents`` (lang, source, text).

    Part ``pair`` ranks the other sources of the language by distance. Part ``term`` ranks the ``top_terms`` terms that the
    group uses more than its language. A language's terms are those in at least ``least_documents`` of its documents; null
    counts as empty in every column, copies count as documents of their own, and an empty table gives no rows. Equal values
    are ranked by item.
    """
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    # Dealt out by term, so that sources are summed, documents counted and rare terms dropped in one shuffle.
    of_group = term_counts(named).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = stored(of_group.withColumn("docs", F.sum("docs").over(of_term)).where(F.col("docs") >= least_documents)
                  .select("lang", "source", "term", "count", F.sum("count").over(of_term).alias("lang_count")), "terms")

    langs = kept.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count("*").alias("terms"))
    numbers, whole = Window.partitionBy("lang").orderBy("source"), Window.partitionBy("lang")
    groups = stored(named.select("lang", "source").distinct()
                    .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0)
                    .withColumns({"number": F.row_number().over(numbers).cast("long") - 1, "groups": F.count("*").over(whole)})
                    .withColumn("absent", F.when(F.col("terms") > 0, _price("0", "words", "terms"))), "groups")

    cells = kept.join(groups, ["lang", "source"]).withColumn("price", _price("count", "words", "terms"))
    usual = _price("lang_count", "lang_words", "terms")
    terms = (cells.withColumn("usual", usual).where("price > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(price - usual) * (price - usual) div usual").alias("value")))

    sums = _tile_sums(cells, groups).groupBy("lang", "row", "other").agg(F.sum("part").alias("part"), F.sum("seen").alias("seen"))
    one = groups.select("lang", "source", F.col("number").alias("row"), "terms", F.col("absent").alias("one_absent"))
    two = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("absent").alias("two_absent"))
    unseen = F.expr("(terms - seen) * ((one_absent - two_absent) * (one_absent - two_absent) div two_absent)")
    pairs = (one.join(two, "lang").where("row != other").join(sums, ["lang", "row", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(F.col("part") + unseen, F.lit(0)).alias("value")))

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(ranks)) \
        .unionByName(terms.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms))
