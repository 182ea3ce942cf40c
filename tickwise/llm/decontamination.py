"""Finding benchmark items inside documents.

A document holds an item if a window of the item's size has nearly the same
shingles. Windows and items have SimHash fingerprints; fingerprints within the
radius agree in at least one of ``radius + 1`` blocks of bits, so joining on
blocks finds all of them, and the exact similarity of the shingles decides.

A window as similar as that shares long runs of shingles with its item. So
documents are first probed at regular distances for shingles of the benchmark,
close enough that no such run is missed, and only windows that cover a match are
fingerprinted. The match may lie anywhere in the window, since a passage can have
the item's parts in another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 20
BITS = 64
_LANES = 0x0000000100000001


def normal_words(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingle_hashes(words: Column, length: int, first: Column | None = None, last: Column | None = None, step: Column | None = None) -> Column:
    """Hashes of ``length`` consecutive words that begin at the places ``first`` to ``last`` (from 1)."""
    places = F.sequence(F.lit(1) if first is None else first, F.size(words) - (length - 1) if last is None else last,
                        F.lit(1) if step is None else step)
    return F.transform(places, lambda at: F.xxhash64(F.slice(words, at, length)))


def simhash(hashes: Column) -> Column:
    """The bits set in over half of the hashes, as a long; two 32-bit counters are added at a time."""
    bits = []
    for shift in range(32):
        sums = F.aggregate(hashes, F.lit(0).cast("long"),
                           lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LANES)))
        for lane in range(2):
            count = F.shiftrightunsigned(sums, 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF))
            bits.append(F.when(count * 2 > F.size(hashes), F.shiftleft(F.lit(1).cast("long"), shift + 32 * lane)).otherwise(F.lit(0).cast("long")))
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def _blocks(radius: int) -> Column:
    """(block, value) of each of ``radius + 1`` blocks of ``fingerprint``."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"),
                              F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def find_leaks(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """(text_hash, item_id, first_word, similarity): texts of ``documents`` that hold an item of ``benchmark``.

    ``documents`` has ``text``, ``benchmark`` has item_id and text. similarity is the number of shingles that
    window and item have in common, repeats counted, divided by those in either; first_word is where the best
    window begins (from 0; of equals the first). Words are compared without case and punctuation. Items with
    fewer than ``shingle_words`` words are too short to tell from common speech and match nothing; so do null
    texts. text_hash is xxhash64(text), and equal texts are searched once.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") >= shingle_words) \
        .select("item_id", F.size("words").alias("item_words"), shingle_hashes(F.col("words"), shingle_words).alias("hashes"))
    # With n shingles on both sides, at least ``common`` are shared; the others cut them into few runs.
    n = F.size("hashes")
    common = F.ceil(2 * n * similarity / (1 + similarity) - 1e-9)
    step = items.agg(F.min(F.ceil(common / (n - common + 1)))).first()[0] or 1

    texts = documents.where("text is not null").select(F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    probes = texts.where(F.size("words") >= shingle_words).select("text_hash", F.posexplode(
        shingle_hashes(F.col("words"), shingle_words, step=F.lit(int(step)))).alias("probe", "hash"))
    known = items.select("item_words", F.explode("hashes").alias("hash")).distinct()
    at = F.col("probe") * int(step)
    begins = probes.join(known, "hash").select("text_hash", "item_words", F.explode(F.sequence(
        F.greatest(at - F.col("item_words") + shingle_words, F.lit(0)), at)).alias("begin")).distinct() \
        .groupBy("text_hash").agg(F.collect_list(F.struct("item_words", "begin")).alias("windows"))

    held = documents.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text").join(begins, "text_hash") \
        .groupBy("text_hash").agg(F.first("text").alias("text"), F.first("windows").alias("windows"))
    windows = held.select("text_hash", normal_words(F.col("text")).alias("words"), "windows") \
        .select("text_hash", "words", F.explode("windows").alias("window")) \
        .select("text_hash", F.col("window.item_words").alias("item_words"), F.col("window.begin").alias("begin"),
                F.slice("words", F.col("window.begin") + 1, F.col("window.item_words")).alias("words")) \
        .where(F.size("words") >= shingle_words) \
        .withColumn("hashes", shingle_hashes(F.col("words"), shingle_words)).drop("words")

    prints = windows.withColumn("fingerprint", simhash(F.col("hashes"))).withColumn("part", F.explode(_blocks(radius)))
    asked = items.withColumn("fingerprint", simhash(F.col("hashes"))).withColumn("part", F.explode(_blocks(radius))) \
        .select("item_id", "item_words", "part", F.col("fingerprint").alias("item_print"), F.size("hashes").alias("item_size"))
    near = prints.join(asked, ["item_words", "part"]).where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius) \
        .select("text_hash", "begin", "item_id", "item_size", "hashes").dropDuplicates(["text_hash", "begin", "item_id"])

    counted = near.select("text_hash", "begin", "item_id", "item_size", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")) \
        .groupBy("text_hash", "begin", "item_id", "item_size", "size", "hash").agg(F.count("*").alias("here"))
    wanted = items.select("item_id", F.explode("hashes").alias("hash")).groupBy("item_id", "hash").agg(F.count("*").alias("there"))
    shared = F.sum(F.least("here", "there"))
    found = counted.join(wanted, ["item_id", "hash"]).groupBy("text_hash", "begin", "item_id", "item_size", "size") \
        .agg((shared / (F.col("item_size") + F.col("size") - shared)).alias("similarity")).where(F.col("similarity") >= similarity)
    return found.groupBy("text_hash", "item_id").agg(F.max(F.struct("similarity", (-F.col("begin")).alias("at"))).alias("best")) \
        .select("text_hash", "item_id", (-F.col("best.at")).alias("first_word"), F.col("best.similarity").alias("similarity"))


def leaked_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each document and each item in it."""
    leaks = find_leaks(documents, benchmark)
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash")).join(leaks, "text_hash").drop("text_hash")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no item of ``benchmark``, with all their columns."""
    leaks = find_leaks(documents, benchmark).select(F.col("text_hash").alias("leaked")).distinct()
    return documents.join(leaks, F.xxhash64(documents.text) == leaks.leaked, "left_anti")
