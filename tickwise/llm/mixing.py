"""Mixing sources to target weights along a training run.

Every source has a weight schedule: weights at a few moments between 0 (start)
and 1 (end of training). At each moment the weights are turned into shares of
all sources; between moments shares move linearly. Integrating a source's share
gives the words it should supply; documents of a source are read in an order
given by their hash, again from the start if the source is asked for more than
it has; and inverting the source's cumulative demand at a document's place in
that order gives the position in training at which the document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source's documents are summed in this many hash ranges, so that a source
# holding most rows is still spread over many tasks.
RANGES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(documents: DataFrame, weights: list[float]) -> DataFrame:
    """A constant schedule: sources in code-point order, null last, weigh ``weights``, repeating."""
    # One row per source, so a window over all of them is small.
    ordered = documents.select("source").distinct().select(
        "source", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("n"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    return ordered.select("source", weight.alias("weight"), F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("at"))


def _demand(schedule: DataFrame) -> DataFrame:
    """Per source the pieces of its schedule and their integral, ``share``.

    A piece runs from ``at`` to ``until``; the source's share goes from ``a`` to
    ``b`` in it, and ``before`` is the demand of earlier pieces.
    """
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("at"))
    path = Window.partitionBy("source").orderBy("at")
    pieces = schedule.select("source", "at", share.alias("a")).select(
        "source", "at", "a", F.lead("at").over(path).alias("until"), F.lead("a").over(path).alias("b")
    ).where(F.col("until").isNotNull())
    area = (F.col("a") + F.col("b")) / 2 * (F.col("until") - F.col("at"))
    pieces = pieces.withColumn("area", area).withColumn(
        "before", F.sum("area").over(path.rowsBetween(Window.unboundedPreceding, 0)) - F.col("area"))
    return pieces.groupBy("source").agg(
        F.sum("area").alias("share"),
        F.sort_array(F.collect_list(F.struct("at", "until", "a", "b", "area", "before"))).alias("pieces"))


def source_targets(sizes: DataFrame, demand: DataFrame, max_repeats: float) -> DataFrame:
    """Add each source's ``target``: its share of all words, at most ``max_repeats`` times its size.

    What capped sources can't supply is dealt to the others by share until none
    is above its cap. ``sizes`` has ``source`` and ``source_size``. With targets
    ``min(cap, level * share)``, the level is the largest of those that solve
    the sum with the 0, 1, 2, ... first sources capped, in the order of cap / share.
    """
    caps = sizes.join(demand, sizes.source.eqNullSafe(demand.source), "left").drop(demand.source) \
        .withColumn("share", F.coalesce("share", F.lit(0.0))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    first = Window.orderBy(F.when(F.col("share") > 0, F.col("cap") / F.col("share")).asc_nulls_last(),
                           F.col("source").asc_nulls_last())
    earlier = first.rowsBetween(Window.unboundedPreceding, -1)
    rest = first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything)
    level = F.when(F.sum("share").over(rest) > 0,
                   (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("share").over(rest))
    return caps.withColumn("level", level).withColumn(
        "target", F.least("cap", F.max("level").over(everything) * F.col("share"))).drop("level", "cap")


def _position(consumed: Column) -> Column:
    """The moment at which the source's cumulative demand reaches ``consumed`` of its whole demand."""
    wanted = consumed * F.col("share")
    piece = F.coalesce(
        F.element_at(F.filter("pieces", lambda p: (p["before"] + p["area"] >= wanted) & (p["area"] > 0)), 1),
        F.element_at(F.filter("pieces", lambda p: p["area"] > 0), -1))
    a, length = piece["a"], piece["until"] - piece["at"]
    slope = (piece["b"] - a) / length
    left = F.greatest(wanted - piece["before"], F.lit(0.0))
    # a * x + slope * x^2 / 2 = left, in the form that also holds for slope 0
    root = F.sqrt(F.greatest(a * a + 2 * slope * left, F.lit(0.0)))
    passed = F.when(left > 0, 2 * left / (a + root)).otherwise(0.0)
    return piece["at"] + F.least(passed, length)


def mix_sources(documents: DataFrame, schedule: DataFrame, max_repeats: float = 3) -> DataFrame:
    """How often and when each document is read in a run over as many words as there are.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``schedule`` has rows
    (source, at, weight) with the same moments ``at`` for every source, from 0 to 1.
    Returns one row per document: doc_id, source, size (words), source_size, target
    (words asked of its source), copies, taken (words read, repeats counted) and
    positions (one per copy). A source's taken words differ from its target by half
    a document at most. Null texts have size 0 and are read as often as others of
    their source; a null source is a source; repeated rows are documents of their
    own; sources that the schedule leaves out have target 0.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("order", F.xxhash64("doc_id", "size"))
                   .withColumn("range", F.shiftrightunsigned("order", 64 - (RANGES.bit_length() - 1))), "sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("range")
    before = ranges.select(F.col("source").alias("of_source"), F.col("range").alias("of_range"),
                           (F.sum("words").over(upto) - F.col("words")).alias("earlier"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, _demand(schedule), max_repeats).withColumnRenamed("source", "of_source")

    within = Window.partitionBy("source", "range").orderBy("order", F.col("doc_id").asc_nulls_last(), "size")
    placed = sized.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))) \
        .drop("of_source", "of_range")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    middle = F.col("earlier") + F.col("upto") - F.col("size") / 2
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(passes) + F.when(middle < (passes - F.floor(passes)) * F.col("source_size"), 1).otherwise(0)
    out = placed.withColumn("middle", middle).withColumn("copies", copies.cast("int"))
    consumed = lambda copy: F.least((copy * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0))
    return out.select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda c: _position(consumed(c))))
        .otherwise(F.array().cast("array<double>")).alias("positions"))


def in_training_order(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the run reads them: each as often as ``mixed`` says, sorted by position, then by doc_id and text.

    Rows with the same doc_id share one set of positions, those of the row that ``mixed`` gives most copies.
    """
    due = mixed.groupBy(F.col("doc_id").alias("due_id")).agg(F.max(F.struct("copies", "positions")).alias("due"))
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(due, F.col("row.doc_id").eqNullSafe(F.col("due_id"))).select("row", F.explode("due.positions").alias("position")) \
        .sort("position", "row.doc_id", F.xxhash64("row.text")).select("row.*")
