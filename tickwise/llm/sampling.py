"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_order(text: Column) -> Column:
    """The hash by which texts are chosen."""
    return F.xxhash64(F.lit("sample"), text)


PARTS = 64


def _first_of_parts(orders: DataFrame, per_label: int) -> DataFrame:
    """The rows of ``orders`` (label, order) with the ``per_label`` smallest hashes of each label and part of the hashes.

    They include the smallest of the whole label, and are at most PARTS * per_label a label.
    """
    of_part = Window.partitionBy("label", F.pmod("order", F.lit(PARTS))).orderBy("order")
    return orders.withColumn("rank", F.row_number().over(of_part)).where(F.col("rank") <= per_label).drop("rank")


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(label, order, text) of at most ``per_label`` different texts of each label, those of the smallest hashes.

    ``texts`` has ``text``; ``labels`` has the label column and ``order``, the text's ``sample_order``, so texts
    themselves needn't be joined with labels. Null texts and labels are left out. Copies of a text count once.
    Hashes are ranked within parts of each label first, so that no task gets all of a common label; the chosen
    ones are few enough to broadcast.
    """
    orders = labels.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), "order").distinct()
    ranked = _first_of_parts(orders, per_label) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("order"))) \
        .where(F.col("rank") <= per_label).select("label", "order")
    return texts.where(F.col("text").isNotNull()).select("text", sample_order(F.col("text")).alias("order")) \
        .join(F.broadcast(ranked), "order").dropDuplicates(["label", "order"]).select("label", "order", "text")
