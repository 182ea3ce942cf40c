"""From raw documents to packed training tokens, in five stages.

Each stage takes (spark, documents, folder of the tables) and works on what the
stage before it kept; ``run`` writes and rereads each result in the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, jobs, mixing, quality, simhash
from tickwise.llm.storage import PLACE, stored, with_place


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.quality_score(F.col("text"), jobs.quality_model(spark, folder, documents))
    return documents.where(score >= jobs.KEEP_FROM)


def keep_one_of_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(documents, jobs.SIMHASH_WORDS, jobs.SIMHASH_RADIUS)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(documents, jobs.table(spark, folder, "benchmark"))


def mix_by_source(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often and in the order in which training reads them."""
    weights = mixing.repeating_weights(documents, jobs.SOURCE_WEIGHTS)
    return mixing.in_training_order(documents, mixing.mix_sources(documents, weights))


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' packed token files, as read back: doc_id, start, n_tokens, ids_crc32.

    Tokens are in the order in which the rows of ``documents`` were stored, that of training.
    """
    return jobs.token_documents(spark, folder, with_place(documents), PLACE)


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    documents = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
