"""The operators applied to the stored tables, as functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import alignment, decontamination, divergence, embeddings, language, licenses, mixing, quality, repeats, simhash, token_files, toxicity
from tickwise.llm.sampling import sample_order
from tickwise.session import checkpoint_root
from tickwise.sources.tables import table_path

SOURCE_WEIGHTS = [5, 2, 1]
KEEP_FROM = 0.3
COSINE = 0.95
SIMHASH_WORDS, SIMHASH_RADIUS = 3, 2
REPEATED_WORDS = 13
END_OF_DOCUMENT = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """A fifth of the documents, chosen by doc_id, that classifiers don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a run over all sources takes, in the order of first use."""
    documents = table(spark, root, "documents")
    mixed = mixing.mix_sources(documents, mixing.repeating_weights(documents, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.try_element_at("positions", F.lit(1)).alias("position")) \
        .sort("position", "doc_id")


def _labelled(spark: SparkSession, root: str, documents: DataFrame, label: str) -> DataFrame:
    """The labels of ``documents`` that aren't held out, with the ``sample_order`` of their text."""
    labels = table(spark, root, "labels").select(F.col("doc_id").alias("labelled_id"), label)
    orders = documents.where(~held_out() & F.col("text").isNotNull()).select("doc_id", sample_order(F.col("text")).alias("order"))
    return orders.join(labels, F.col("doc_id") == F.col("labelled_id"))


def quality_model(spark: SparkSession, root: str, documents: DataFrame) -> quality.QualityModel:
    """Fitted on labelled ``documents`` that aren't held out."""
    return quality.fit_quality(documents, _labelled(spark, root, documents, "quality"), "quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    score = quality.quality_score(F.col("text"), quality_model(spark, root, documents))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document refers to."""
    found = table(spark, root, "documents").select("doc_id", licenses.scan_licenses(F.col("text")).alias("of"))
    return found.select("doc_id", "of.n_words", F.col("of.places").alias("n_base"), "of.first_word", "of.last_word",
                        F.array_join("of.phrase_labels", ",").alias("base_labels"), F.array_join("of.labels", ",").alias("labels"), "of.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = language.language_dictionaries(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language.predict_language(F.col("text"), dictionaries).alias("of"))
    return found.select("doc_id", "held_out", F.col("of.lang").alias("lang_pred"), "of.score", "of.sure")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return embeddings.near_vectors(table(spark, root, "embeddings"), COSINE)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontamination.leaked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_documents(spark: SparkSession, root: str, documents: DataFrame | None = None, order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """All documents written as packed token ids, and what the files say of each."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    documents = table(spark, root, "documents") if documents is None else documents
    token_files.write_token_files(documents, byte_tokenizer(), END_OF_DOCUMENT, path, order)
    return token_files.read_token_files(spark, path)


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), SIMHASH_WORDS, SIMHASH_RADIUS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return repeats.remove_repeats(table(spark, root, "documents"), REPEATED_WORDS).drop("removed")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.source_divergence(table(spark, root, "documents"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = alignment.align_tokenizers(table(spark, root, "documents"), byte_tokenizer(), pieces)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_lexicon(documents, _labelled(spark, root, documents, "toxic"), "toxic")
    return documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), lexicon).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
