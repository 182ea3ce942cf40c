"""Classifiers and embedding links, against held-out labels and plain products."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import embeddings, jobs, language, quality, sampling
from tickwise.llm.components import connected_components
from tickwise.llm.sampling import sample_order


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_links_equal_all_products(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    near = [b + rng.standard_normal(16) * s for b in base[:40] for s in (0.05, 0.2, 0.3)]
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, base[3], base[3] * 7.0])]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16), (905, [float("inf")] * 16), (906, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("label", F.lit(1))
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(links, group[None], len(x)).min(axis=1))
    found = {r["vec_id"]: r for r in embeddings.near_vectors(df, 0.95).collect()}
    assert len(found) == len(rows) + len(odd)
    for i in range(len(x)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links[i].sum(), group[i], group[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _ in odd)
    assert embeddings.near_vectors(df.limit(0), 0.95).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(4)
    rows = []
    for length in (8, 16, 24):
        for base in rng.standard_normal((20, length)):
            rows += [(len(rows), base.tolist()), (len(rows) + 1, (base + 0.001).tolist())]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.99).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (1, i - i % 2) for i, _ in rows}


def test_rounding_error_is_bounded():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((200, 64)) ** 3
    x /= np.linalg.norm(x, axis=1)[:, None]
    small, scale, missed = embeddings.quantised(x)
    error = np.abs((small @ small.T) * np.outer(scale, scale) - x @ x.T)
    assert (error <= missed[:, None] + (1 + missed[:, None]) * missed[None] + 1e-6).all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    df = spark.createDataFrame(chain + star + [(3, 3), (701, 700), (700, 701)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 700)}, 700: 700, 701: 700}


def test_held_out_accuracy(spark, small):
    labels = jobs.table(spark, small, "labels").withColumnRenamed("doc_id", "of")
    right = jobs.document_quality(spark, small).where("held_out").join(labels, F.col("doc_id") == F.col("of")) \
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    docs = jobs.table(spark, small, "documents").select(F.col("doc_id").alias("of"), "lang")
    right = jobs.document_languages(spark, small).where("held_out").join(docs, F.col("doc_id") == F.col("of")) \
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_few_hashes_of_a_label_are_ranked_together(spark):
    texts = spark.range(20_000).select(F.col("id").cast("string").alias("text"), F.lit(1).alias("good"))
    labels = texts.select("good", sample_order(F.col("text")).alias("order"))
    smallest = [r["order"] for r in labels.orderBy("order").limit(5).collect()]
    assert sampling._first_of_parts(labels.withColumnRenamed("good", "label"), 5).count() == 5 * sampling.PARTS
    assert sorted(r["order"] for r in sampling.labelled_sample(texts, labels, "good", 5).collect()) == smallest


def test_classifiers_take_odd_texts(spark):
    df = spark.createDataFrame([(None, None), ("", None), ("123 456", "en"), ("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("x" * 100_000, None)],
                               "text string, lang string")
    found = [r[0] for r in df.select(language.predict_language(F.col("text"), language.language_dictionaries(df))).collect()]
    assert [r["lang"] for r in found[:5]] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r["score"] <= 1 for r in found)
    none = language.language_dictionaries(df.limit(0))
    assert df.select(language.predict_language(F.col("text"), none)["lang"]).distinct().count() == 1
    labelled = df.withColumn("good", (F.length("text") > 10).cast("int")).withColumn("order", sample_order(F.col("text")))
    for rows in (labelled, labelled.limit(0), labelled.where("good = 1")):
        scores = [r[0] for r in df.select(quality.quality_score(F.col("text"), quality.fit_quality(rows, rows, "good"))).collect()]
        assert all(0 <= s <= 1 for s in scores)


def test_pipeline_keeps_columns_and_drops_copies(spark, small):
    documents = jobs.table(spark, small, "documents")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small)
        assert kept.columns == documents.columns
        if name != "mixing":
            assert before.count() * 0.7 < kept.count() < before.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, small)
    assert tokens.count() == kept.count()
