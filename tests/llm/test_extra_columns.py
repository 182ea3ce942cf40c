"""Stages of the pipeline keep columns whatever their names, and number signs aren't letters."""

import pytest
from pyspark.sql import functions as F

from tickwise.llm import decontamination, jobs, language, mixing, simhash
from tickwise.llm.storage import PLACE, stored, with_place

NAMES = ["part", "part_row", "due", "due_id", "position", "row", "stay_key", "stay_id", "stay_hash", "leaked", "text_hash", "item_id"]


@pytest.fixture()
def wide(spark):
    # Made-up texts without near-duplicates; each added column holds its own name and the doc_id.
    data = [(i, " ".join(f"w{i * 7 + k}" for k in range(40)), "en", f"s{i % 2}") for i in range(12)]
    df = spark.createDataFrame(data, "doc_id long, text string, lang string, source string")
    return df.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES})


def test_stages_keep_clashing_columns(spark, wide):
    benchmark = spark.createDataFrame([(1, "nothing of this is in any text")], "item_id long, text string")
    kept = simhash.one_of_each_group(wide, 3, 2)
    clean = decontamination.without_leaks(kept, benchmark)
    mixed = mixing.in_training_order(clean, mixing.mix_sources(clean, mixing.repeating_weights(clean, [1])))
    expected = sorted(map(tuple, wide.collect()))
    for found in (kept, clean, mixed):
        assert found.columns == wide.columns
        assert sorted(map(tuple, found.collect())) == expected
    assert jobs.token_documents(spark, "", with_place(stored(mixed, "mixed")), PLACE).count() == 12


def test_numerals_are_not_letters(spark):
    texts = spark.createDataFrame([("½ ² ① Ⅷ",), ("ª",), ("七",)], "text string")
    found = texts.select("text", language.predict_language(F.col("text"), {"xx": b"some words", "yy": b"other"}).alias("of")).select("text", "of.lang")
    assert {r[0]: r[1] == "und" for r in found.collect()} == {"½ ² ① Ⅷ": True, "ª": False, "七": False}
