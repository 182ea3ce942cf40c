"""Language identification by compression.

For each language a zstandard dictionary holds raw text in it. A text in the
same language then compresses best with that dictionary: its words and endings
are references into it. Texts are compressed in short blocks, each with nothing
but the dictionary before it, so a long text can't become its own dictionary.
Only letters count: case is ignored, and all between words is one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.sampling import labelled_sample, sample_order

UNKNOWN = "und"
PASSAGES = 200
PASSAGE_CHARS = 500
LEVEL = 5
BLOCK_BYTES = 4096
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def language_dictionaries(labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> dict[str, bytes]:
    """Raw dictionary content per language from rows (text, lang).

    Takes a passage of at most ``passage_chars`` characters from each of at most ``passages`` texts per
    language, starting at a place given by the text's hash, so what reaches the driver has a fixed bound
    for each language.
    """
    labels = labelled.where("text is not null").select("lang", sample_order(F.col("text")).alias("order"))
    at = F.pmod("order", F.greatest(F.length("text") - passage_chars, F.lit(1))).cast("int") + 1
    rows = labelled_sample(labelled, labels, "lang", passages).select("label", "order", F.substring("text", at, F.lit(passage_chars)).alias("part"))
    content: dict[str, bytes] = {}
    for row in sorted(rows.collect(), key=lambda r: (r["label"], r["order"])):
        content[row["label"]] = content.get(row["label"], b"") + letters_of(row["part"]) + b"\n"
    return content


def letters_of(text: str) -> bytes:
    return _BETWEEN_WORDS.sub(" ", text.lower()).encode()


def compressed_sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def predict_language(text: Column, dictionaries: dict[str, bytes], margin: float = 0.02) -> Column:
    """A struct for each text: lang, score (0 to 1) and sure.

    lang is the language whose dictionary gives the smallest result (of equals, the first by name). score
    is the share of the runner-up's size that it saves, scaled so that ``margin`` gives 0.5; below that the
    prediction is rejected: sure is false. Null texts and texts without a letter are ``und`` with score 0,
    as is every text if there is no dictionary.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, sure boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_checksum=False, write_content_size=False))
        for texts in batches:
            out = []
            for value in texts:
                if not names or value is None or not any(map(str.isalpha, value)):
                    out.append((UNKNOWN, 0.0, False))
                    continue
                sizes = compressed_sizes(letters_of(value), compressors)
                best = int(np.argmin(sizes))
                second = min(sizes[:best] + sizes[best + 1:], default=2 * sizes[best])
                saved = 1 - sizes[best] / second
                out.append((names[best], saved / (saved + margin), saved >= margin))
            yield pd.DataFrame(out, columns=["lang", "score", "sure"])
    return predict(text)
