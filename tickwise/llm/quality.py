"""Text quality by a vote of the nearest labelled texts.

Style, not subject, tells prose from junk. A text's terms are pairs of
neighbouring byte classes (small letter, capital, digit, each punctuation mark,
...) and words that repeat one of the last few words. Frequencies of labelled
texts are reduced to a few latent dimensions; every document is projected into
them, compared with all labelled vectors by cosine, and takes the labels of the
nearest ones, weighted by similarity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.sampling import labelled_sample
from tickwise.llm.words import SPACES, word_hashes, word_slices

# Small letters, capitals, digits, bytes of other letters, white space with control characters, and
# each ASCII punctuation mark are a class.
_MARKS = [ord(c) for c in string.punctuation]
_CLASS = np.full(256, 4)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x80:] = 0, 1, 2, 3
_CLASS[_MARKS] = np.arange(5, 5 + len(_MARKS))
_CLASSES = 5 + len(_MARKS)
LAGS = 16
TERMS = _CLASSES**2 + LAGS
PER_LABEL = 1500
DIMENSIONS = 32
NEIGHBOURS = 25
_BLOCK = 512


def style_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, [texts, TERMS]) for slices of texts: square roots of term frequencies; zero for an empty text."""
    for words in word_slices(texts):
        hashes, owner, n = word_hashes(words), words.text_of_word(), words.texts
        sizes = words.ends - words.starts
        # The words' classes in one line, with one space after each word.
        line = np.full(int(sizes.sum()) + len(sizes), _CLASS[0x20])
        line[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = _CLASS[words.data[SPACES[words.data]]]
        text = np.repeat(owner, sizes + 1)
        pairs = np.zeros((n, TERMS), np.float32)
        same = text[1:] == text[:-1]
        keys = (text[:-1] * _CLASSES**2 + line[:-1] * _CLASSES + line[1:])[same]
        pairs[:, :_CLASSES**2] = np.bincount(keys, minlength=n * _CLASSES**2).reshape(n, -1)
        pairs /= np.maximum(pairs.sum(axis=1, keepdims=True), 1)
        count = np.maximum(np.bincount(owner, minlength=n), 1)
        for lag in range(1, LAGS + 1):
            again = (hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag]) if len(hashes) > lag else np.zeros(0, bool)
            pairs[:, _CLASSES**2 + lag - 1] = np.bincount(owner[lag:][again], minlength=n) / count
        yield words.first_row, np.sqrt(pairs)


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors in latent dimensions; bounded by the sample that they were fitted on."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by similarity; 0.5 without any."""
        out = np.full(len(terms), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for i in range(0, len(terms) if k else 0, _BLOCK):
            near = self.place(terms[i:i + _BLOCK]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
            out[i:i + _BLOCK] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def fit_quality(texts: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL) -> QualityModel:
    """Fit on at most ``per_label`` different texts of each label (0 or 1); see ``labelled_sample`` for ``texts`` and ``labels``."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in style_terms(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["label"].slice(first, len(found)), batch["order"].slice(first, len(found)),
                                                  pa.array([row.tobytes() for row in found], pa.binary())], ["label", "order", "terms"])

    sample = labelled_sample(texts, labels.where(F.col(label).isin(0, 1)), label, per_label)
    rows = sorted(sample.select(F.col("label").cast("int"), "order", "text").mapInArrow(terms, "label int, order long, terms binary").collect())
    if not rows:
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    found = np.frombuffer(b"".join(r["terms"] for r in rows), np.float32).reshape(len(rows), -1)
    centre = found.mean(axis=0)
    values, axes = np.linalg.eigh((found - centre).T @ (found - centre))
    model = QualityModel(centre, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, 1)), np.array([r["label"] for r in rows]))
    return QualityModel(model.centre, model.axes, model.place(found), model.labels)


def quality_score(text: Column, model: QualityModel) -> Column:
    """0 to 1, higher for texts more like those labelled 1. Null texts count as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(terms) for _, terms in style_terms(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())
    return score(text)
