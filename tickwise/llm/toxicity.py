"""Toxic texts, found by a weighted lexicon.

The lexicon is learned from labelled texts: words, and beginnings of words, that
toxic texts use far more often than others, each with the logarithm of that
ratio as its weight. Texts are folded first, so that look-alike letters, accents
and digits within words hide nothing. One Aho-Corasick automaton finds all terms
of the lexicon and the harmless phrases in which they don't count. A text's
weight per word gives its score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.sampling import labelled_sample
from tickwise.llm.storage import stored

PER_LABEL = 3000
SHORTEST_STEM, LONGEST_TERM = 4, 40
# A term of the lexicon is in this share of the toxic texts, and in so many of them, and e**2.5 times as frequent there.
LEAST_SHARE, LEAST_TEXTS, LEAST_WEIGHT = 0.02, 3, 2.5
# Occurrences of a term that count in one text.
MOST_IN_TEXT = 3
# A phrase is harmless if it is in so many other texts and in no toxic one.
PHRASE_TEXTS = 3
# Words added to a text's length, so that one term in a short text isn't proof.
SMOOTHING = 30
# Letters of other scripts that look like Latin ones, and digits that stand for letters.
LOOK_ALIKES = dict(zip("авсԁеһіјӏкмոпорԛгѕтսѵԝхуѡαβγεηικνορτυχω", "abcdehijlkmnnopqrstuvwxywabyenikvoptuxw")) | dict(zip("013457", "oieast"))
_NUMBER = re.compile(r"\b\d+\b")
_SIGN = re.compile(r"[@$](?=\w)")


class _Folded(dict):
    """What each character is folded to, found when it first occurs: a letter, a space, or nothing for marks and invisible characters."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower())[0]
        char = LOOK_ALIKES.get(char, char)
        self[code] = "" if unicodedata.category(char) in ("Mn", "Me", "Cf") else char if char.isalpha() else " "
        return self[code]


_FOLDED = _Folded()


def folded_words(text: str | None) -> list[str]:
    """The text's words in their folded form."""
    text = _NUMBER.sub(" ", text or "")
    if "@" in text or "$" in text:
        text = _SIGN.sub(lambda sign: {"@": "a", "$": "s"}[sign[0]], text)
    return text.translate(_FOLDED).split()


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, and what turns a text's weight per word into a score.

    A term ends in a space if it is a whole word, else it is the beginning of one. Phrases are two words of which the first
    or the second, as ``phrases`` says, doesn't count.
    """

    terms: dict[str, float]
    phrases: dict[str, int] = field(default_factory=dict)
    slope: float = 1.0
    middle: float = 0.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase, word in self.phrases.items():
            # The word's place, counted back from the phrase's end.
            found.add_word(f" {phrase} ", (-len(phrase[phrase.index(" ") + 1:] if word else phrase) - 1, 0.0))
        found.make_automaton()
        return found

    def matches(self, words: list[str]) -> dict[int, tuple[int, float]]:
        """The longest term at each place of the words' line, as (length, weight), without those in harmless phrases."""
        found, harmless = {}, set()
        if self.terms:
            for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
                if length < 0:
                    harmless.add(end + length)
                elif length > found.get(end - length, (0, 0))[0]:
                    found[end - length] = (length, weight)
        return {place: of for place, of in found.items() if place not in harmless}

    def weight(self, text: str | None) -> float:
        """The weight of all terms per word."""
        words = folded_words(text)
        return sum(weight for _, weight in self.matches(words).values()) / (len(words) + SMOOTHING)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (self.weight(text) - self.middle), -30, 30))))


def _terms(words: list[str]) -> Iterator[tuple[str, int]]:
    """Each different word, as a whole and as each of its beginnings, and how often it occurs."""
    for word, count in Counter(words).items():
        if len(word) <= LONGEST_TERM:
            yield f"{word} ", count
            yield from ((word[:end], count) for end in range(SHORTEST_STEM, len(word) + 1))


def _counted(texts: DataFrame, wanted: frozenset[str] | None = None) -> dict[str, tuple[int, int]]:
    """(texts, occurrences) of each ``wanted`` term in ``texts``, or of all that enough texts have; the empty term stands for all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, occurrences = Counter(), Counter()
            for text in batch["text"].to_pylist():
                words, own = folded_words(text), Counter()
                for term, number in _terms(words):
                    if wanted is None or term in wanted:
                        own[term] += number
                found.update(own.keys())
                occurrences.update({term: min(number, MOST_IN_TEXT) for term, number in own.items()})
                found[""] += 1
                occurrences[""] += len(words)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()),
                                              pa.array([occurrences[term] for term in found], pa.int64())], ["term", "texts", "count"])

    total = texts.select("text").mapInArrow(count, "term string, texts long, count long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("count").alias("count"))
    if wanted is None:
        total = total.where(F.col("texts") >= F.greatest(F.lit(LEAST_TEXTS), texts.agg(F.count("*")).scalar() * LEAST_SHARE))
    return {r["term"]: (r["texts"], r["count"]) for r in total.collect()}


def _harmless_phrases(sample: DataFrame, lexicon: Lexicon) -> dict[str, int]:
    """Pairs of words with a term of the lexicon that only other than toxic texts have, and which of the two is the term."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = folded_words(text)
                starts = np.cumsum([0, *(len(word) + 1 for word in words)])
                at = np.searchsorted(starts, list(lexicon.matches(words)))
                pairs = {(f"{words[i - 1]} {words[i]}", 1) for i in at if i > 0} | {(f"{words[i]} {words[i + 1]}", 0) for i in at if i + 1 < len(words)}
                found.update((phrase, word, label) for phrase, word in pairs if len(phrase) <= 2 * LONGEST_TERM)
            rows = [(*key, number) for key, number in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("phrase", "word", "label", "texts"), row)) for row in rows],
                                             pa.schema([("phrase", pa.string()), ("word", pa.int32()), ("label", pa.int32()), ("texts", pa.int64())]))

    toxic = F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0))
    found = (sample.select("text", "label").mapInArrow(phrases, "phrase string, word int, label int, texts long")
             .groupBy("phrase", "word").agg(toxic.alias("toxic"), F.sum("texts").alias("texts")).where((F.col("toxic") == 0) & (F.col("texts") >= PHRASE_TEXTS)))
    return {r["phrase"]: r["word"] for r in found.sort("phrase", "word").collect()}


def fit_lexicon(texts: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL) -> Lexicon:
    """Learned from at most ``per_label`` different texts of each label (1: toxic, 0); see ``labelled_sample`` for the tables.

    Without texts of both labels the lexicon is empty and all texts score below 0.5.
    """
    sample = stored(labelled_sample(texts, labels.where(F.col(label).isin(0, 1)), label, per_label).select(F.col("label").cast("int"), "text"), "sample")
    toxic = _counted(sample.where("label = 1"))
    others = _counted(sample.where("label = 0"), frozenset(toxic))
    if not toxic or not others:
        return Lexicon({}, middle=1.0)
    (_, toxic_words), (_, other_words) = toxic.pop(""), others.pop("")
    weights = {term: float(np.log((count + 0.5) / max(toxic_words, 1)) - np.log((others.get(term, (0, 0))[1] + 0.5) / max(other_words, 1)))
               for term, (_, count) in sorted(toxic.items())}
    lexicon = Lexicon({term: weight for term, weight in weights.items() if weight >= LEAST_WEIGHT})
    lexicon = Lexicon(lexicon.terms, _harmless_phrases(sample, lexicon))

    rows = sorted((r["weight"], r["label"]) for r in sample.select("label", text_weight(F.col("text"), lexicon).alias("weight")).collect())
    weight, is_toxic = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    # Errors if all texts from a place on count as toxic; the middle of the best gap divides the texts.
    errors = np.append(0, np.cumsum(is_toxic)) + (is_toxic == 0).sum() - np.append(0, np.cumsum(is_toxic == 0))
    errors[1:-1][weight[1:] == weight[:-1]] = len(rows) + 1
    best = int(np.argmin(errors[1:])) + 1
    middle = max(1e-3, (weight[best - 1] + weight[min(best, len(weight) - 1)]) / 2)
    return Lexicon(lexicon.terms, lexicon.phrases, slope=3 / middle, middle=middle)


def _each(text: Column, of) -> Column:
    @F.arrow_udf("double")
    def values(texts: pa.Array) -> pa.Array:
        return pa.array(map(of, texts.to_pylist()), pa.float64())
    return values(text)


def text_weight(text: Column, lexicon: Lexicon) -> Column:
    """The weight of the lexicon's terms per word of the text."""
    return _each(text, lexicon.weight)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """0 to 1, from 0.5 on for texts more like the toxic ones. Null texts count as empty and score lowest."""
    return _each(text, lexicon.score)
