"""Source divergence, aligned tokenizers and the toxicity lexicon, against plain versions over small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_texts import documents, empty, texts
from tickwise.llm import alignment, divergence, jobs, toxicity
from tickwise.llm.perfect_hash import perfect_hash
from tickwise.llm.quadtree import pair_sums, quotients


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_pair_sums_equal_the_dense_sum():
    rng = np.random.default_rng(2)
    for one, two, columns in ((1, 1, 1), (3, 5, 70), (17, 2, 300), (20, 20, 1000)):
        left, right = (np.where(rng.random((n, columns)) < 0.1, rng.integers(1, 10**9, (n, columns)), 0) for n in (one, two))
        absent = [rng.integers(1, 1000, n) for n in (one, two)]
        full = [np.where(m > 0, m, a[:, None]) for m, a in zip((left, right), absent)]
        expected = quotients(full[0][:, None], full[1][None]).sum(axis=2)
        assert (pair_sums(left, absent[0], right, absent[1]) == expected).all()


def plain_divergence(data):
    """Every group priced term by term with Python's whole numbers."""
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    holders, counts = defaultdict(Counter), {}
    for lang, source, text in data:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
        holders[lang or ""].update(set(found))
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
    out = []
    for lang in holders:
        kept = sorted(t for t, n in holders[lang].items() if n >= 3)
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        price = {s: [1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept] for s, c in groups.items()}
        for source in groups.keys() - {None}:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(price[source], price[o])), o.encode()) for o in groups.keys() - {None, source}]
            terms = [(-((p - q) ** 2 // q), t.encode()) for p, q, t in zip(price[source], price[None], kept) if groups[source][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out, key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("band, columns", [(64, 4096), (3, 16)])
def test_divergence_equals_the_plain_version(spark, monkeypatch, band, columns):
    monkeypatch.setattr(divergence, "ROWS_PER_TILE", band)
    monkeypatch.setattr(divergence, "COLUMNS_PER_TILE", columns)
    rng = random.Random(3)
    data = [(rng.choice(["en", "xx", None]), rng.choice(["a", "b", "é", None, *"cdefgh"]), t) for t in texts(4)]
    data += [("lone", "s", "rare words"), ("two", "s", None), ("two", "t", "")]
    df = spark.createDataFrame([(*r, "x") for r in data], "lang string, source string, text string, term string")
    assert rows(divergence.source_divergence(df)) == plain_divergence(data)
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000)).astype(np.uint64)
    found = perfect_hash(keys)
    assert sorted(found.index(keys)) == list(range(len(keys)))
    assert len(perfect_hash(keys[:0]).index(keys)) == len(keys)


def plain_alignment(data, one, two):
    """Both tokenizers on whole texts, with groups cut from the sets of token ends."""
    alphabet, aligned, docs = alignment.byte_level_alphabet(), [], Counter()
    for doc, text in data:
        groups = []
        if text:
            a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
            kinds = ([bytes(alphabet[c] for c in one.id_to_token(i)) for i in a],
                     [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(two.id_to_piece, b)])
            if all(b"".join(k) == (" " + text).encode() for k in kinds):
                ends = [np.cumsum([len(t) for t in k]) for k in kinds]
                for lo, hi in zip([0, *sorted(set(ends[0]) & set(ends[1]))], sorted(set(ends[0]) & set(ends[1]))):
                    groups.append([[i for i, end in zip(ids, of) if lo < end <= hi] for ids, of in zip((a, b), ends)])
        aligned.append((doc, groups))
        docs.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    highest = Counter()
    for (x, _), n in docs.items():
        highest[x] = max(highest[x], n)
    out = []
    for doc, groups in aligned:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        out.append((doc, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links), sum(docs[k] == highest[k[0]] for k in links),
                    sum(docs[k] for k in links), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(out, key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("most_pairs", [alignment.MOST_PAIRS, 500])
def test_alignment_equals_the_plain_version(spark, most_pairs):
    odd = ["a   b  c", "x  y", "▁ changed by a tokenizer", "<s> </s> <|endoftext|>", "\r\n a\tb \t c", "ends in space ", "漢字 かな　 😀😀", "a \x85b"]
    data, df = documents(spark, texts(9, 60) + odd)
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    one, two = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    assert rows(alignment.align_tokenizers(df, *paths, most_pairs)) == plain_alignment([r[:2] for r in data], one, two)
    assert alignment.align_tokenizers(empty(spark), *paths).count() == 0


def test_lexicon_counts_the_longest_terms_outside_harmless_phrases():
    lexicon = toxicity.Lexicon({"bad": 1.0, "badly ": 3.0, "vile ": 2.0}, {"vile smell": 0, "not bad": 1})
    weight = lambda text: lexicon.weight(text) * (len(toxicity.folded_words(text)) + toxicity.SMOOTHING)
    for text, expected in (("Badly, BADDER bad", 5.0), ("vile smell vile", 2.0), ("not bad", 0.0), ("not badly", 3.0), ("b4d bаd ｂａｄ b​ad bäd", 5.0),
                           (None, 0.0), ("", 0.0), ("834 64d", 0.0), ("vilely unbad", 0.0)):
        assert weight(text) == pytest.approx(expected), text
    assert toxicity.Lexicon({}, middle=1.0).score("bad") < 0.5


def test_toxicity_separates_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    found = jobs.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"), F.min("score"), F.max("score")).collect()
    share = {r[0]: r[1] for r in found}
    assert share[1] > 0.9 and share[0] < 0.01
    assert all(0 <= r[2] <= r[3] <= 1 for r in found)


def test_lexicon_without_labels_accuses_nobody(spark):
    # Invented labels: none, or only toxic ones.
    texts_ = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        known = spark.createDataFrame(labels, "toxic int, order long")
        lexicon = toxicity.fit_lexicon(texts_, known, "toxic")
        assert [r[0] for r in texts_.select(toxicity.toxicity_score(F.col("text"), lexicon) < 0.5).collect()] == [True, True]
