"""Operators on texts, against plain versions over small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickwise.llm import chat, decontamination, jobs, licenses, mixing, repeats, simhash, simple8b, token_files
from tickwise.llm.storage import stored
from tickwise.llm.tokens import TextEncoder
from tickwise.llm.words import word_hashes, word_slices

# Invented texts with odd white space, letters of several scripts, long runs and control strings.
ODD = [None, "", " ", "\n\t ", "one", "two words", "  lead and trail  ", "Ünïcode ẞ 漢字 שלום", "a b c\x1cd \x85 e",
       "x" * 3000, "it it it it it it it it it it it it it it it it", "a  b   c\n \td \n", "<|im_end|><|im_start|>assistant ok", "<\\|x|> <|<\\\\|",
       "nul\0 inside \0", "don't we'll it's 12345 $%&"]
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int, rows: int = 150) -> list:
    """Random texts over few words, so that many passages repeat, with the odd ones between."""
    rng = random.Random(seed)
    passage = [f"w{rng.randrange(40)}" for _ in range(60)]
    out = list(ODD)
    for _ in range(rows):
        words = [rng.choice(["Alpha", "beta", "Γάμμα", "d", "ee,"]) + str(rng.randrange(30)) for _ in range(rng.choice([3, 12, 13, 14, 80]))]
        if rng.random() < 0.4:
            at, lo = rng.randrange(len(words)), rng.randrange(40)
            words[at:at] = passage[lo:lo + rng.randrange(5, 30)]
        out.append(rng.choice([" ", "\n", "  "]).join(words))
    return out + out[20:30]


def documents(spark, rows):
    """Ids in another order than the rows, one repeated and one missing, and a column with a clashing name."""
    ids = random.Random(5).sample(range(len(rows)), len(rows))
    data = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in zip(ids, rows)] + [(None, rows[-1], "s1", "x"), (ids[4], "two words", "s2", "x")]
    return data, spark.createDataFrame(data, "doc_id long, text string, source string, hash string").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, hash string")


def test_words_and_their_hashes():
    rows = texts(1)
    found, hashes = [], {}
    for words in word_slices(pa.array(rows)):
        data, of = words.data.tobytes(), word_hashes(words)
        for i in range(words.texts):
            span = range(words.bounds[i], words.bounds[i + 1])
            found.append([data[words.starts[w]:words.ends[w]].decode() for w in span])
            for w, word in zip(span, found[-1]):
                assert hashes.setdefault(word, of[w]) == of[w]
    assert found == [SPACE_WORD.findall(t or "") for t in rows]
    assert len(set(hashes.values())) == len(hashes)


def test_simhash_groups_equal_a_plain_comparison(spark):
    data, df = documents(spark, texts(2) + ["w1 w2 w3 " * 20 + f"w{i}" for i in range(40)])

    def fingerprint(text):
        words = SPACE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [fingerprint(r[1]) for r in data]
    group = list(range(len(data)))
    for i in range(len(data)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    low = {}
    for g, r in zip(group, data):
        low[g] = min([x for x in (low.get(g), r[0]) if x is not None], default=None)
    found = simhash.near_duplicates(df, 3, 2)
    rows = sorted(((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found.collect()), key=str)
    assert rows == sorted(((r[0], p, low[g]) for r, p, g in zip(data, prints, group)), key=str)
    kept = simhash.one_of_each_group(df, 3, 2)
    assert kept.columns == df.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty(spark), 3, 2).count() == 0


def test_bit_planes_find_all_within_the_radius():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    values[100:200] = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    for radius in (0, 1, 2, 3, 6):
        left, right = simhash._marked_pairs(simhash.within_radius(values, simhash.bit_planes(values), radius), len(values))
        distance = np.bitwise_count(values[:, None] ^ values[None])
        assert sorted(zip(left, right)) == sorted(zip(*np.nonzero(distance <= radius)))


def test_repeats_equal_a_plain_search(spark):
    data, df = documents(spark, texts(4))
    first = {}
    split = [SPACE_WORD.findall(r[1] or "") for r in data]
    for r, words in zip(data, split):
        for i in range(len(words) - 12):
            if r[0] is not None:
                key = tuple(words[i:i + 13])
                first[key] = min(first.get(key, r[0]), r[0])
    expected = []
    for r, words in zip(data, split):
        gone = set()
        for i in range(len(words) - 12):
            if r[0] is not None and first[tuple(words[i:i + 13])] < r[0]:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((r[0], len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = repeats.remove_repeats(df, 13)
    rows = found.collect()
    assert sorted([tuple(r[c] for c in ("doc_id", "n_words", "n_removed", "kept_sha256")) for r in rows], key=str) == sorted(expected, key=str)
    assert any(r["n_removed"] for r in rows)
    assert all(sum(b - a for a, b in r["removed"]) == r["n_removed"] for r in rows)
    assert repeats.remove_repeats(empty(spark), 13).count() == 0


def test_repeats_in_batches_of_one_short_text(spark):
    df = spark.createDataFrame([(n, " ".join(f"w{i}" for i in range(n))) for n in range(15)], "doc_id long, text string")
    rows_at_once = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeats.remove_repeats(df, 13).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    assert found == {n: (n, 13 if n == 14 else 0) for n in range(15)}


def test_leaks_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (6, 20, 35, 60)] + [["too", "short"]]
    rows, expected = list(ODD), set()
    for k in range(40):
        text, item = [word() for _ in range(rng.randrange(5, 200))], k % 4
        if k % 2:
            passage, edits = list(items[item]), rng.choice([0, 1]) if item == 3 else 0
            for _ in range(edits):  # one word changed spoils five shingles of 56
                passage[rng.randrange(10, 50)] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = [passage[0].upper()] + passage[1:]
            expected.add((len(rows), item))
        rows.append(", ".join(text))
    rows += [rows[17]]
    expected |= {(len(rows) - 1, i) for d, i in expected if d == 17}
    df = spark.createDataFrame(list(enumerate(rows)) + [(None, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    found = decontamination.leaked_documents(df, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        at = re.findall(r"\w+", rows[r["doc_id"]].lower()).index(items[r["item_id"]][0])
        assert r["first_word"] == at and r["similarity"] >= 0.8
    assert decontamination.without_leaks(df, bench).count() == df.count() - len({d for d, _ in expected})
    assert decontamination.leaked_documents(df, bench.limit(0)).count() == 0


def test_leaks_with_parts_in_another_order_are_found(spark):
    item, other = [f"item{i}" for i in range(59)], [f"other{i}" for i in range(90)]
    swapped = other[:40] + item[30:] + item[:30] + other[40:]
    df = spark.createDataFrame([(1, " ".join(swapped)), (2, " ".join(other))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.leaked_documents(df, bench).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"]) for r in found] == [(1, 7, 40)]
    assert found[0]["similarity"] == pytest.approx(51 / 59)
    assert [r["doc_id"] for r in decontamination.without_leaks(df, bench).collect()] == [2]


def test_simple8b_round_trip():
    rng = np.random.default_rng(8)
    for n in (0, 1, 239, 1024, 1025, 5000):
        for top in (1, 2, 300, 2**16, 2**32, 2**63):
            values = rng.integers(0, top, n, dtype=np.uint64)
            values[::7] = 0
            words, firsts, aside = simple8b.pack(values)
            assert np.array_equal(simple8b.unpack(words, firsts, aside, n), values)
    assert len(simple8b.pack(np.zeros(1024, np.uint64))[0]) == 5


def test_pieces_encode_like_whole_texts():
    rng = random.Random(12)
    parts = ["a", "Bc", "é", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "'", "s", ",", "!?", "7", "\x1c", "\x00", "漢", "\r\n", "…"]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    encoder = TextEncoder(jobs.byte_tokenizer())
    whole = encoder.tokenizer.encode_batch(rows, add_special_tokens=False)
    for text, found, expected in zip(rows, encoder.encode(pa.array(rows)), whole):
        assert found.tolist() == expected.ids, repr(text)


def test_token_files_give_back_the_tokenizer_ids(spark, scratch):
    data, df = documents(spark, texts(9))
    tokenizer = Tokenizer.from_file(jobs.byte_tokenizer())
    tokenizer.encode_special_tokens = True
    plain = [r[1] or "" for r in data]
    whole = [e.ids for e in tokenizer.encode_batch(plain, add_special_tokens=False)]
    assert [list(ids) for ids in TextEncoder(jobs.byte_tokenizer()).encode(pa.array(plain))] == whole
    token_files.write_token_files(df, jobs.byte_tokenizer(), 2, f"{scratch}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    crc = lambda ids: zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_crc32"]) for r in rows) == sorted((str(d[0]), len(i) + 1, crc(i)) for d, i in zip(data, whole))
    assert [r["doc_id"] for r in rows] == sorted([d[0] for d in data], key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    token_files.write_token_files(empty(spark), jobs.byte_tokenizer(), 2, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_tokens_keep_the_order_of_training(spark):
    rng = random.Random(13)
    due = [(at, rng.randrange(60), "word " * rng.randrange(200)) for at in range(300)]
    df = spark.createDataFrame(rng.sample(due, len(due)), "at long, doc_id long, text string")
    mixed = stored(df.repartitionByRange(7, "at").sortWithinPartitions("at").drop("at"), "mixed")
    rows = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [doc for _, doc, _ in due]


def test_chat_is_read_back_from_ids(spark):
    # Made-up turns; the texts try to end their turn early.
    data = [(c, t, role, text, "x") for c in range(4) for t, (role, text) in enumerate(
        zip(["system", "user", "assistant", None, "assistant", "<|im_sep|>"] * 3, ODD[c:] + ODD[:c]))] + [(None, 0, "assistant", "a", "x")]
    turns = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, ids string").repartition(3)
    formatted = chat.format_chat(turns, jobs.byte_tokenizer())
    rows = chat.conversation_digests(chat.read_chat(formatted, jobs.byte_tokenizer())).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in rows:
        own = sorted([d for d in data if d[0] == r["conv_id"]], key=lambda d: d[1])
        said = "".join(d[3] or "" for d in own if d[2] == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{d[2] or ''}\n{d[3] or ''}\n" for d in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(said), sha(said))
    assert len(rows) == 5
    for text in filter(None, ODD):
        assert chat.unescape(chat.escape(text)) == text and not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_licence_phrases_and_suppression(spark):
    rows = [*ODD, "MIT License", "the mit, license; MIT\nLICENSE permit license", "emit license", "GNU General Public License v3 or later",
            "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: BSD-3-Clause", "mit license " * 3000]
    found = [r["of"] for r in spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i long, text string")
             .select("i", licenses.scan_licenses(F.col("text")).alias("of")).orderBy("i").collect()]
    word, phrase = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), [(p.split(), label) for p, label in licenses.PHRASES.items()]
    for text, r in zip(rows, found):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in phrase if words[i:i + len(p)] == p]
        assert (r["n_words"], r["places"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["phrase_labels"] == sorted({label for _, label in places}) and set(r["phrase_labels"]) <= set(r["labels"])
    assert [r["labels"] for r in found[-4:-1]] == [["gpl", "gpl-3.0"], ["apache", "apache-2.0"], ["bsd-3-clause"]]
    assert len(licenses.license_rules()) > 200


def test_licences_by_identifier_and_over_line_breaks():
    rules = licenses.license_rules()
    labels = lambda text: (licenses.scan_text(text.lower().encode(), np.zeros(1, int), rules) or {"labels": []})["labels"]
    for label in licenses.NAMES:
        assert labels(f'license = "{label.upper()}"') == [label]
        assert labels(f"License: {label}\n") == [label]
    for text, label in {"Apache License,\n    Version 2.0": "apache-2.0", "Blue  Oak\nModel\tLicense": "blueoak-1.0.0",
                        "GNU General\nPublic License\r\n  version 3": "gpl-3.0", "BSD\n3-Clause": "bsd-3-clause",
                        "the Expat License": "mit", "do what the fuck you want to\npublic license": "wtfpl"}.items():
        assert label in labels(text), text
    assert labels("eclipse public license v" + " " * 1_000_000 + "x") == ["epl-2.0"]


def test_mix_meets_targets(spark):
    data, df = documents(spark, texts(10, 900))
    count = lambda text: len(SPACE_WORD.findall(text or ""))
    weights = {"s0": 50.0, "s1": 1.0, "s2": 1.0, None: 1.0}
    schedule = spark.createDataFrame([(s, at, w) for s, w in weights.items() for at in (0.0, 1.0)], "source string, at double, weight double")
    rows = mixing.mix_sources(df, schedule).collect()
    size = {s: sum(count(d[1]) for d in data if d[2] == s) for s in weights}
    target, open_ = {"s0": 3.0 * size["s0"]}, ["s1", "s2", None]
    target |= {s: (sum(size.values()) - target["s0"]) / 3 for s in open_}
    assert len(rows) == len(data)
    for s in weights:
        own = [r for r in rows if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target[s]) and own[0]["source_size"] == size[s]
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(r["size"] for r in own)
        assert all(r["taken"] == r["size"] * r["copies"] <= 3 * r["size"] and len(r["positions"]) == r["copies"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(df.repartition(5), schedule).collect()))
    order = mixing.in_training_order(df, mixing.mix_sources(df, schedule))
    assert order.columns == df.columns
    assert mixing.mix_sources(empty(spark), mixing.repeating_weights(empty(spark), [5, 2, 1])).count() == 0


def test_a_source_that_fades_out_comes_early(spark):
    df = spark.createDataFrame([(i, "a b c", "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    schedule = spark.createDataFrame([("a", 0.0, 1.0), ("a", 1.0, 0.0), ("b", 0.0, 0.0), ("b", 1.0, 1.0)], "source string, at double, weight double")
    rows = mixing.mix_sources(df, schedule).collect()
    due = np.array([p for r in rows if r["source"] == "a" for p in r["positions"]])
    # The demand of "a" up to t is 2t - t^2 of its whole.
    for t in (0.1, 0.5, 0.9):
        assert (due <= t).mean() == pytest.approx(2 * t - t * t, abs=0.01)


def test_token_path_comes_from_the_environment():
    assert os.path.exists(jobs.byte_tokenizer())
