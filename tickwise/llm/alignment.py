"""How the tokens of two tokenizers correspond in whole texts.

Both tokenizers cut the same bytes. Where tokens of both end, the text is cut
into groups, and every two tokens in a group are linked. A first pass finds the
different linked pairs of ids and in how many documents each occurs; the counts
are vectors indexed by a minimal perfect hash of the pairs. A second pass aligns
the documents again and looks their links up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickwise.llm.perfect_hash import PerfectHash, perfect_hash
from tickwise.llm.storage import stored
from tickwise.llm.tokens import KnownPieces, byte_level_tokenizer, different_pieces, encode_each, ranges
from tickwise.llm.words import SPACES, text_slices

# Pairs whose counts a worker holds at a time, 20 bytes each; more are looked up in several passes.
MOST_PAIRS = 4_000_000
_SLICE_BYTES = 2 << 20
_VECTOR_ROWS = 1 << 16
_BRANCHES = 16
# Marks ids of the second tokenizer where those of both stand in one array.
_SECOND = 1 << 31


def byte_level_alphabet() -> dict[str, int]:
    """The byte for which each character stands in a byte-level vocabulary: printable Latin-1 ones are themselves, others follow from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def unit_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where units begin: at each of ``texts``, and at single spaces between other characters, one of them in ASCII.

    No token of either tokenizer reaches over such a space from before it, so units encode like the whole text.
    """
    solid, ascii_ = SPACES[data], data < 0x80
    before, after = slice(None, -2), slice(2, None)
    starts = np.zeros(len(data), bool)
    starts[1:-1] = (data[1:-1] == 0x20) & solid[before] & solid[after] & (ascii_[before] | ascii_[after])
    starts[texts] = True
    return np.flatnonzero(starts)


class Aligner:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.one, self.two = byte_level_tokenizer(byte_level_path), SentencePieceProcessor(model_file=pieces_path)
        alphabet, vocabulary = byte_level_alphabet(), self.one.get_vocab()
        self.one_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.one_bytes[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        pieces = map(self.two.id_to_piece, range(self.two.get_piece_size()))
        self.two_bytes = [bytes([int(piece[3:5], 16)]) if self.two.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.lengths = [np.fromiter(map(len, of), np.int64, len(of)) for of in (self.one_bytes, self.two_bytes)]
        self.names = [np.array([f"{i}{mark}" for i in range(max(map(len, self.lengths)))], object) for mark in ",|;"]
        self.name_lengths = np.fromiter(map(len, self.names[0]), np.int64, len(self.names[0]))
        self.known = KnownPieces(self._encode)

    def _encode(self, units: list[bytes]) -> list[list[int]]:
        """The ids of both tokenizers for units that begin with a space; none if either changes the unit's bytes."""
        twos = self.two.encode([unit[1:].decode() for unit in units], num_threads=1)  # it adds a space itself
        return [[*one, *(_SECOND + i for i in two)]
                if b"".join([self.one_bytes[i] for i in one]) == unit == b"".join([self.two_bytes[i] for i in two]) else []
                for unit, one, two in zip(units, encode_each(self.one, units), twos)]


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """One aligner for a worker's life, so that later tasks find the units that earlier ones have encoded."""
    return Aligner(byte_level_path, pieces_path)


class AlignedUnits:
    """Different units with their tokens one after another, cut into groups where tokens of both tokenizers end."""

    def __init__(self, of: Aligner, units: pa.Array):
        self.of = of
        ids, self.sizes = of.known.ids(units)
        second = ids >= _SECOND
        self.one, self.two = ids[~second].astype(np.int64), ids[second].astype(np.int64) - _SECOND
        unit = np.repeat(np.arange(len(units)), self.sizes)[~second]
        ends, other_ends = np.cumsum(of.lengths[0][self.one]), np.cumsum(of.lengths[1][self.two])
        shared = np.isin(ends, other_ends, assume_unique=True)
        self.group, self.other_group = np.searchsorted(ends[shared], ends), np.searchsorted(ends[shared], other_ends)
        self.unit_of_group = unit[shared]
        self.in_group, self.others = np.bincount(self.group, minlength=shared.sum()), np.bincount(self.other_group, minlength=shared.sum())
        self.first_tokens = np.bincount(unit, minlength=len(units))

    def per_unit(self, of_group: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(of_group))
        return np.diff(upto[np.searchsorted(self.unit_of_group, np.arange(len(self.sizes) + 1))])

    def links(self) -> np.ndarray:
        """All pairs of ids in a group, as first << 32 | second, in the order of units."""
        others = self.others[self.group]
        starts = (np.cumsum(self.others) - self.others)[self.group]
        return np.repeat(self.one << 32, others) | self.two[ranges(starts, others)]

    def texts(self) -> list[str]:
        """Each unit's groups as ``a1,a2|b1;a3|b2,b3;``."""
        before, upto = np.cumsum(self.others) - self.others, np.cumsum(self.in_group)
        names = np.empty(len(self.one) + len(self.two), object)
        lengths = np.append(0, np.cumsum(self.per_unit(np.bincount(self.group, self.of.name_lengths[self.one], len(upto)).astype(np.int64)
                                                       + np.bincount(self.other_group, self.of.name_lengths[self.two], len(upto)).astype(np.int64))))
        for ids, group, place, mark in ((self.one, self.group, np.arange(len(self.one)) + before[self.group], 1),
                                        (self.two, self.other_group, np.arange(len(self.two)) + upto[self.other_group], 2)):
            last = np.append(group[1:] != group[:-1], True)[:len(group)]
            names[place] = self.of.names[0][ids]
            names[place[last]] = self.of.names[mark][ids[last]]
        line, ends = "".join(names.tolist()), lengths.tolist()
        return [line[a:b] for a, b in zip(ends, ends[1:])]


@dataclass(frozen=True)
class AlignedTexts:
    """Aligned texts of a slice. ``text`` and ``unit`` number the units of all texts in order, ``units`` has the different ones."""

    texts: int
    text: np.ndarray
    unit: np.ndarray
    units: AlignedUnits

    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.text, np.arange(self.texts + 1))

    def totals(self, of_unit: np.ndarray) -> np.ndarray:
        """Sums of a number per unit over each text."""
        return np.diff(np.append(0, np.cumsum(of_unit[self.unit]))[self.bounds()])


def aligned_slices(texts: pa.Array, paths: tuple[str, str]) -> Iterator[AlignedTexts]:
    """Aligns consecutive texts. Those that are null, empty or not kept by a tokenizer byte for byte have no units."""
    of = aligner(*paths)
    for _, data, offsets in text_slices(texts, _SLICE_BYTES):
        n, full = len(offsets) - 1, np.flatnonzero(np.diff(offsets))
        # A space goes ahead of each text that isn't empty.
        data, offsets = np.insert(data, offsets[full], 0x20), offsets[full] + np.arange(len(full))
        starts = unit_starts(data, offsets)
        different, unit = different_pieces(data, starts)
        units = AlignedUnits(of, different)
        text = full[np.searchsorted(offsets, starts, "right") - 1]
        kept = ~np.isin(text, text[units.sizes[unit] == 0])
        yield AlignedTexts(n, text[kept], unit[kept], units)


def linked_pairs(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """(pair, docs) of slices of ``documents``: in how many texts two ids, as first << 32 | second, are linked."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in aligned_slices(batch["text"], paths):
                links, sizes = found.units.links(), found.units.per_unit(found.units.in_group * found.units.others)
                different, link = np.unique(links, return_inverse=True)
                text, unit = np.divmod(np.unique(found.text * max(1, len(sizes)) + found.unit), max(1, len(sizes)))
                places = ranges((np.cumsum(sizes) - sizes)[unit], sizes[unit])
                once = np.unique(np.repeat(text, sizes[unit]) * max(1, len(different)) + link[places])
                docs = np.bincount(once % max(1, len(different)), minlength=len(different))
                seen = docs > 0
                yield pa.RecordBatch.from_arrays([pa.array(different[seen]), pa.array(docs[seen].astype(np.int64))], ["pair", "docs"])

    return documents.select("text").mapInArrow(pairs, "pair long, docs long")


@dataclass(frozen=True)
class PairCounts:
    """Counts of pairs at their hash's index, with the pair itself and whether no other of its first id has a higher count."""

    hash: PerfectHash
    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(docs, best) of each pair; zeros for pairs that aren't held here."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        index = self.hash.index(pairs.view(np.uint64))
        own = (index >= 0) & (self.pairs[index] == pairs)
        return np.where(own, self.docs[index], 0), np.where(own, self.best[index], 0)


def _summed(vectors: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(v.as_buffer(), np.int64) for v in vectors["docs"]], axis=0)
    return pa.table({"slice": vectors["slice"][:1], "branch": vectors["branch"][:1], "docs": pa.array([total.tobytes()], pa.binary())})


def pair_counts(partial: DataFrame) -> PairCounts:
    """The total counts of at most a few million different pairs in ``partial`` (pair, docs).

    Every task adds its rows into a vector indexed by the pairs' hash; the vectors are summed in two steps, slice by slice.
    """
    pairs = partial.select("pair").distinct().toArrow()["pair"].to_numpy()
    found = perfect_hash(pairs.view(np.uint64))
    index = found.index(pairs.view(np.uint64))
    ordered = np.empty_like(pairs)
    ordered[index] = pairs
    shared = partial.sparkSession.sparkContext.broadcast(found)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(len(pairs), np.int64)
        for batch in batches:
            np.add.at(docs, shared.value.index(batch["pair"].to_numpy().view(np.uint64)), batch["docs"].to_numpy())
        for lo in range(0, len(docs), _VECTOR_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([lo // _VECTOR_ROWS]), pa.array([docs[lo:lo + _VECTOR_ROWS].tobytes()], pa.binary())], ["slice", "docs"])

    schema = "slice long, branch int, docs binary"
    parts = partial.mapInArrow(vectors, "slice long, docs binary").select("slice", (F.spark_partition_id() % _BRANCHES).alias("branch"), "docs")
    slices = parts.groupBy("slice", "branch").applyInArrow(_summed, schema).groupBy("slice").applyInArrow(_summed, schema).sort("slice").collect()
    docs = np.frombuffer(b"".join(bytes(r["docs"]) for r in slices), np.int64)
    first = ordered >> np.int64(32)
    highest = np.zeros(first.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, first, docs)
    return PairCounts(found, ordered, docs, docs == highest[first])


RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokenizers(documents: DataFrame, byte_level_path: str, pieces_path: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(doc_id, RESULT) for every row of ``documents`` (doc_id, text).

    n_a and n_b are the numbers of tokens. count_sum adds up, over the links, how many documents have the link's pair of ids;
    n_best counts the links whose pair is the commonest, or as common, for its first id. groups_sha256 is the hash of the groups,
    as ids ``a1,a2|b1;a3|b2``, or empty without tokens. Null and empty texts have none, nor do texts whose bytes a tokenizer
    changes. Rows with equal doc_id are documents of their own; an empty table gives no rows.
    """
    paths = (byte_level_path, pieces_path)
    partial = stored(linked_pairs(documents, paths), "pairs")
    # The first id decides where a pair is counted, so that its commonest partner is known there.
    shares = max(1, -(-partial.select("pair").distinct().count() // most_pairs))
    share = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(shares))
    names = [c.split()[0] for c in RESULT.split(", ")]
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))

    def looked_up(counts):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lo = 0
                for texts in aligned_slices(batch["text"], paths):
                    units = texts.units
                    docs, best = counts.value.of(units.links())
                    sizes = units.per_unit(units.in_group * units.others)
                    bounds = np.append(0, np.cumsum(sizes))
                    of_units = [units.first_tokens, units.sizes - units.first_tokens, units.per_unit(np.ones_like(units.others)), sizes,
                                *(np.diff(np.append(0, np.cumsum(v))[bounds]) for v in (best, docs))]
                    totals = [texts.totals(v) for v in of_units]
                    groups, ids, ends = units.texts(), texts.unit.tolist(), texts.bounds().tolist()
                    hashes = [hashlib.sha256("".join([groups[u] for u in ids[a:b]])[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]
                    own = batch.slice(lo, texts.texts)
                    totals[4], totals[5] = totals[4] + own["n_best"].to_numpy(), totals[5] + own["count_sum"].to_numpy()
                    yield pa.RecordBatch.from_arrays([own["doc_id"], own["text"], *map(pa.array, totals), pa.array(hashes, pa.string())], ["doc_id", "text", *names])
                    lo += texts.texts
        return rows

    for number in range(shares):
        counts = documents.sparkSession.sparkContext.broadcast(pair_counts(partial.where(share == number)))
        kind = documents.schema["doc_id"].dataType.simpleString()
        found = found.mapInArrow(looked_up(counts), f"doc_id {kind}, text string, {RESULT}")
        if number + 1 < shares:
            found = stored(found, f"share-{number}").select("doc_id", "text", "n_best", "count_sum")
    return found.drop("text")
