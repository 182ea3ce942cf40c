"""Token ids of whole texts with a tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwise.llm.words import SPACES, text_slices

MOST_KNOWN = 1_000_000
LONGEST_KNOWN = 64
SLICE_BYTES = 4 << 20
# White space outside ASCII, in UTF-8.
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK[:0x80] = [not chr(b).isalnum() and SPACES[b] for b in range(0x80)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks where a byte-level tokenizer surely cuts the texts, so that pieces encode like the whole.

    It cuts where white space begins, before the last space ahead of a word, behind a single other white
    space, and between a letter and a mark. Texts with white space outside ASCII stay whole.
    """
    space = ~SPACES[data]
    after = np.append(space[1:], True)  # what follows a text's end counts as space
    before, second = np.insert(space[:-1], 0, False), np.zeros(len(data), bool)
    second[2:] = space[:-2]
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    after[ends - 1] = True
    before[begins] = False
    second[begins] = False
    second[begins[begins + 1 < ends] + 1] = False
    blank = data == 0x20
    starts = (space & ~before) | (blank & ~after) | (~space & before & ~second & ~np.insert(blank[:-1], 0, False))
    starts |= _MARK[data] & np.insert(_LETTER[data[:-1]], 0, False)
    for found in _OTHER_SPACE.finditer(data.tobytes()):
        text = np.searchsorted(offsets, found.start(), "right") - 1
        starts[offsets[text]:offsets[text + 1]] = False
    starts[begins] = True
    return starts


def different_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different pieces of ``data``, and which of them each piece is."""
    bounds = np.append(starts, len(data)) if len(starts) else np.zeros(1, np.int64)
    content = pa.py_buffer(np.ascontiguousarray(data))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), content]).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy().astype(np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after another."""
    upto = np.cumsum(sizes)
    return np.repeat(starts - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)


class KnownPieces:
    """Ids of pieces, encoded once for a worker's life. It starts anew when it knows ``MOST_KNOWN``."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self._encode = encode
        self._pieces, self._ids, self._sizes = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces one after another, and how many each has."""
        if len(self._pieces) > MOST_KNOWN:
            self.__init__(self._encode)
        known = pc.index_in(pieces, value_set=self._pieces)
        is_new = known.is_null()
        new = pieces.filter(is_new)
        found = self._encode(new.to_pylist())
        sizes = np.append(self._sizes, np.fromiter(map(len, found), np.int64, len(found)))
        ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), np.uint32))
        place = known.fill_null(0).to_numpy().astype(np.int64)
        place[is_new.to_numpy(zero_copy_only=False)] = np.arange(len(self._sizes), len(sizes))
        starts = np.cumsum(sizes) - sizes

        short = pc.less_equal(pc.binary_length(new), LONGEST_KNOWN)
        kept = np.append(np.arange(len(self._sizes)), len(self._sizes) + np.flatnonzero(short.to_numpy(zero_copy_only=False)))
        self._pieces = pa.concat_arrays([self._pieces, new.filter(short)])
        self._ids, self._sizes = (ids, sizes) if len(kept) == len(sizes) else (ids[ranges(starts[kept], sizes[kept])], sizes[kept])
        return ids[ranges(starts[place], sizes[place])], sizes[place]


def byte_level_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def encode_each(tokenizer: Tokenizer, pieces: list[bytes]) -> list[list[int]]:
    return [of.ids for of in tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)]


class TextEncoder:
    """Encodes texts as the tokenizer does, but each different piece only once while it is known."""

    def __init__(self, path: str):
        self.tokenizer = byte_level_tokenizer(path)
        self._known = KnownPieces(lambda pieces: encode_each(self.tokenizer, pieces))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens; null is empty."""
        return [ids for _, data, offsets in text_slices(texts, SLICE_BYTES) for ids in self._encode_slice(data, offsets)]

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        starts = np.flatnonzero(piece_starts(data, offsets))
        different, piece = different_pieces(data, starts)
        flat, sizes = self._known.ids(different)
        ids = flat[ranges((np.cumsum(sizes) - sizes)[piece], sizes[piece])]
        ends = np.append(0, np.cumsum(sizes[piece]))[np.searchsorted(starts, offsets)]
        return np.split(ids, ends[1:-1])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for a worker's life: later tasks find the pieces that earlier ones have encoded."""
    return TextEncoder(path)
