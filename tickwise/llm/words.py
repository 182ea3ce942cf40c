"""Words of whole Arrow text columns, found and hashed with array operations.

A batch of texts is handled as one byte array, a few megabytes at a time, so
the cost per word is a few array operations and memory stays bounded by the
slice (or by one text, if it is longer than a slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
# Space and the control characters from tab to carriage return separate words.
SPACES = np.ones(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False
# Odd multipliers for the rolling hashes, modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``i`` of the slice is row ``first_row + i`` of its column and has the
    words ``bounds[i]`` to ``bounds[i + 1]`` and the bytes ``offsets[i]`` to
    ``offsets[i + 1]``.
    """

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of each text in them) of consecutive texts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_slices(texts: pa.Array, in_word: np.ndarray = SPACES, lower: bool = False, max_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of each slice of about ``max_bytes``: longest runs of bytes marked in ``in_word``.

    ``lower`` turns the letters A-Z, and no others, into lower case first.
    """
    for row, data, offsets in text_slices(texts, max_bytes):
        if lower:
            data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data).astype(np.uint8)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = in_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts] = inside[cuts]  # a text's first word doesn't continue the text before it
        starts = np.flatnonzero(begins)
        stops = ~inside
        stops[cuts] = True
        stops[1:] &= inside[:-1]
        stops[0] = False
        yield Words(row, data, starts, np.flatnonzero(stops), np.searchsorted(starts, offsets), offsets)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BYTE_BASE, pow(_BYTE_BASE, -1, 1 << 64))):
            factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes: differences of one rolling hash over the slice."""
    power, inverse = _byte_powers(len(words.data) + 1)
    rolling = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * power[:len(words.data)], out=rolling[1:])
    return _mixed((rolling[words.ends] - rolling[words.starts]) * inverse[words.starts])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each ``length`` consecutive words, also across texts (see ``whole_windows``)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= _WORD_BASE
        out += hashes[k:k + n]
    return _mixed(out)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Whether the window that starts at each word lies in one text (as long as ``window_hashes``)."""
    n = len(words.starts) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.arange(length, n + length) <= last[:n]
