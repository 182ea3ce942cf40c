"""Simple-8b: several small whole numbers in one 64-bit word.

The top four bits of a word, its selector, say how many values share the other
60 bits. Values are cut into blocks of BLOCK values that begin with a word of
their own, so a list of word offsets gives access to any block, and all blocks
are packed and unpacked at the same time. Values of more than 60 bits are kept
aside; their word holds their place there.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# (values, bits of each) by selector; selector 1 marks a value that is kept aside.
SELECTORS = [(240, 0), (1, 64), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
             (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_ESCAPE = 1
_COUNTS = np.array([count for count, _ in SELECTORS])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; rounding to a float may add one to values of more than 53 bits."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, values kept aside)."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + 240), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:n] = values
    padded[:, :BLOCK] = full.reshape(blocks, BLOCK)
    need = _bit_lengths(padded)

    # The densest selector that holds the next values, for every place.
    runs, width = {1: need}, 1
    while width < 128:
        last = runs[width]
        runs[width * 2] = np.maximum(last[:, :-width], last[:, width:])
        width *= 2
    choice = np.full((blocks, BLOCK), _ESCAPE, np.uint8)
    for selector in range(len(SELECTORS) - 1, -1, -1):
        count, bits = SELECTORS[selector]
        if selector == _ESCAPE:
            continue
        part = 1 << (count.bit_length() - 1)
        most = np.maximum(runs[part][:, :BLOCK], runs[part][:, count - part:count - part + BLOCK])
        choice[most <= bits] = selector

    length = np.full(blocks, BLOCK)
    if n % BLOCK:
        length[-1] = n % BLOCK
    place, rows, starts = np.zeros(blocks, np.int64), [], []
    active = np.arange(blocks)
    while len(active):
        rows.append(active)
        starts.append(place[active])
        place[active] += _COUNTS[choice[active, place[active]]]
        active = active[place[active] < length[active]]
    row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    selector = choice[row, start]
    words = selector.astype(np.uint64) << np.uint64(60)
    flat, place = padded.reshape(-1), row * padded.shape[1] + start
    for s, (count, bits) in enumerate(SELECTORS):
        at = np.flatnonzero(selector == s)
        if s == _ESCAPE:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            aside = flat[place[at]]
        elif bits and len(at):
            packed, first = words[at], place[at]
            for k in range(count):
                packed |= flat[first + k] << np.uint64(bits * k)
            words[at] = packed
    return words, np.searchsorted(row, np.arange(blocks)), aside


def unpack(words: np.ndarray, first_words: np.ndarray, aside: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``pack``'s result."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selector]
    upto = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(first_words)), np.diff(np.append(first_words, len(words))))
    start = upto - upto[first_words][block] + block * BLOCK if len(words) else upto
    end = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for s, (count, bits) in enumerate(SELECTORS):
        at = np.flatnonzero(selector == s)
        if s == _ESCAPE:
            out[start[at]] = aside[(words[at] & np.uint64((1 << 60) - 1)).astype(np.int64)]
        elif bits and len(at):
            for k in range(count):
                some = at[start[at] + k < end[at]]
                out[start[some] + k] = words[some] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    return out
