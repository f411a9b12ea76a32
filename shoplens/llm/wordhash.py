"""Hashes of the words and shingles of whole Arrow batches, without a Python
object per word.

A word is a run of bytes other than space and tab to carriage return; A-Z count
as a-z. Its hash is a polynomial of its bytes modulo 2**64, taken from running
sums over the batch, so a batch costs a few numpy passes over its bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 18  # bytes hashed at a time; keeps the running sums in cache


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(length, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with
    one more entry for the end). Nulls count as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (with one
    more entry for the end). No word crosses a text's border. `is_word` says for
    each byte value whether words hold it."""
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and each text's first
    word (with one more entry for the end)."""
    data, bounds = text_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    return hash_spans(data, starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of these runs of bytes, which are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, origin + PIECE, "right")))
        piece = data[origin:ends[j - 1]]
        up, down = _powers(max(PIECE, 1 << int(len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * up[:len(piece)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - origin] - sums[starts[i:j] - origin]) * down[starts[i:j] - origin]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `size` words within a text, in order, and each
    text's first shingle. A text of fewer words, but not none, has one shingle:
    all of them."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(made)]
    padded = np.r_[words, np.zeros(size, np.uint64)]
    full = np.zeros(len(words), np.uint64)
    for k in range(size):
        full += padded[k:k + len(words)] * factors[k]
    out = full[np.repeat(first[:-1] - bounds[:-1], made) + np.arange(bounds[-1])]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[first[i]:first[i + 1]]
        out[bounds[i]] = (own * factors[:len(own)]).sum(dtype=np.uint64)
    return mix(out), bounds
