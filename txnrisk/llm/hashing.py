"""Hashes of words and word shingles for whole Arrow batches at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_random = np.random.Generator(np.random.PCG64(20))
#: A random odd number for each byte; 0 for white space, the same for A and a.
_BYTES = _random.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_SPACES] = 0
_BASE, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * _NEXT
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, A to Z lower-cased, and where
    each text's words begin (one more entry than texts). Null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    values = _BYTES[data]
    begins = values != 0
    inner = begins[1:] & begins[:-1]
    texts_begin = ends[:-1][np.diff(ends) > 0]
    begins[1:] ^= inner
    begins[texts_begin] = values[texts_begin] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # A word's hash is a polynomial in its bytes; white space after it adds nothing.
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(inside.max() + 1, _BASE))
    hashes = np.add.reduceat(values[starts[0] :] * powers[inside], starts - starts[0])
    return mixed(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, length: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``length``-word
    shingles. A shorter text is one shingle; one without words has none."""
    words, begins = word_hashes(texts)
    count = len(words) - length + 1
    rolled = np.zeros(max(count, 0), np.uint64)
    for i in range(length if count > 0 else 0):
        rolled = rolled * _NEXT + words[i : i + count]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(begins.tolist(), begins[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(rolled[a : b - length + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                short = short * _BASE + words[i : i + 1]
            sets.append(mixed(short))
        else:
            sets.append(rolled[:0])
    return sets
