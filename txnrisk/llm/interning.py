"""Words of Arrow batches as numbers, by an open-addressed table in NumPy.

All words of a batch are hashed with xxHash64 and put into one table with
linear probing, a step of all words at a time. A word takes a slot only if
it is empty or holds the same bytes, so two words never share a number. What
a word stands for, such as a bucket or its tokens, is then worked out once
for each slot and gathered for all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The five primes of xxHash64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
#: Words from this length on are hashed and compared one at a time.
_LONG = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str, rows: int = 4096, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``rows`` rows and about ``size`` bytes of
    text in ``column``, so that memory doesn't depend on the length of texts
    but for the longest one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = min(max(int(np.searchsorted(ends, done + size)), start + 1), start + rows, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """The words of some texts: where each begins in ``data`` and how long it
    is, where each text's words begin, and for ``breaks`` the number of
    breaking bytes before each word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    begins: np.ndarray
    breaks: np.ndarray | None = None

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``length`` words that lie within one text: number of
        the first word, and bytes."""
        last = np.repeat(self.begins[1:], np.diff(self.begins))
        first = np.flatnonzero(np.arange(len(self.starts)) + length <= last)
        end = first + length - 1
        return first, self.starts[end] + self.lengths[end] - self.starts[first]


def byte_set(*values: int | range) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    for value in values:
        table[value if isinstance(value, int) else [*value]] = True
    return table


def find_words(texts: pa.Array, gaps: np.ndarray, lower: bool = False, breaking: np.ndarray | None = None) -> Words:
    """The words of UTF-8 ``texts``; null has none.

    ``gaps`` is the set of bytes between words; in the result one space stands
    for them. ``lower`` makes A to Z lower-case. ``breaking`` is the set of
    those gaps that are counted in ``breaks``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    none = np.empty(0, np.int64)
    if ends[0] == ends[-1]:
        return Words(np.empty(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64), none)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    inside = ~gaps[raw]
    count = np.int32 if len(raw) < 2**31 else np.int64
    before = np.concatenate([[False], inside[:-1]])
    first = ends[:-1][np.diff(ends) > 0]
    follows = before.copy()  # the byte before belongs to a word, maybe of another text
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[first[1:] - 1] = False
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    begins = np.searchsorted(starts, ends)
    breaks = np.cumsum(breaking[raw], dtype=count)[starts] if breaking is not None else None
    keep = inside | follows
    data = np.where(inside, _LOWER[raw] if lower else raw, np.uint8(32))
    return Words(data[keep], np.cumsum(keep, dtype=count)[starts].astype(np.int64) - 1, lengths, begins, breaks)


def _lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as little-endian numbers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """xxHash64 with seed 0 of each span of ``data``."""
    lanes = _lanes(data)
    hashes = np.empty(len(starts), np.uint64)
    kinds = np.minimum(lengths, _LONG).astype(np.uint8)
    order = np.argsort(kinds, kind="stable")
    cuts = np.searchsorted(kinds[order], np.arange(_LONG + 2))
    for length in range(_LONG):
        rows = order[cuts[length] : cuts[length + 1]]
        if not len(rows):
            continue
        at = starts[rows]
        value = np.full(len(rows), _P5 + np.uint64(length))
        for _ in range(length // 8):
            value ^= _turned(lanes[at] * _P2, 31) * _P1
            value = _turned(value, 27) * _P1 + _P4
            at = at + 8
        if length & 4:
            value ^= (lanes[at] & np.uint64(0xFFFFFFFF)) * _P1
            value = _turned(value, 23) * _P2 + _P3
            at = at + 4
        for _ in range(length & 3):
            value ^= data[at].astype(np.uint64) * _P5
            value = _turned(value, 11) * _P1
            at = at + 1
        value = (value ^ (value >> np.uint64(33))) * _P2
        value = (value ^ (value >> np.uint64(29))) * _P3
        hashes[rows] = value ^ (value >> np.uint64(32))
    for row in order[cuts[_LONG] :].tolist():
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : starts[row] + lengths[row]].tobytes())
    return hashes


def _same_bytes(data: np.ndarray, lanes: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans that begin at ``a`` and ``b`` are equal."""
    same = np.ones(len(a), bool)
    rows = np.flatnonzero((a != b) & (lengths < _LONG))
    for offset in range(0, _LONG, 8):
        rows = rows[lengths[rows] > offset]
        unused = 8 * np.maximum(offset + 8 - lengths[rows], 0).astype(np.uint64)
        same[rows] &= (lanes[a[rows] + offset] ^ lanes[b[rows] + offset]) << unused == 0
    for row in np.flatnonzero((a != b) & (lengths >= _LONG)).tolist():
        same[row] = np.array_equal(*(data[x : x + lengths[row]] for x in (a[row], b[row])))
    return same


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct spans of ``data``: for each span its number, for
    each number one span that has it, and for each number its hash."""
    hashes, lanes = xxhash64(data, starts, lengths), _lanes(data)
    size = 1 << max(2 * len(starts), 2).bit_length()
    owner = np.full(size, -1, np.int64)
    slot = (hashes & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(starts))
    while len(left):
        at = slot[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]  # of several words one gets the slot
        held = owner[at]
        same = (hashes[left] == hashes[held]) & (lengths[left] == lengths[held])
        rows = np.flatnonzero(same)
        same[rows] = _same_bytes(data, lanes, starts[left[rows]], starts[held[rows]], lengths[left[rows]])
        left = left[~same]
        slot[left] = (slot[left] + 1) & (size - 1)
    used = owner >= 0
    number = np.cumsum(used) - 1
    return number[slot], owner[used], hashes[owner[used]]
