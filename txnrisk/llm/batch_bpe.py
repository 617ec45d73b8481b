"""Byte-pair encoding of many distinct words at once.

The words of a batch are the rows of a matrix of symbols. In each step every
row joins the pair that the vocabulary ranks best, the leftmost among equals,
until no row has a pair left to join. The tokens are those that
``bpe.MergeTokenizer`` makes of one word at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from txnrisk.llm.bpe import MergeTokenizer

#: Longest words, in bytes, of each matrix. Longer ones are merged by themselves.
WIDTHS = 4, 7, 10, 16, 40
_NONE = np.iinfo(np.int32).max


class BatchEncoder:
    def __init__(self, known: MergeTokenizer) -> None:
        self._known = known
        pairs = np.array([*known.ranks], np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self._keys, self._order = keys[order], np.array([*known.ranks.values()], np.int32)[order]
        self._joined = np.array(known.joined, np.int32)
        # The symbols a word can begin with: a byte, a last byte (from 256 on), or none.
        self._letters = np.array([*known.inner, *known.last, -1], np.int32)
        self._first_ranks = self._ranks(self._letters[:, None], self._letters[None, :])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, ``_NONE`` for those that don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], _NONE)

    def _merged(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Token ids of words of at most ``width`` bytes, a row each, -1 after the last."""
        column = np.arange(width + 1)
        place = np.minimum(starts[:, None] + column, len(data) - 1)
        letters = np.where(column < lengths[:, None], data[place], np.int16(512))
        rows = np.arange(len(starts))
        letters[rows, lengths - 1] += 256
        symbols, ranks = self._letters[letters], self._first_ranks[letters[:, :-1], letters[:, 1:]]
        done = np.full((len(starts), width), -1, np.int32)
        while len(rows):
            best = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            rank = ranks[each, best]
            more = rank < _NONE
            done[rows[~more]] = symbols[~more, :width]
            rows, symbols, ranks, best, rank = rows[more], symbols[more], ranks[more], best[more], rank[more]
            each = each[: len(rows)]
            # Close the gap that the right one of the two symbols leaves.
            symbols[:, 1:-1] = np.where(column[1:-1] > best[:, None], symbols[:, 2:], symbols[:, 1:-1])
            ranks[:, 1:-1] = np.where(column[1:-2] > best[:, None], ranks[:, 2:], ranks[:, 1:-1])
            symbols[each, best] = self._joined[rank]
            ranks[each, best] = self._ranks(symbols[each, best], symbols[each, best + 1])
            inner = best > 0
            each, best = each[inner], best[inner]
            ranks[each, best - 1] = self._ranks(symbols[each, best - 1], symbols[each, best])
        return done

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in a row, and how many each has. A line end has none."""
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        starts, lengths = ends[:-1], np.diff(ends)
        lengths = np.where(data[starts] == 10, 0, lengths)
        sizes = np.zeros(len(words), np.int64)
        parts, low = [], 0
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            found = self._merged(data, starts[rows], lengths[rows], width)
            sizes[rows] = (found >= 0).sum(axis=1)
            parts.append((rows, found[found >= 0]))
            low = width
        for row in np.flatnonzero(lengths > low).tolist():
            ids = self._known.encode_word(words[row].as_py())
            sizes[row] = len(ids)
            parts.append((np.array([row]), np.array(ids, np.int32)))
        tokens = np.empty(int(sizes.sum()), np.int32)
        begin = np.cumsum(sizes) - sizes
        for rows, ids in parts:
            tokens[spread(begin[rows], sizes[rows])] = ids
        return tokens, sizes

    def encode(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``lines`` in a row, and how many each has. Each
        line ends with a line end and has no white space."""
        words = pa.array(self._known.split_lines(lines), pa.string()).dictionary_encode()
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        found = words.indices.to_numpy()
        tokens, sizes = self._words(words.dictionary)
        counts = sizes[found]
        ids = tokens[spread((np.cumsum(sizes) - sizes)[found], counts)]
        ends = np.flatnonzero(found == words.dictionary.index("\n").as_py())
        own = np.diff(np.cumsum(counts)[ends], prepend=0)
        if self._known.has_special(lines):
            runs, pieces = lines.split("\n"), np.split(ids, np.cumsum(own)[:-1])
            for i, run in enumerate(runs):
                if self._known.has_special(run):
                    pieces[i] = np.array(self._known.encode(run), np.int32)
                    own[i] = len(pieces[i])
            ids = np.concatenate(pieces)
        return ids, own


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ..., counts[i] of them, for each i."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
