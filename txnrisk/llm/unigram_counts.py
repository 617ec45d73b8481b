"""Counting the tokens a unigram tokenizer would make, without making them.

For the number alone no tokens need to be stored: an Aho-Corasick automaton
names every vocabulary piece that ends at a character, and dynamic
programming carries on, per character, the best score of the text so far and
how many pieces it has. Ties fall as in the tokenizers library: of equal
scores the longest last piece wins.
"""

from __future__ import annotations

import functools
import math

import ahocorasick
import sentencepiece
import regex
from pyspark.sql import DataFrame

from txnrisk.llm.common import map_texts

SPACE = "▁"
#: How much worse an unknown character is than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts one Python worker remembers.
WORDS_KEPT = 1 << 18


def ranked_pieces(model_path: str) -> tuple[tuple[str, float], ...]:
    """The ordinary pieces of a SentencePiece model that are at most one word,
    with log probabilities. The file's own scores are mere merge ranks, so
    the probabilities follow Zipf's law: they fall with the place in the file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ordinary = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [piece for piece in map(model.id_to_piece, ordinary) if SPACE not in piece[1:]]
    return tuple((piece, -math.log(rank)) for rank, piece in enumerate(pieces, 1))


_SPACE, _CONTROL = regex.compile(r"\p{White_Space}+"), regex.compile(r"[\x1c-\x1f]")


class PieceCounter:
    """Counts the pieces of texts under a unigram vocabulary."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]) -> None:
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._of_word = functools.lru_cache(WORDS_KEPT)(self._count)

    def _count(self, word: str) -> tuple[int, int]:
        """Pieces of a word, and how many of them are unknown. Unknown
        characters in a row are one piece."""
        text = SPACE + word
        best = [0.0] + [-math.inf] * len(text)
        # Pieces, unknown pieces, and whether the last piece is unknown.
        made = [(0, 0, False)] * (len(text) + 1)
        matches = self._matches.iter(text)
        end, found = next(matches, (len(text), None))
        for at in range(len(text)):
            known = False
            while end == at:  # the longest piece comes first
                length, score = found
                start = at + 1 - length
                if best[start] + score > best[at + 1]:
                    best[at + 1] = best[start] + score
                    made[at + 1] = (made[start][0] + 1, made[start][1], False)
                known |= length == 1
                end, found = next(matches, (len(text), None))
            if not known and best[at] + self._unknown > best[at + 1]:
                best[at + 1] = best[at] + self._unknown
                pieces, unknown, again = made[at]
                made[at + 1] = (pieces + (not again), unknown + (not again), True)
        return made[-1][:2]

    def count(self, text: str) -> tuple[int, int]:
        """Pieces and unknown pieces of a whole text; white space separates
        words and is otherwise ignored."""
        pieces = unknown = 0
        # str.split() also splits at four control characters that aren't white space here.
        words = filter(None, _SPACE.split(text)) if _CONTROL.search(text) else text.split()
        for a, b in map(self._of_word, words):
            pieces += a
            unknown += b
        return pieces, unknown


@functools.lru_cache(1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter per Python worker, with the words it has seen in earlier tasks."""
    return PieceCounter(pieces)


def count_tokens(documents: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """doc_id, n_tokens and n_unknown of each row of ``documents`` (doc_id,
    text). Null and empty texts have no tokens. The vocabulary goes to every
    task; it is a few MB whatever the corpus."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    return map_texts(documents, ["doc_id"], "n_tokens long, n_unknown long", lambda: _counter(shared.value).count)
