"""Byte-pair encoding and decoding with a public tokenizer's merges.

A word starts as a doubly linked list of its characters. A priority queue
holds the adjacent pairs that the vocabulary can merge, best rank first and
leftmost among equals. Taking a pair joins two symbols and offers the two
new neighbours; entries whose symbols have changed meanwhile are stale and
are skipped. Decoding puts the vocabulary's strings back together.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import unicodedata

import regex
from pyspark.sql import DataFrame

from txnrisk.llm.common import map_texts

#: Distinct words whose tokens one Python worker remembers.
WORDS_KEPT = 1 << 18


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where Latin-1
    has a visible character, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class MergeTokenizer:
    """Encodes as a tokenizer file of the ``tokenizers`` library says.

    It reads files whose normalizer is composed form, single spaces and lower
    case, whose words are found by one pattern, and whose symbols are bytes
    with an end-of-word mark. Other files raise ``ValueError``.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        steps = [step["type"] for step in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = [step["type"] for step in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if (model["type"], steps, splits) != ("BPE", ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
            raise ValueError("not a lower-casing, word-splitting byte-level BPE tokenizer")
        vocab = model["vocab"]
        self._strings = {i: token for token, i in vocab.items()}
        self._strings |= {t["id"]: t["content"] for t in parts["added_tokens"]}
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [vocab[a + b] for a, b in model["merges"]]
        self._word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._word_or_line = regex.compile(rf"\n|{self._word.pattern}")
        self._space = regex.compile(r"\p{White_Space}+")
        self._control = regex.compile(r"[\x1c-\x1f]")
        self._parts = regex.compile("|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) or r"(?!)")
        end = model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.last = [vocab[x + end] for x in letters]
        self.encode_word = functools.lru_cache(WORDS_KEPT)(self._of_word)
        self._tokens = functools.lru_cache(WORDS_KEPT)(self._of_run)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word's symbols, in place and by rank."""
        ranks, joined = self.ranks, self.joined
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        # An entry is a pair's rank and, in the low bits, where its left symbol is.
        queue = [
            rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right > last or ranks.get((symbols[left], symbols[right])) != rank:
                continue  # stale: one of the two has been merged since
            symbols[left], symbols[right] = joined[rank], -1
            beyond = after[left] = after[right]
            if beyond <= last:
                before[beyond] = left
                if (rank := ranks.get((symbols[left], symbols[beyond]))) is not None:
                    heapq.heappush(queue, rank << 32 | left)
            if (first := before[left]) >= 0 and (rank := ranks.get((symbols[first], symbols[left]))) is not None:
                heapq.heappush(queue, rank << 32 | first)
        return [s for s in symbols if s >= 0]

    def _of_word(self, word: str) -> list[int]:
        data = word.encode()
        symbols = [self.inner[b] for b in data[:-1]]
        symbols.append(self.last[data[-1]])
        return self.merge(symbols)

    @staticmethod
    def _lowered(text: str) -> str:
        # Lower-casing goes letter by letter: a final sigma is no special case.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def split_lines(self, text: str) -> list[str]:
        """The words of a text without special tokens, and its line ends."""
        return self._word_or_line.findall(self._lowered(text))

    def has_special(self, text: str) -> bool:
        return self._parts.search(text) is not None

    def _of_run(self, run: str) -> tuple[int, ...]:
        """Tokens of a stretch of text without white space."""
        tokens: list[int] = []
        for word in self._word.findall(self._lowered(run)):
            tokens += self.encode_word(word)
        return tuple(tokens)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Special tokens spelled out in it count as such."""
        tokens: list[int] = []
        at = 0
        for special in self._parts.finditer(text):
            self._add(text[at : special.start()], tokens)
            tokens.append(self._special[special[0]])
            at = special.end()
        self._add(text[at:] if at else text, tokens)
        return tokens

    def _add(self, text: str, tokens: list[int]) -> None:
        # str.split() also splits at four control characters that aren't white space here.
        runs = self._space.split(text) if self._control.search(text) else text.split()
        for run in map(self._tokens, runs):
            tokens += run

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings of ``ids``, one space between them, as
        for any tokenizer file that names no decoder."""
        return " ".join(map(self._strings.__getitem__, ids))


@functools.lru_cache(1)
def tokenizer(definition: str) -> MergeTokenizer:
    """One tokenizer per Python worker, with the words it has seen in earlier tasks."""
    return MergeTokenizer(definition)


def share_tokenizer(documents: DataFrame, path: str) -> object:
    """The tokenizer file for all tasks. It is read here, as executors may not
    see the folder; a vocabulary is a few MB whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``ids``, the token ids of each whole text. Null
    and empty texts have none. Rows stay as many as they were."""
    definition = share_tokenizer(documents, tokenizer_path)

    def make() -> object:
        encode = tokenizer(definition.value).encode
        return lambda text: (encode(text),)

    return map_texts(documents, list(keep), "ids array<int>", make)


def decode_documents(encoded: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``text``, decoded from the column ``ids``."""
    definition = share_tokenizer(encoded, tokenizer_path)

    def make() -> object:
        decode = tokenizer(definition.value).decode
        return lambda ids: (decode(ids),)

    return map_texts(encoded.withColumnRenamed("ids", "text"), list(keep), "text string", make)


def digest_round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each text's ids (decimal, one space
    between them) and of what they decode to (UTF-8), to compare corpora and
    tokenizer versions without storing tokens."""
    definition = share_tokenizer(documents, tokenizer_path)

    def make() -> object:
        known = tokenizer(definition.value)

        def digests(text: str) -> tuple:
            ids = known.encode(text)
            written = " ".join(map(str, ids)).encode()
            return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(known.decode(ids).encode()).hexdigest()

        return digests

    return map_texts(documents, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
