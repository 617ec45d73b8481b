"""Finding secrets in texts, also where they are wrapped in encodings.

A worklist starts with the text. Each layer is scanned, then its URL and
Unicode escapes, base64 runs and compressed bytes are unwrapped, and what
comes out joins the list unless it has been seen. It ends when nothing new
comes out. Every layer knows which part of the original text its characters
come from, so all findings are spans of that text.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from txnrisk.llm.common import map_texts

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2})")
_LINE_BEFORE = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]+)\r?\n\Z")
#: Compressed data that unpacks to more bytes than this is left packed.
MOST_UNPACKED = 1 << 26


class Layer(NamedTuple):
    """A text with the places in the original where each character begins and
    ends: two lists, one pair of numbers for all, or None for the original."""

    text: str
    begins: list[int] | int | None = None
    ends: list[int] | int | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.begins is None:
            return start, end
        if isinstance(self.begins, int):
            return self.begins, self.ends
        return self.begins[start], self.ends[end - 1]


def scan(text: str) -> list[tuple[int, int, int]]:
    """Secrets written plainly in ``text``: (start, place in KINDS, end)."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _unescaped(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    units = b"".join(int(x, 16).to_bytes(2, "little") for x in re.findall(r"[ux]([0-9A-Fa-f]+)", run))
    return units.decode("utf-16-le", "replace")


def _without_escapes(layer: Layer) -> Layer | None:
    """The layer with all its escapes replaced by what they stand for."""
    if "%" not in layer.text and "\\" not in layer.text or not _ESCAPES.search(layer.text):
        return None
    pieces, begins, ends, at = [], [], [], 0
    for m in [*_ESCAPES.finditer(layer.text), None]:
        stop = m.start() if m else len(layer.text)
        pieces.append(layer.text[at:stop])
        places = [layer.span(i, i + 1) for i in range(at, stop)]
        if m:
            pieces.append(_unescaped(m[0]))
            places += [layer.span(m.start(), m.end())] * len(pieces[-1])
            at = m.end()
        begins += [a for a, _ in places]
        ends += [b for _, b in places]
    return Layer("".join(pieces), begins, ends)


def _unpacked(data: bytes) -> bytes:
    """``data``, or what it holds if it is in gzip or zlib format."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        unpacker = zlib.decompressobj(47)
        try:
            inner = unpacker.decompress(data, MOST_UNPACKED)
        except zlib.error:
            return data
        if not unpacker.eof or inner == data:
            return data
        data = inner
    return data


def _wrapped(text: str) -> Iterator[tuple[int, int]]:
    """Where base64 may go on over line breaks: lines of one width and a last
    one that may be shorter. The first may begin after other text, and a word
    before or after the lines may not belong to them, so each is tried both
    with and without."""
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() < done:
            continue
        lines, width = [m.span()], len(m[0])
        inside = m.start() > 0 and text[m.start() - 1] != "\n"
        while text[lines[-1][1] - 1] != "=" and (line := _NEXT_LINE.match(text, lines[-1][1])):
            size = len(line[1])
            if inside and len(lines) == 1:
                width = size
            if size > width:
                break
            lines.append(line.span(1))
            if size < width:
                break
        done = lines[-1][0]
        before = None if inside else _LINE_BEFORE.search(text, max(0, m.start() - 18), m.start())
        pieces = [*([before.span(1)] if before else []), *lines]
        skipped = range(2 if before or inside else 1)
        yield from {(pieces[i][0], end) for i in skipped for _, end in pieces[-2:] if i + 1 < len(pieces) and end > pieces[i][1]}


def _from_base64(layer: Layer) -> list[Layer]:
    """What the layer's base64 runs hold, where that is text."""
    found = []
    for start, end in [*(m.span() for m in _BASE64.finditer(layer.text)), *_wrapped(layer.text)]:
        run = layer.text[start:end].replace("\r", "").replace("\n", "").rstrip("=").replace("-", "+").replace("_", "/")
        if len(run) % 4 == 1:
            continue
        try:
            text = _unpacked(base64.b64decode(run + "=" * (-len(run) % 4))).decode("utf-8")
        except (binascii.Error, UnicodeDecodeError):
            continue
        found.append(Layer(text, *layer.span(start, end)))
    return found


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets in ``text`` at any depth: (start, place in KINDS, end), sorted.
    A secret inside a base64 run is reported as the whole run."""
    spans, work, seen = set(), [Layer(text)], set()
    while work:
        layer = work.pop()
        spans.update((a, kind, b) for start, kind, end in scan(layer.text) for a, b in [layer.span(start, end)])
        plain = _without_escapes(layer)
        for inner in [*([plain] if plain else []), *_from_base64(layer)]:
            # The same text elsewhere in the original is another find.
            known = (inner.text, inner.span(0, len(inner.text))) if inner.text else ""
            if known and known not in seen and inner.text != text:
                seen.add(known)
                work.append(inner)
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets_by_document(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_assign, n_access and n_hex,
    the secrets written plainly; base_sha256, the hash of their spans; and
    spans, all secrets, wrapped ones too, as ``kind:start:end`` in code points.

    Kinds are assignments to a name like ``password``, access key ids and long
    hexadecimal strings. Null counts as an empty text, which has none.
    """

    def of_text(text: str) -> tuple:
        plain = scan(text)
        counts = [sum(kind == k for _, k, _ in plain) for kind in range(3)]
        return *counts, hashlib.sha256(_written(plain).encode()).hexdigest(), _written(find_secrets(text))

    results = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(documents, ["doc_id"], results, lambda: of_text)
