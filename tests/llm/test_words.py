"""Phrases, resampling and packing against plain Python over small tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from txnrisk.llm import bpe, packing, phrases, resampling
from txnrisk.llm.batch_bpe import BatchEncoder
from txnrisk.llm.interning import find_words, intern, slices
from txnrisk.llm.sieve import make_sieve

#: Invented texts with odd characters, no words, and very long words.
ODD = [None, "", " \n", "É é ÉÉ", "a\x00b a\x00b", "x" * 300 + " " + "x" * 300, "tab\tand,comma", "\U0001d518 ß́"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_interning_tells_all_words_apart():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(1, 40))) for _ in range(3000)] + ["same"] * 50
    found = find_words(pa.array([" ".join(words)]), packing._SPACES)
    number, owners, hashes = intern(found.data, found.starts, found.lengths)
    assert [words[i] for i in owners[number]] == words
    assert len(owners) == len(set(words))
    assert [int(h) for h in hashes] == [xxhash.xxh64_intdigest(words[i].encode()) for i in owners]


def test_slices_keep_all_rows():
    batch = pa.record_batch([pa.array(["x" * n for n in (5, 0, 900, 3, 3, 3)] + [None])], ["text"])
    parts = list(slices(batch, "text", rows=3, size=10))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch.column(0).to_pylist()
    assert max(p.num_rows for p in parts) <= 3


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    stems = ["new york city", "of the", "machine learning", "a b a b a", "x. y", "Out of The blue sky"]
    rows = [
        (i, " ".join(rng.choice(stems) + rng.choice(["", "", ",", "\n", " and"]) for _ in range(rng.randrange(1, 60))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s1", "s2", None]))
        for i in range(300)
    ]
    rows += [(300 + i, text, "en", "odd") for i, text in enumerate(ODD)] + [rows[0], (None, "no id at all", None, None)]
    # Extra columns may have any name.
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, phrase string, row int")


@pytest.mark.parametrize("shard", [phrases.SHARD, 2000])
def test_phrases(documents, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    least = 30
    times, n = defaultdict(Counter), Counter()
    for row in documents.collect():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = set()
    for lang, counts in times.items():
        often = {p: a for p, a in counts.items() if a >= least}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a == often[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                cuts = [(1000 * a * n[lang] // (often[p[:k]] * often[p[k:]]), k, often[p[:k]], often[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p), left, right))
        expected |= {(lang, i + 1, p, -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:7])}
    assert len(expected) > 10
    assert {tuple(r) for r in phrases.collocations(documents, least, top=7).collect()} == expected


def test_longer_phrases_are_counted_only_where_their_parts_are_frequent(documents, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 200)  # so small that nothing repeats much within one
    texts = documents.select("text")
    counts = Counter()
    for row in texts.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    often = [len(p) for p, n in counts.items() if n >= 30]
    short = phrases._frequent_hashes(texts, 1, 2, np.zeros(1, np.uint64), 30)
    assert short.count() == sum(k < 3 for k in often)
    sieve = make_sieve(short)
    assert phrases._frequent_hashes(texts, 3, 3, sieve, 30).count() == often.count(3)
    parts = [p for p in counts if len(p) == 3 and min(counts[p[:2]], counts[p[1:]]) >= 30]
    assert len(parts) <= phrases._frequent_hashes(texts, 3, 3, sieve, 1).count() < sum(len(p) == 3 for p in counts)


def test_phrases_of_no_texts(documents):
    assert phrases.collocations(documents.limit(0)).count() == 0
    assert phrases.collocations(documents.where("doc_id IN (300, 301)")).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, documents, longest):
    target = spark.createDataFrame([("machine learning machine learning",), (None,)], "text string")
    buckets = 500

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return [zlib.crc32(" ".join(words[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)

    rows = documents.collect()
    corpus, wanted = (Counter(b for r in x for b in features(r.text)[0]) for x in (rows, target.collect()))
    total = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    expected = []
    for row in rows:
        own, words = features(row.text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total[0] / ((corpus[b] + 1) * total[1]))) for b in own)
        name = f"2024:{'' if row.doc_id is None else row.doc_id}"
        place = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append([row.doc_id, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(place))), None])
    enough = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for i, row in enumerate(enough[: len(enough) // 4]):
        row[5] = i + 1
    found = resampling.resample(documents, target, percent=25, longest=longest, buckets=buckets).collect()
    key = lambda r: [-1 if x is None else x for x in r]
    assert sorted(map(list, found), key=key) == sorted(expected, key=key)


def test_resampling_of_empty_tables(documents):
    none = documents.limit(0)
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(documents, none).count() == documents.count()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_batches_are_encoded_like_single_words(tokenizer_path):
    rng = random.Random(2)
    with open(tokenizer_path, encoding="utf-8") as file:
        known = bpe.MergeTokenizer(file.read())
    runs = ["".join(rng.choice("aBthein'sé1.́漢Σ\x1c\x00\x85") for _ in range(rng.randrange(1, 60))) for _ in range(3000)]
    runs += ["<|endoftext|>", "a<|startoftext|>B", "word" * 30]
    ids, sizes = BatchEncoder(known).encode("".join(f"{r}\n" for r in runs))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [known.encode(r) for r in runs]


def test_packing_holds_every_token_once_in_even_shares(documents, tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        known = bpe.MergeTokenizer(file.read())
    window, packet = 256, 16
    found = packing.pack_documents(documents, tokenizer_path, window, packet=packet).collect()
    rows = documents.where("doc_id <> 0").collect()
    pieces, sequences, shares = defaultdict(list), defaultdict(list), Counter()
    for piece in found:
        pieces[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    source = {r.doc_id: r.source for r in rows}
    for row in rows:
        own = sorted(pieces[row.doc_id], key=lambda p: p.start)
        ids = [*known.encode(row.text or ""), 1]
        assert [i for p in own for i in p.ids] == ids
        assert all(p.doc_tokens == len(ids) and p.length == len(p.ids) for p in own)
    assert len(pieces[0]) >= 2  # a repeated row is packed twice
    for number, own in sequences.items():
        upto = 0
        for piece in sorted(own, key=lambda p: p.offset):
            assert piece.offset == upto
            upto += piece.length
            shares[number, source.get(piece.doc_id)] += piece.length
        assert upto == window or number == max(sequences)
    s2 = [shares[n, "s2"] for n in sorted(sequences)[:-1]]
    assert max(s2) - min(s2) <= 3 * packet
    sums = packing.with_checksums(packing.pack_documents(documents.where("doc_id = 303"), tokenizer_path)).collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array([*known.encode("É é ÉÉ"), 1], "<u4").tobytes())]


def test_packing_nothing(documents, tokenizer_path):
    assert packing.pack_documents(documents.limit(0), tokenizer_path).count() == 0
