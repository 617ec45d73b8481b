"""Per-text operators against the tokenizer libraries and plain Python."""

import base64
import gzip
import json
import os
import random
import re
import urllib.parse
from collections import Counter
from pathlib import Path

import pytest

from txnrisk.llm import bpe, mixing, quality, secret_scan, unigram_counts
from txnrisk.llm.common import discard, staged

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "It's we'LL 123 ½ ΑΣ ΣΑΣ. İstanbul é\x1cx\x85y <|endoftext|> end", "日本語 👩‍👩‍👧 ñandú " * 40, "ab" * 3000]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, sf001):
    some = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(100)
    return ODD + [r.text for r in some.collect()]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)] + [(3, "one", "s", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def test_bpe_equals_the_library_and_decodes(texts):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.MergeTokenizer(open(path, encoding="utf-8").read())
    for text in filter(None, texts):
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    with pytest.raises(ValueError):
        bpe.MergeTokenizer(json.dumps({"model": {"type": "WordLevel"}, "normalizer": None, "pre_tokenizer": None}))


def test_unigram_counts_equal_the_library(texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = unigram_counts.ranked_pieces(tokenizer_path("piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    own = unigram_counts.PieceCounter(pieces)
    for text in [*filter(None, texts), "a b\x1fc", "\x1c \x1d"]:
        ids = library.encode(text).ids
        assert own.count(text) == (len(ids), ids.count(0))


def test_secrets_are_found_through_layers():
    plain = "password = 'made-up-value'"  # invented for this test
    quoted = urllib.parse.quote(urllib.parse.quote(plain))
    packed = base64.b64encode(gzip.compress(base64.b64encode(plain.encode()))).decode()
    assert secret_scan.find_secrets(plain) == [(0, 0, 25)]
    assert secret_scan.find_secrets(f"x {quoted}") == [(2, 0, 2 + quoted.index("%2527", 30))]
    assert secret_scan.find_secrets(f"x {packed} y") == [(2, 0, 2 + len(packed))]
    assert secret_scan.find_secrets("") == secret_scan.find_secrets("token=short secret=token: abcdefgh") == []


def test_each_place_of_a_wrapped_secret_is_found():
    plain = "password = 'made-up-value'"  # invented for this test
    run = base64.b64encode(urllib.parse.quote(plain).encode()).decode()
    assert secret_scan.find_secrets(f"{run} and {run}") == [(0, 0, len(run)), (len(run) + 5, 0, 2 * len(run) + 5)]


def test_secrets_are_found_in_wrapped_base64():
    # All texts and secrets are invented for this test.
    rng = random.Random(2)
    noise = " ".join(str(rng.random()) for _ in range(20))
    plain = f"{'x' * 50} password = 'made-up-value' \u00a0 \U0001f469\u200d\U0001f467 {noise}"
    for data in (plain.encode(), gzip.compress(plain.encode())):
        for end in ("\n", "\r\n"):
            for width in (64, 76):
                run = base64.b64encode(data).decode()
                wrapped = end.join(run[i : i + width] for i in range(0, len(run), width))
                for before, after in (("", ""), ("-----BEGIN DATA-----" + end, end + "-----END DATA-----"), ("Hello" + end, end + "Regards"), ("data: ", "")):
                    found = secret_scan.find_secrets(before + wrapped + after)
                    assert (len(before), 0, len(before) + len(wrapped)) in found
    whole = base64.b64encode("token=made-up-value\u00a0".encode()).decode()
    assert secret_scan.find_secrets(whole) == [(0, 0, len(whole))]


def test_quality_measures_equal_plain_python(documents):
    judged = quality.judge(documents).collect()
    assert len(judged) == documents.count()
    for row in judged:
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_mix_takes_each_source_to_its_target(spark, documents):
    more = documents.union(spark.createDataFrame([(900 + i, "w " * (i * 7), "big", None) for i in range(60)], documents.schema))
    rows = mixing.words_taken(*mixing.mix_documents(more, block_words=16)).collect()
    assert len(rows) == more.count()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=0.51)
        assert all(r.taken <= 3 * r["size"] for r in own) and own[0].target <= 3 * own[0].source_size
    mixed = mixing.mixed_texts(more, block_words=16)
    assert mixed.columns == more.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mixed_texts(more.limit(0)).count() == 0


def test_discard_deletes_only_tables_of_this_run(spark):
    kept, used = staged(spark.range(3), "kept"), staged(spark.range(3), "used")
    folder = Path(urllib.parse.urlparse(used.inputFiles()[0]).path).parent
    discard(used)
    assert not folder.exists() and kept.count() == 3
    with pytest.raises(KeyError):
        discard(spark.range(3))
