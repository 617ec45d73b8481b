"""The whole pipeline over a small table with columns of any name."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import mixing

#: Names that the stages use themselves.
CLASHING = ["kept", "_words", "_lines", "n_words", "_version", "_again", "_size", "_row", "_own", "_others", "_rest", "hash"]


def _documents(spark):
    rng = random.Random(9)
    words = "the of and a to in is that was for river stone window garden paper letter morning evening".split()

    def text():
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(12))

    texts = [text() for _ in range(30)]
    texts += [texts[0] + " end", texts[1], "too short", None, "", "# # # " * 60]
    rows = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)] + [(0, texts[0], "a")]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return own.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


def test_all_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    documents = _documents(spark)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, documents, str(tmp_path))
        assert left.columns == documents.columns, name
        left.write.parquet(f"{tmp_path}/{name}")
        documents = spark.read.parquet(f"{tmp_path}/{name}")
        assert documents.where(" OR ".join(f"{c} <> 'own {c}'" for c in CLASHING)).count() == 0, name
        left = {r.doc_id for r in documents.select("doc_id").collect()}
        assert left >= set(range(30)) - ({*range(30)} if name == "source mix" else set()) and not left & {32, 33, 34, 35}, name
    assert 31 not in left
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == documents.count() > 0
    assert tokens.where("size(ids) < 5").count() == 0


def test_stages_take_an_empty_table(spark, tmp_path):
    none = _documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_sources_are_mixed_by_weight_in_every_stretch(spark):
    rows = [(i, "word " * (50 + i % 90), "abcd"[i % 4]) for i in range(800)]
    places, mix = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64)
    share = {"a": 5 / 13, "b": 2 / 13, "c": 1 / 13, "d": 5 / 13}
    total = sum(len(r[1].split()) for r in rows)
    taken = {r.source: r.n for r in mixing.words_taken(places, mix).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(taken[s] - share[s] * total) <= 1 for s in share)
    stretch = F.expr("slot div 130")
    sources = places.select("source_no", "source").distinct()
    slots = mix.select(stretch.alias("part"), "slot", "source_no").distinct().join(sources, "source_no").groupBy("part", "source").count()
    whole = [r for r in slots.collect() if r.part < total // 64 // 130]
    assert whole and max(abs(r["count"] - 130 * share[r.source]) for r in whole) <= 5
