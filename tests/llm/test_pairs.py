"""Operators that compare rows, against brute force over small tables."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import kd_shards, line_dedup, one_bit_search, shingle_join, suffix_tree_lm


def _edits(a, b):
    """0 or 1 for strings at most one edit apart, else 2."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and (a[i + 1 :] if len(a) == len(b) else a[i:]) == b[i + 1 :] else 2


def test_lines_repeat_the_earliest_within_an_edit(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abé ") for _ in range(n)) + "z" * 25 for n in (3, 30, 231, 255, 256, 257, 512)]

    def edited(line):
        i, kind = rng.randrange(len(line)), rng.randrange(4)
        return [line, line[:i] + "Q" + line[i:], line[:i] + line[i + 1 :], line[:i] + "R" + line[i + 1 :]][kind]

    texts = ["\n".join(edited(rng.choice(stems)) for _ in range(rng.randrange(5))) for _ in range(60)] + [None, "", "}\n}\n\n", "Yes.\nYes!\n }", "Yes."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = [(d, i, x.strip(" ")) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n"))]
    lines = [line for line in lines if line[2]]
    expected = {}
    for k, (d, i, x) in enumerate(lines):
        near = min(((e, a, b) for a, b, y in lines[:k] if (e := _edits(x, y)) < (2 if min(len(x), len(y)) >= 20 else 1)), default=None)
        if near:
            expected[d, i] = near
    found = line_dedup.repeated_lines(documents).collect()
    assert {(r.doc_id, r.line_no): (r.edits, r.earlier_doc_id, r.earlier_line_no) for r in found} == expected
    for row in line_dedup.drop_repeated_lines(documents).collect():
        text = texts[row.doc_id]
        rest = None if text is None else [x for i, x in enumerate(text.split("\n")) if (row.doc_id, i) not in expected]
        assert row.text == (None if rest is None else "\n".join(rest))


@pytest.mark.parametrize("hub_rounds", [0, 2])
def test_near_copies_are_linked_like_brute_force(spark, monkeypatch, hub_rounds):
    monkeypatch.setattr(shingle_join, "BLOCK", 5)  # so that a group takes several cells
    rng = random.Random(7)
    stem = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if rng.random() > share else "new" for w in stem) for share in (0, 0, 0.01, 0.02, 0.03, 0.05) * 5]
    texts += [None, "", "Two words", "two WORDS", " ".join(stem[::-1]), " ".join(map(str, range(9000)))]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(documents, hub_rounds=hub_rounds).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in range(len(texts))}


def test_links_of_a_large_group_are_fewer_than_its_members():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.choice(200, 190, replace=False)) for _ in range(300)] + [np.arange(200, 300), np.arange(200, 301)]
    shingles, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    part = np.arange(302)
    pairs = shingle_join.pairs_within(sizes, shingle_join._bitmaps(shingles.astype(np.uint64), sizes), part, None, 75)
    links = shingle_join.joining_links(pairs, part, shingles, sizes, 75)
    assert len(pairs) > 40_000 and len(links) == 300 and (300, 301) in [tuple(sorted(x)) for x in links]


def test_tree_finds_every_similar_pair():
    rng = np.random.default_rng(3)
    sets = [set(rng.integers(0, 60, 40).tolist()) for _ in range(150)]
    bits = np.zeros((150, 64), np.uint8)
    for row, members in zip(bits, sets):
        row[list(members)] = 1
    sizes = np.array([len(s) for s in sets])
    pairs = shingle_join.pairs_within(sizes, np.packbits(bits, axis=1).view(np.uint64), np.arange(150), None, 75)
    found = {tuple(sorted(p)) for p in pairs.tolist()}
    assert found >= {(i, j) for i in range(150) for j in range(i + 1, 150) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 16))
    vectors[50:60] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = one_bit_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = (vectors * vectors[query]).sum(axis=1)
        exact = [i for i in np.argsort(-scores, kind="stable") if i != query][:5]
        hits += len({r.vec_id for r in own} & set(exact))
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
    assert hits >= 0.9 * 15 * 5 and len(found) == 75


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "x" * (i * 37 % 200), "en" if i % 3 else "fr") for i in range(800)] + [(800, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = kd_shards.shard_documents(documents, 5).collect()
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 801 and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) < 800
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_model_beats_word_frequencies_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = suffix_tree_lm.score_documents(documents, F.col("doc_id") % 5 == 1)
    total = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert total[2] == documents.where("doc_id % 5 = 1").count() and total[0] > total[1]


def test_model_knows_the_words_before(spark):
    rng = random.Random(11)
    follows = {f"w{i}": f"w{(i * 7 + 3) % 40}" for i in range(40)}

    def text(n):
        words = ["w0"]
        while len(words) < n:
            words.append(follows[words[-1]] if rng.random() < 0.9 else f"w{rng.randrange(40)}")
        return words

    texts = [text(60) for _ in range(200)] + [sorted(text(60)), None, "never seen words".split()]
    texts[201:201] = [rng.sample(texts[0], 60)]
    rows = [(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_tree_lm.score_documents(documents, F.col("doc_id") >= 200).collect()}
    # The same words in another order: equal frequencies, but not as likely.
    assert found[0].base_score == pytest.approx(found[201].base_score)
    assert found[0].score > found[201].score + 20
    assert len(found) == len(texts) and (found[202].n_tokens, found[203].n_tokens, found[203].n_known) == (1, 4, 1)
    assert found[0].train_tokens == 200 * 61


def test_a_context_counts_in_a_corpus_of_any_size(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(200)], k=500)) for _ in range(1000)]
    for text in range(40):
        texts[text] += " left right"
    rows = [*enumerate(texts), (-1, "left right"), (-2, "right left")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffix_tree_lm.score_documents(documents, F.col("doc_id") < 0).collect()}
    assert found[-1] > found[-2] + 3


def _tree_scores(texts, trained, least_times=16, least_gain=20.0):
    """The scores of ``texts`` by plain counting, one context at a time."""
    tokens = [[*text.split(), None] for text in texts]
    follow = {}
    for words in tokens[:trained]:
        for i, word in enumerate(words):
            for depth in range(min(i, suffix_tree_lm.DEPTH) + 1):
                follow.setdefault(tuple(words[i - depth : i]), Counter())[word] += 1
    words = follow[()]
    total, (once, twice) = words.total(), (sum(n == k for n in words.values()) or 1 for k in (1, 2))
    discount = once / (once + 2 * twice)
    kept = set()

    def share(context, word):
        if not context:
            return (words[word] - discount if word in words else discount * len(words)) / total
        below = share(context[1:], word)
        if context not in kept:
            return below
        after = follow[context]
        return (after[word] + len(after) * below) / (after.total() + len(after))

    for context in sorted(follow, key=len):
        after = follow[context]
        n, f = after.total(), len(after)
        if context and n >= least_times:
            below = {word: share(context[1:], word) for word in after}
            gain = sum(t * math.log((t - 1 + f * below[w]) / ((n - 1 + f) * below[w])) for w, t in after.items())
            kept |= {context} if gain >= least_gain else set()
    return [sum(math.log10(share(tuple(t[max(i - suffix_tree_lm.DEPTH, 0) : i]), w)) for i, w in enumerate(t)) for t in tokens]


@pytest.mark.parametrize("common", [1.0, 0.01])
def test_scores_are_those_of_plain_counting(spark, monkeypatch, common):
    # With 0.01 the places after most contexts are spread over several tasks.
    monkeypatch.setattr(suffix_tree_lm, "COMMON", (common, 1 << 22))
    monkeypatch.setattr(suffix_tree_lm, "PLACES", 500)
    rng = random.Random(17)
    texts = []
    for _ in range(120):
        words = ["a", "b"]
        while len(words) < 80:
            known = rng.random() < 0.7
            words.append("abcdefgh"[(ord(words[-1][0]) * 3 + ord(words[-2][0])) % 8] if known else rng.choice("abcdefgh") * rng.choice((1, 1, 1, 2, 9)))
        texts.append(" ".join(words))
    texts += ["never seen a b c", "b a", ""]
    documents = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = suffix_tree_lm.score_documents(documents, F.col("doc_id") >= 100).collect()
    expected = _tree_scores([texts[0], *texts], 101)
    assert len(found) == len(texts) + 1
    assert [r.score for r in sorted(found, key=lambda r: r.doc_id)] == pytest.approx(expected, abs=1e-3)


def test_texts_without_near_copies_are_not_shuffled(spark):
    documents = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many to send to all tasks
    try:
        sets = shingle_join._sets(documents, spark.range(3).selectExpr("id AS doc_id", "id AS node"))
        plan = sets._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
