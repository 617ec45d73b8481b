"""Finding phrases, words that follow each other more often than chance has it.

A phrase counts if it occurs often enough in all texts of its language. No
phrase is more frequent than its parts, so the frequent ones are found from
short to long: words and pairs first, then only runs whose parts were found.
At that stage phrases are 64-bit hashes, counted over all languages. Each
length thus shuffles at most one hash and one count for each word of the
corpus. What was found is then counted exactly, by language and by its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import staged
from txnrisk.llm.interning import Words, byte_set, find_words, intern, slices
from txnrisk.llm.sieve import make_sieve, passes

#: Bytes that end a piece of text, which no phrase goes beyond, and all between words.
BREAKS = byte_set(*b".,;:!?", range(10, 14))
GAPS = BREAKS | byte_set(9, 32)
#: Bytes of text that a task counts at a time.
SHARD = 4 << 20
_FACTOR, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a task by language, in shards of about ``SHARD`` bytes.
    Twice as much is held at most, however many languages there are."""
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}
    for whole in batches:
        for batch in slices(whole, "text", 1 << 16, SHARD // 4):
            names = batch.column("lang")
            for lang in names.unique().to_pylist():
                texts = batch.filter(pc.equal(names, lang)).column("text")
                held.setdefault(lang, []).append(texts)
                sizes[lang] = sizes.get(lang, 0) + texts.nbytes
            while sizes and (max(sizes.values()) >= SHARD or sum(sizes.values()) >= 2 * SHARD):
                lang = max(sizes, key=sizes.__getitem__)
                del sizes[lang]
                yield lang, pa.concat_arrays(held.pop(lang))
                pa.default_memory_pool().release_unused()
    while held:
        lang, texts = held.popitem()
        yield lang, pa.concat_arrays(texts)


Runs = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _runs(words: Words, longest: int, keep: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[Runs]:
    """For each length the runs of words that ``keep`` chooses by length and
    hash: the length, a hash, the first word of one occurrence, and the count.

    A run goes on only where it and the run one word later are both kept.
    Runs are told apart by the number of their beginning and their last word,
    not by their hash."""
    if not len(words.starts):
        return
    number, owners, hashes = intern(words.data, words.starts, words.lengths)
    text = np.searchsorted(words.begins, np.arange(len(words.starts)), side="right")
    piece = np.cumsum(np.diff(words.breaks, prepend=0).astype(bool) | np.diff(text, prepend=0).astype(bool))
    at, run, run_hash, count = np.arange(len(number)), number, hashes, np.bincount(number, minlength=len(owners))
    kept = keep(1, run_hash)
    yield 1, run_hash[kept], owners[kept], count[kept]
    for length in range(2, longest + 1):
        goes_on = np.zeros(len(piece) + 1, bool)
        goes_on[at] = kept[run]
        beginning = np.zeros(len(piece), np.int64)
        beginning[at] = run
        at = at[goes_on[at] & goes_on[at + 1]]
        at = at[at + length <= len(piece)]
        at = at[piece[at] == piece[at + length - 1]]
        if not len(at):
            return
        both = beginning[at] * len(owners) + number[at + length - 1]
        _, first, run, count = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        before = run_hash[beginning[first]]
        run_hash = (before << _TURN | before >> (np.uint64(64) - _TURN)) * _FACTOR + hashes[number[first + length - 1]]
        kept = keep(length, run_hash)
        yield length, run_hash[kept], first[kept], count[kept]


def _frequent_hashes(texts: DataFrame, shortest: int, longest: int, sieve: np.ndarray, least: int) -> DataFrame:
    """(phrase): hashes of the phrases of ``shortest`` to ``longest`` words that
    occur ``least`` times or more in ``texts``. Only those are counted whose
    parts of fewer than ``shortest`` words all pass ``sieve``."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def keep(length: int, hashes: np.ndarray) -> np.ndarray:
        return np.ones(len(hashes), bool) if length >= shortest else passes(shared.value, hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 16, SHARD):
                words = find_words(batch.column("text"), GAPS, True, BREAKS)
                for length, hashes, _, count in _runs(words, longest, keep):
                    for at in range(0, len(hashes) if length >= shortest else 0, 1 << 16):
                        part = [pa.array(x[at : at + (1 << 16)]) for x in (hashes.view(np.int64), count)]
                        yield pa.RecordBatch.from_arrays(part, ["phrase", "times"])

    # Most phrases are rare, so adding them up before the shuffle saves little.
    counts = texts.select("text").mapInArrow(run, "phrase long, times long").repartition("phrase")
    return counts.groupBy("phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least).select("phrase")


def _exact_counts(texts: DataFrame, sieve: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, n_words, times) of every phrase that passes ``sieve``,
    over all texts; the row with a null phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n_words", "times"]
        for lang, shard in _shards(batches):
            words = find_words(shard, GAPS, True, BREAKS)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([None], pa.string()), pa.array([0]), pa.array([len(words.starts)])], names)
            data = memoryview(words.data)
            for length, _, first, count in _runs(words, longest, lambda _, hashes: passes(shared.value, hashes)):
                spans = zip(words.starts[first].tolist(), (words.starts + words.lengths)[first + length - 1].tolist())
                phrases = pa.array([str(data[a:b], "utf-8") for a, b in spans], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), phrases, pa.array(np.full(len(first), length)), pa.array(count)], names)

    counts = texts.mapInArrow(run, "lang string, phrase string, n_words long, times long")
    return counts.groupBy("lang", "phrase", "n_words").agg(F.sum("times").alias("times"))


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more
    in the texts of a language (lang, phrase, n_words, times), and the number
    of words of each language (lang, n)."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found, sieve = [], np.zeros(1, np.uint64)
    for shortest, last in (1, min(longest, 2)), (3, min(longest, 3)), (4, longest):
        if shortest <= last:
            found.append(staged(_frequent_hashes(texts, shortest, last, sieve, least), f"frequent{shortest}"))
            sieve = make_sieve(reduce(DataFrame.unionAll, found))
    counts = _exact_counts(texts, sieve, longest)
    counts = staged(counts.where((F.col("times") >= least) | F.col("phrase").isNull()), "counts")
    return counts.where("phrase IS NOT NULL"), counts.where("phrase IS NULL").select("lang", F.col("times").alias("n"))


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``documents`` (lang, text).

    Returns lang, rank (from 1), phrase, a, l, r, n and score. A phrase has 2
    to ``longest`` words, none of ``.,;:!?`` or line ends between them, A to Z
    lower-cased, and occurs a times, at least ``least``. Cut in two, its parts
    occur l and r times, and of the language's n words, a * n / (l * r) says
    how much more often they meet than by chance; score is 1000 times that,
    rounded down, at the cut where it is lowest (of several the first). A
    phrase goes if a longer one around it occurs ``covered`` percent as often
    or more. Ranks go by falling score, then falling a, then the phrase.

    Texts without a language are one of their own, "und". Null and empty texts
    have no words; repeated rows count each time; an empty table has no
    phrases.
    """
    times, totals = frequent_phrases(documents, least, longest)
    longer = times.where("n_words > 1").withColumn("_words", F.split("phrase", " ", -1))
    part = times.select("lang", F.col("phrase").alias("_part"), F.col("times").alias("_times"))
    cuts = longer.withColumn("_cut", F.explode(F.expr("sequence(1, cast(n_words as int) - 1)")))
    for name, words in (("l", F.slice("_words", F.lit(1), F.col("_cut"))), ("r", F.expr("slice(_words, _cut + 1, n_words)"))):
        cuts = cuts.withColumn("_part", F.array_join(words, " ")).join(part, ["lang", "_part"]).withColumnRenamed("_times", name)
        cuts = cuts.drop("_part")
    # Products of three counts may pass 64 bits.
    score = F.expr("(cast(times as decimal(17,0)) * cast(n as decimal(18,0)) * 1000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_lowest")
    scored = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", F.col("times").alias("a"), "n").agg(lowest)

    inner = F.expr("flatten(transform(sequence(2, cast(n_words as int) - 1), k -> transform(sequence(1, cast(n_words as int) - k + 1), i -> array_join(slice(_words, i, k), ' '))))")
    around = longer.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("_around"))
    left = scored.join(around, ["lang", "phrase"], "left").where((F.col("_around") * 100 < F.col("a") * covered) | F.col("_around").isNull())
    best = Window.partitionBy("lang").orderBy(F.desc("_lowest.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "_lowest.l", "_lowest.r", "n", "_lowest.score")
