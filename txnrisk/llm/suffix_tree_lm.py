"""A language model that scores texts with a probabilistic suffix tree.

The tree predicts a word from the words before it, and how far back it looks
varies. A context of up to ``DEPTH`` words is kept only if it has been seen
often enough and says more about the next word than its own longest kept
suffix does. Each kept context gives part of its probability to that suffix,
as large a part as it was followed by many different words. Below all
contexts are the frequencies of words; words never seen in training count as
one unknown token there.

All contexts of a place end in the word before it. So the places of all texts
are shuffled by that word, and each task grows the part of the tree that ends
in its words and scores their places with it. No table of the tree is needed.
The places after a very common context are spread over several tasks; how
often each word follows that context is then counted beforehand and sent to
all of them. Places travel as packed arrays, many in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import discard, shuffles_removed, staged
from txnrisk.llm.hashing import mixed, word_hashes
from txnrisk.llm.interning import slices

#: Words of context at most.
DEPTH = 3
#: Slots of the table of frequent words that every task holds.
HELD = 1 << 20
#: Passes over the texts. Each shuffles this part of the places, so the rest
#: takes no room on the executors' disks meanwhile.
PASSES = 5
#: Places that one task gets, about.
PLACES = 1 << 19
#: A context is very common if it is that of more than this part of the
#: places, or of so many.
COMMON = 1 / 128, 1 << 22
#: The token after the last word of a text.
END = mixed(np.full(1, DEPTH, np.uint64))[0]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A word at its place: its contexts of 1, 2, ... words, how often it occurs in
#: training, and how many places this stands for in training. ``spread`` is the
#: number of its contexts that are very common. A count made beforehand has
#: ``counts``, the length of the context that it is for, and no text.
_PLACE = np.dtype(
    [("contexts", "<u8", DEPTH), ("word", "<u8"), ("text", "<u8"), ("times", "<i8"), ("n", "<i8"), ("spread", "u1"), ("counts", "u1")]
)
_SCORED = np.dtype([("text", "<u8"), ("times", "<i8"), ("score", "<f4"), ("end", "u1")])
_PACKED = "to int, packed binary"


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every word of every text, and the end of each: the number of the
    text, the word, and its contexts of 0, 1, ... words. A context is 0 where
    the text doesn't reach back so far."""
    words, begins = word_hashes(texts)
    words = np.insert(words, begins[1:], END)
    lengths = np.diff(begins) + 1
    text = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    contexts = [np.zeros(len(words), np.uint64)]
    for depth in range(1, DEPTH + 1):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = _longer(contexts[-1][:-1], words[:-1])
        for i in range(depth):
            longer[first[lengths > i] + i] = 0
        contexts.append(longer)
    return text, words, contexts


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The context that ``context`` and the ``word`` after it are for the next word."""
    return (context + word) * _FACTOR


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, times) of ``texts`` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 16, 8 << 20):
                words, times = np.unique(_places(batch.column(0))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(times)], ["word", "times"])

    return texts.mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _held(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and their times in a table of ``HELD`` slots. Of the words that
    belong in a slot it has the most frequent one."""
    best = F.max(F.struct("times", "word")).alias("best")
    with shuffles_removed(words.sparkSession):
        rows = words.groupBy(F.expr(f"word & {HELD - 1}").alias("at")).agg(best).select("at", "best.*").toArrow()
    held, times = np.zeros(HELD, np.uint64), np.zeros(HELD, np.int64)
    at = rows["at"].to_numpy()
    held[at], times[at] = rows["word"].to_numpy().astype(np.uint64), rows["times"].to_numpy()
    return held, times


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    """One of ``parts`` equal parts of all keys."""
    half = np.uint64(32)
    return ((mixed(key) >> half) * np.uint64(parts) >> half).astype(np.int32)


def _alike(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where some value of each kind is, and the kind of each value."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    kind = np.empty(len(values), np.int64)
    kind[order] = np.cumsum(new) - 1
    return order[new], kind


# ------------------------------------------------------- where places are sent


@dataclass
class _Routes:
    """Which task gets a place: ``tasks`` in each pass, and for each very
    common context (in order) over how many keys its places are spread."""

    tasks: int
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def task(self, key: np.ndarray) -> np.ndarray:
        """Number of the task among those of all passes."""
        return _part(key, PASSES * self.tasks)

    def of(self, contexts: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The task of each place, and how many of its contexts are very common."""
        key = np.where(contexts[0] != 0, contexts[0], text)
        spread = np.zeros(len(key), np.uint8)
        # Few places are after a very common context: look only at likely ones.
        likely = np.zeros(1 << 16, bool)
        likely[self.common >> np.uint64(48)] = True
        rows = np.flatnonzero(likely[contexts[0] >> np.uint64(48)])
        for depth, context in enumerate(contexts):
            at = np.minimum(np.searchsorted(self.common, context[rows]), len(self.common) - 1)
            same = self.common[at] == context[rows]
            rows, at = rows[same], at[same]
            longer = contexts[depth + 1][rows] if depth + 1 < DEPTH else np.zeros(len(rows), np.uint64)
            key[rows] = context[rows] + mixed(np.where(longer != 0, longer, text[rows])) % self.keys[at]
            spread[rows] = depth + 1
        return self.task(key), spread


def _pack(rows: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
    """One row (to, packed) for each task that gets some of ``rows``."""
    # Small numbers are sorted faster, and plain bytes are moved faster than fields.
    order = np.argsort(to.astype(np.uint16) if len(to) and to.max() < 1 << 16 else to, kind="stable")
    to, rows = to[order], rows.view(np.dtype((np.void, rows.dtype.itemsize)))
    first = np.flatnonzero(np.diff(to, prepend=-1))
    ends = (np.append(first, len(to)) * rows.dtype.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(rows[order].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(to[first], pa.int32()), packed], ["to", "packed"])


def _in_tasks(packed: DataFrame, tasks: int, kind: np.dtype, work: Callable[[np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``work`` on all rows that were packed for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(part.as_buffer(), kind).copy() for batch in batches for part in batch.column(0)]
        if parts:
            yield work(np.concatenate(parts))

    return packed.repartitionById(tasks, F.col("to")).select("packed").mapInArrow(run, schema)


def _send(documents: DataFrame, held, routes, number: int | None) -> DataFrame:
    """The places of one pass whose words are in the table of frequent words,
    packed for their tasks; without a ``number`` all places of other words,
    packed by word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, times), to_task = held.value, routes.value
        for whole in batches:
            for batch in slices(whole, "text", 1 << 16, 4 << 20):
                of, word, (_, *contexts) = _places(batch.column("text"))
                text = batch.column("row").to_numpy().astype(np.uint64)[of]
                if number is None:
                    to, spread = _part(word, to_task.tasks), np.zeros(len(word), np.uint8)
                    chosen = np.arange(len(word))
                else:
                    to, spread = to_task.of(contexts, text)
                    chosen = np.flatnonzero(to % PASSES == number)
                    to = to // PASSES
                at = (word[chosen] & np.uint64(HELD - 1)).astype(np.int64)
                wanted = (words[at] == word[chosen]) == (number is not None)
                chosen, at = chosen[wanted], at[wanted]
                places = np.zeros(len(chosen), _PLACE)
                for depth, context in enumerate(contexts):
                    places["contexts"][:, depth] = context[chosen]
                places["word"], places["text"], places["spread"] = word[chosen], text[chosen], spread[chosen]
                places["times"] = times[at] if number is not None else 0
                places["n"] = batch.column("n").to_numpy()[of[chosen]]
                yield _pack(places, to[chosen])

    return documents.mapInArrow(run, _PACKED)


def _count_rare(packed: DataFrame, routes, tasks: int) -> DataFrame:
    """Places packed by word, with the times of their words, packed for the tasks of all passes."""

    def work(places: np.ndarray) -> pa.RecordBatch:
        _, same = _alike(places["word"])
        places["times"] = np.bincount(same, places["n"])[same]
        to, places["spread"] = routes.value.of([*places["contexts"].T], places["text"])
        return _pack(places, to)

    return _in_tasks(packed, tasks, _PLACE, work, _PACKED)


# ------------------------------------------------------- very common contexts


def _count_pairs(texts: DataFrame, depth: int, contexts: np.ndarray) -> DataFrame:
    """(c1, ..., word, n): how often each word follows each of ``contexts``,
    which have ``depth`` words. c1, c2, ... are the suffixes of 1, 2, ...
    words, the last one is the context itself."""
    names = [*[f"c{k}" for k in range(1, depth + 1)], "word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 16, 8 << 20):
                _, words, found = _places(batch.column(0))
                real = np.flatnonzero(np.isin(found[depth], contexts))
                _, first, n = np.unique(mixed(found[depth][real]) + words[real], return_index=True, return_counts=True)
                columns = [pa.array(c[real[first]].astype(np.int64)) for c in [*found[1 : depth + 1], words]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*names, "n"])

    counts = texts.mapInArrow(run, ", ".join(f"{n} long" for n in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n"))


def _common_contexts(texts: DataFrame, words: DataFrame, tasks: int, least: int) -> tuple[_Routes, list[DataFrame]]:
    """The routes of places, and for each length of context the counts of the
    words after those seen more than ``least`` times, packed for all tasks
    that get places after them."""
    found: list[dict[int, tuple[int, int]]] = []  # context: its suffix and times
    counts = []
    often = words.where(F.col("times") > least).select(F.lit(0).alias("suffix"), F.lit(0).alias("context"), "word", F.col("times").alias("n"))
    for depth in range(1, DEPTH + 1):
        rows = often.toArrow()
        if not rows.num_rows:
            break
        suffix, context, word = (rows[c].to_numpy().astype(np.uint64) for c in ("suffix", "context", "word"))
        own = _longer(context, word)
        shorter = _longer(suffix, word) if depth > 1 else np.zeros(len(own), np.uint64)
        found.append(dict(zip(own.tolist(), zip(shorter.tolist(), rows["n"].to_pylist()))))
        counts.append(staged(_count_pairs(texts, depth, own).join(words, "word"), f"common{depth}"))
        suffix = F.col(f"c{depth - 1}") if depth > 1 else F.lit(0)
        often = counts[-1].where(F.col("n") > least).select(suffix.alias("suffix"), F.col(f"c{depth}").alias("context"), "word", "n")
    keys = {context: 1 + n // least for level in found for context, (_, n) in level.items()}
    common = np.array(sorted(keys), np.uint64)
    routes = _Routes(tasks, common, np.array([keys[c] for c in common.tolist()], np.uint64))
    reached = {c: set(routes.task(np.uint64(c) + np.arange(n, dtype=np.uint64)).tolist()) for c, n in keys.items()}
    for level in reversed(found[1:]):
        for context, (suffix, _) in level.items():
            reached[suffix] |= reached[context]
    return routes, [_pack_counts(c, depth, reached) for depth, c in enumerate(counts, 1)]


def _pack_counts(counts: DataFrame, depth: int, reached: dict[int, set[int]]) -> DataFrame:
    shared = counts.sparkSession.sparkContext.broadcast({c: np.array(sorted(to), np.int32) for c, to in reached.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros(batch.num_rows, _PLACE)
            for k in range(depth):
                rows["contexts"][:, k] = batch.column(f"c{k + 1}").to_numpy().astype(np.uint64)
            rows["word"] = batch.column("word").to_numpy().astype(np.uint64)
            rows["times"], rows["n"], rows["counts"] = batch.column("times").to_numpy(), batch.column("n").to_numpy(), depth
            for context in np.unique(rows["contexts"][:, depth - 1]):
                own, to = rows[rows["contexts"][:, depth - 1] == context], shared.value[int(context)]
                for some in np.array_split(to, 1 + len(to) * len(own) // PLACES):
                    yield _pack(np.tile(own, len(some)), np.repeat(some, len(own)))

    return counts.mapInArrow(run, _PACKED)


# ------------------------------------------------------------------ the scores


def _probabilities(places: np.ndarray, share: np.ndarray, least_times: int, least_gain: float) -> np.ndarray:
    """The probability of each word at its place, where ``share`` is that
    without context. ``places`` has all places after its contexts.

    A context is kept if it has been seen ``least_times`` and would have coded
    the words after it in at least ``least_gain`` nats less than its longest
    kept suffix. Each place is coded as if it had not been counted itself, or
    rare words would make any context look good."""
    share = share.copy()
    rows = np.arange(len(places))
    for depth in range(1, DEPTH + 1):
        context = places["contexts"][rows, depth - 1]
        # What follows a very common context was counted beforehand.
        counted = np.where(places["counts"][rows] > 0, places["counts"][rows] == depth, places["spread"][rows] < depth)
        n = places["n"][rows] * counted
        _, same = _alike(context)
        often = (np.bincount(same, n, 1)[same] >= least_times) & (context != 0)
        rows, n, same = rows[often], n[often], same[often]
        if not len(rows):
            break
        first, pair = _alike(mixed(context[often]) + places["word"][rows])
        times, of, below = np.bincount(pair, n), same[first], share[rows[first]]
        total, followers = np.bincount(of, times)[of], np.bincount(of, times > 0)[of]
        seen = np.maximum(times, 1)
        gain = times * np.log((seen - 1 + followers * below) / ((total - 1 + followers) * below))
        kept = np.bincount(of, gain)[of] >= least_gain
        share[rows] = np.where(kept, (times + followers * below) / (total + followers), below)[pair]
    return share


def _sum_scores(scored: np.ndarray) -> pa.RecordBatch:
    """One row for each text."""
    first, of = _alike(scored["text"])
    texts = scored["text"][first]
    known, base = scored["times"] > 0, np.log10(2 * scored["times"] + 1)
    sums = [np.bincount(of), *[np.bincount(of, x) for x in (known, scored["end"], base, scored["score"])]]
    whole = [pa.array(x.astype(np.int64)) for x in (texts, *sums[:3])]
    return pa.RecordBatch.from_arrays([*whole, *map(pa.array, sums[3:])], ["row", "n_tokens", "n_known", "ends", "base", "score"])


def score_documents(documents: DataFrame, held_out: Column, least_times: int = 16, least_gain: float = 20.0) -> DataFrame:
    """Train on the rows of ``documents`` (doc_id, text) where ``held_out``
    isn't true, and score all rows.

    Tokens are words, A to Z lower-cased, and one end per text. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under token frequencies, half a time added
    to each) and score (log10 probability under the model). Null counts
    as an empty text, which is its end alone. How often a context must be
    seen doesn't depend on the size of the corpus, so the tree grows with it.
    With nothing to train on, every token is unknown and sure.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    texts = documents.where(~held_out).select("text")
    words = staged(_count_words(texts), "words")
    of_times = [F.count("*"), F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2)]
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("times"), F.lit(0)), *of_times).first()
    # Each seen word gives up a part of one occurrence. Together that is the
    # chance of meeting a word never seen.
    discount = (once or 1) / ((once or 1) + 2 * (twice or 1))
    unseen = discount * distinct / total if total else 1.0
    base_unseen = 0.5 / (total + 0.5 * (distinct + 1))

    tasks = 1 + total // (PASSES * PLACES)
    routes, counts = _common_contexts(texts, words, tasks, 1 + min(int(total * COMMON[0]), COMMON[1]))
    context = documents.sparkSession.sparkContext
    held, routes = context.broadcast(_held(words)), context.broadcast(routes)
    # Rows that are equal share one key; each has one end, which tells their number.
    key = F.xxhash64("doc_id", "text").alias("row")
    rows = documents.select(key, F.when(held_out, 0).otherwise(1).alias("n"), "text")
    rare = staged(_count_rare(_send(rows, held, routes, None), routes, tasks), "rare")
    others = reduce(DataFrame.unionAll, counts, rare)

    def score(places: np.ndarray) -> pa.RecordBatch:
        share = np.where(places["times"] > 0, (places["times"] - discount) / max(total, 1), unseen)
        share = _probabilities(places, share, least_times, least_gain)
        real = places["counts"] == 0
        scored = np.zeros(np.count_nonzero(real), _SCORED)
        scored["text"], scored["times"], scored["end"] = (x[real] for x in (places["text"], places["times"], places["word"] == END))
        scored["score"] = np.log10(share[real])
        return _pack(scored, _part(scored["text"], tasks))

    sums = []
    for number in range(PASSES):
        now = others.where(F.col("to") % PASSES == number).select(F.expr(f"cast(to div {PASSES} as int)").alias("to"), "packed")
        scored = _in_tasks(_send(rows, held, routes, number).unionAll(now), tasks, _PLACE, score, _PACKED)
        schema = "row long, n_tokens long, n_known long, ends long, base double, score double"
        sums.append(staged(_in_tasks(scored, tasks, _SCORED, _sum_scores, schema), f"pass{number}"))
    discard(words, rare)
    found = reduce(DataFrame.unionAll, sums).groupBy("row").agg(*[F.sum(c).alias(c) for c in sums[0].columns[1:]])
    n_tokens, n_known = (F.expr(f"{c} div ends") for c in ("n_tokens", "n_known"))
    return documents.select(key, "doc_id", held_out.alias("held_out")).join(found, "row").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (n_tokens * F.log10(F.lit(base_unseen)) + F.col("base") / F.col("ends")).alias("base_score"),
        (F.col("score") / F.col("ends")).alias("score"),
    )
