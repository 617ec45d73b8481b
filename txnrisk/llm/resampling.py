"""Drawing documents that look like a target text collection.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is
the log of how much more frequent it is in the target than in the corpus, and
a document's weight is the sum of its features' gains. Adding Gumbel noise to
the weights and taking the greatest sums draws documents without replacement,
each with a chance in proportion to its importance.

Per batch the features are interned in an open-addressed table whose slots
hold bucket and count, so that a feature's bucket is worked out once however
often it occurs. Between the two passes over the texts only one number for
each bucket is kept.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import staged, with_totals_before
from txnrisk.llm.interning import byte_set, find_words, intern, slices

#: Words are of letters, digits and all characters beyond ASCII.
GAPS = byte_set(range(48), range(58, 65), range(91, 97), range(123, 128))


def _interned(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, ...]:
    """The features of ``texts``, runs of 1 to ``longest`` words: the number
    of the text and the slot of each occurrence, bucket and count of each
    slot, and how many words each text has."""
    words = find_words(texts, GAPS, lower=True)
    runs = [words.runs(length) for length in range(1, longest + 1)]
    first, size = (np.concatenate(x) for x in zip(*runs))
    slots, owners, _ = intern(words.data, words.starts[first], size)
    begin, size = words.starts[first[owners]].tolist(), size[owners].tolist()
    data = memoryview(words.data)
    bucket = np.array([zlib.crc32(data[a : a + n]) % buckets for a, n in zip(begin, size)], np.int64)
    text = np.searchsorted(words.begins, first, side="right") - 1
    return text, slots, bucket, np.bincount(slots, minlength=len(owners)), np.diff(words.begins)


def count_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(bucket, n) over all features of ``texts`` (text). Each task adds up
    its own share and sends at most one row for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                _, _, bucket, count, _ = _interned(batch.column("text"), longest, buckets)
                np.add.at(total, bucket, count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """For each bucket 1000 times the log of its share in ``target`` over that
    in ``documents``, one occurrence added to each bucket, rounded down.

    Only the counts of the buckets reach Spark's driver, never those of words."""
    raw, wanted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for counts, texts in ((raw, documents), (wanted, target)):
        for row in count_features(texts, longest, buckets).toLocalIterator():
            counts[row.bucket] = row.n
    s, t = raw.tolist(), wanted.tolist()
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each of ``documents``
    (doc_id, text). ``score`` is the weight with Gumbel noise that depends
    on seed and doc_id alone; a null doc_id counts as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)
    schema = documents.select("doc_id").schema.simpleString()[7:-1] + ", n_words long, n_features long, weight long, score long"

    def noise(doc_id: object) -> int:
        name = f"{seed}:{'' if doc_id is None else doc_id}"
        place = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        return math.floor(-1000 * math.log(-math.log(place)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                text, slots, bucket, _, n_words = _interned(batch.column("text"), longest, len(gains))
                weight = np.zeros(batch.num_rows, np.int64)
                np.add.at(weight, text, shared.value[bucket][slots])
                features = np.bincount(text, minlength=batch.num_rows)
                score = weight + np.array([noise(d) for d in batch.column("doc_id").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, (n_words, features, weight, score))],
                    ["doc_id", "n_words", "n_features", "weight", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, those
    most like ``target`` (text) being the most likely.

    Returns doc_id, n_words, n_features, weight, score and ``rank`` for every
    row of ``documents`` (doc_id, text); rank counts the drawn ones from 1 by
    falling score, then rising doc_id (null first), and is null for the
    others. Words are letters, digits and characters beyond ASCII, A to Z
    lower-cased. Texts that are null or without words have weight 0. Repeated
    rows are ranked one after another. Empty tables are allowed on both sides.
    """
    gains = bucket_gains(documents, target, longest, buckets)
    scored = staged(weigh(documents, gains, longest, seed), "scored")
    candidate = F.col("n_words") >= least_words
    drawn = scored.where(candidate).count() * percent // 100
    order = ["_falling", "doc_id", "n_features"]
    # Sorted ranges of about equal size, each ranked by itself.
    ranges = scored.where(candidate).withColumn("_falling", -F.col("score")).repartitionByRange(*order)
    ranges = staged(ranges.withColumns({"_range": F.spark_partition_id(), "_all": F.lit(0)}), "ranges")
    ranked = with_totals_before(ranges, "_all", "_range", order)
    place = F.col("rows_before") + 1
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(place <= drawn, place).alias("rank")).unionByName(
        scored.where(~candidate).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
