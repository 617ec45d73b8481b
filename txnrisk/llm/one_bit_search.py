"""Nearest vectors by inner product, found through one-bit codes.

Vectors are scaled to unit length, filled up with zeros and turned by a random
rotation; of each coordinate only the sign is kept. From these bits and one
correction factor per vector, the inner product with a query can be
estimated, and the error of the estimate is known to stay within a bound. A
vector is compared exactly only if its bound reaches above what the k-th best
vector is sure to have.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at once.
BLOCK, QUERY_BLOCK = 8192, 4096
#: Queries whose estimates are in memory at once.
STRIP = 128


@functools.lru_cache(4)
def _rotation(width: int, bits: int, seed: int) -> np.ndarray:
    """The rows of a random rotation of ``bits`` dimensions that vectors of
    ``width`` components, filled up with zeros, meet."""
    noise = np.random.Generator(np.random.PCG64(seed)).standard_normal((bits, width))
    return np.ascontiguousarray(np.linalg.qr(noise)[0].T)


class Codes:
    """One-bit codes of the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, bits: int, seed: int) -> None:
        self.length = np.linalg.norm(vectors, axis=1)
        turned = (vectors / self.length[:, None]) @ _rotation(vectors.shape[1], bits, seed)
        self.packed = np.packbits(turned > 0, axis=1)
        #: Inner product of a unit vector with the one its code stands for.
        self.fit = np.abs(turned).sum(axis=1) / np.sqrt(bits)
        self.bits = bits

    def estimate(self, queries: np.ndarray, seed: int, deviations: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products, one row per query, and their bounds."""
        signs = np.unpackbits(self.packed, axis=1, count=self.bits).astype(np.float32) * 2 - 1
        turned = (queries @ _rotation(queries.shape[1], self.bits, seed)).astype(np.float32)
        products = (turned @ signs.T) * (self.length / self.fit / np.sqrt(self.bits))
        spread = self.length * np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(self.bits - 1)
        return products, deviations * np.linalg.norm(queries, axis=1)[:, None] * spread


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, bits: int, seed: int, deviations: float
) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, nearest first."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    codes = Codes(vectors, bits, seed)
    found: list[tuple] = []
    for at in range(0, len(queries), STRIP):
        estimates, bounds = codes.estimate(queries[at : at + STRIP], seed, deviations)
        for i, (estimate, bound) in enumerate(zip(estimates, bounds), at):
            estimate[ids == query_ids[i]] = -np.inf
            sure = estimate - bound
            least = np.partition(sure, -k)[-k] if len(sure) > k else -np.inf
            near = np.flatnonzero((estimate + bound >= least) & (estimate > -np.inf))
            # The same sum for each row, so that equal vectors get equal scores.
            scores = (vectors[near] * queries[i]).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), query_ids[i]), ids[near[best]], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with its vector as doubles: without nulls, without
    anything that isn't finite, and not zero."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    strange = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (
        vectors.select("vec_id", doubles.alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .where(~F.exists("vector", strange) & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, bits: int = 512, seed: int = 3, deviations: float = 3.0
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``is_query``
    holds, the ``k`` other rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product of
    the original vectors in double precision; equal scores rank by vec_id. A
    query with fewer others gets all of them. Vectors that are null or zero
    or hold a null or non-finite component take no part; of rows with the
    same vec_id the smallest vector counts. Vectors of different lengths are
    never compared. ``deviations`` sets how many standard deviations of an
    estimate's error its bound allows for.

    Blocks of queries meet blocks of vectors, so a task's size stays the same
    however many there are; each keeps ``k`` rows per query.
    """
    usable = _usable(vectors).withColumn("width", F.size("vector"))
    count = usable.count()
    blocks = -(-count // BLOCK) or 1
    queries = usable.where(is_query)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: int, name: str, others: int, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the others."""
        placed = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(own)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    cell = ["width", "block", "query_block"]
    left = dealt(queries, query_blocks, "query_block", blocks, "block").groupBy(*cell)
    right = dealt(usable, blocks, "block", query_blocks, "query_block").groupBy(*cell)

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            asked["vec_id"].to_numpy(), np.stack(asked["vector"]), rows["vec_id"].to_numpy(), np.stack(rows["vector"]), k, bits, seed, deviations
        )

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
