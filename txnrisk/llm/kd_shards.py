"""Dealing rows into shards of equal size that are narrow in their metadata.

A k-d tree cuts the table again and again: each node is cut along the
metadata dimension in which it is widest, where its bytes divide in the
right proportion, until every leaf is one shard. A reader that wants one
language or only short texts then finds them in few shards.

The cuts are weighted medians found by histograms over the whole table; only
the bins' totals, at most ``BINS`` per node, come to the driver. Ties are
broken by a hash of the content and then of the row, so equal rows stay
together unless a cut must go through them, and no value is too frequent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import shuffled_bucket, staged, with_totals_before

BINS = 1024
#: Bits of a key for the place along the dimension, the content and the row.
PLACE_BITS, CONTENT_BITS, ROW_BITS = 24, 20, 19
#: A cut is good enough at this share of a shard.
TOLERANCE = 0.0005


@dataclass
class Node:
    """The shards ``first`` to ``first + shards - 1``, and the search for
    where to cut them: the keys between ``low`` and ``high`` are still open."""

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = (1 << (PLACE_BITS + CONTENT_BITS + ROW_BITS)) - 1
    before: int = 0
    done: bool = False

    @property
    def step(self) -> int:
        return -(-(self.high - self.low) // BINS)


def _with_nodes(rows: DataFrame, nodes: list[Node]) -> DataFrame:
    """Add each row's node and its key along the node's dimension. There are
    at most as many nodes as shards, so they go to every task."""
    values = [(n.first, n.dimension, n.low, n.high, n.step, n.first + n.shards // 2) for n in nodes]
    table = rows.sparkSession.createDataFrame(values, "shard int, dimension int, low long, high long, step long, right int")
    joined = rows.join(F.broadcast(table), "shard", "left")
    return joined.withColumn("key", F.get("keys", F.col("dimension")))


def _find_cuts(rows: DataFrame, nodes: list[Node], weights: dict[int, int], tolerance: float) -> None:
    """Narrow ``low`` and ``high`` of every node to one cut: ``low``."""
    while still := [n for n in nodes if not n.done]:
        inside = _with_nodes(rows, still).where("key >= low AND key < high").withColumn("bin", F.expr("(key - low) div step"))
        totals: dict[int, list] = {}
        for row in inside.groupBy("shard", "bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            totals.setdefault(row["shard"], []).append((row["bin"], row["size"], row["n"]))
        for node in still:
            wanted = weights[node.first] * (node.shards // 2) / node.shards
            for place, size, n in sorted(totals.get(node.first, [])):
                if node.before + size < wanted:
                    node.before += size
                    continue
                low = node.low + place * node.step
                node.done = size <= tolerance or n == 1 or node.step == 1
                if node.done:  # cut on the nearer side of the bin
                    node.low = low if wanted - node.before <= node.before + size - wanted else low + node.step
                else:
                    node.low, node.high = low, min(low + node.step, node.high)
                break
            else:
                node.low, node.done = node.high, True


def kd_shards(rows: DataFrame, dimensions: list[str], content: Column, row: Column, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) to ``rows``, which must have a column ``size``.

    ``dimensions`` are numeric columns; null lies below all numbers. Rows
    equal in all of them are ordered by ``content`` and then ``row``, both
    64-bit hashes. An empty table stays empty.
    """
    ranges = rows.agg(*[f(F.col(d).cast("double")).alias(f"{k}{i}") for i, d in enumerate(dimensions) for k, f in (("low", F.min), ("high", F.max))]).first()
    keys = []
    for i, name in enumerate(dimensions):
        low, width = ranges[f"low{i}"] or 0.0, (ranges[f"high{i}"] or 0.0) - (ranges[f"low{i}"] or 0.0)
        place = F.floor((F.col(name) - F.lit(low)) / F.lit(width or 1.0) * F.lit(float((1 << PLACE_BITS) - 2))) + 1
        keys.append(
            F.shiftleft(F.coalesce(place, F.lit(0)).cast("long"), CONTENT_BITS + ROW_BITS)
            .bitwiseOR(F.shiftleft(F.shiftrightunsigned(content, 64 - CONTENT_BITS), ROW_BITS))
            .bitwiseOR(F.shiftrightunsigned(row, 64 - ROW_BITS))
        )
    keyed = staged(rows.withColumn("keys", F.array(*keys)), "keyed")
    placed, nodes = keyed.withColumn("shard", F.lit(0)), [Node(0, shards)]
    while any(n.shards > 1 for n in nodes):
        spans = [(F.max(F.col("keys")[i]) - F.min(F.col("keys")[i])).alias(f"span{i}") for i in range(len(dimensions))]
        found = {r["shard"]: r for r in placed.groupBy("shard").agg(F.sum("size").alias("size"), *spans).collect()}
        cut = [n for n in nodes if n.shards > 1]
        for node in cut:
            spans_here = [found[node.first][f"span{i}"] for i in range(len(dimensions))] if node.first in found else [0]
            node.dimension = spans_here.index(max(spans_here))
        weights = {n.first: found[n.first]["size"] if n.first in found else 0 for n in nodes}
        _find_cuts(placed, cut, weights, TOLERANCE * sum(weights.values()) / shards)
        side = F.when(F.col("key") >= F.col("low"), F.col("right")).otherwise(F.col("shard"))
        moved = _with_nodes(placed, cut).withColumn("shard", F.coalesce(side, F.col("shard"))).select(*placed.columns)
        placed = staged(moved, f"level{len(nodes)}")
        nodes = [Node(first, count) for n in nodes for first, count in ((n.first, n.shards // 2), (n.first + n.shards // 2, n.shards - n.shards // 2)) if count]
    return placed.drop("keys")


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """A shard and a slot in it for every row of ``documents`` (doc_id, text,
    lang). Shards have nearly equal bytes and are narrow in language and text
    length; equal texts lie together as far as that allows.

    Returns doc_id, size (UTF-8 bytes of the text and 16 for the row),
    text_crc32, shard and slot; the slots of a shard run from 0 without gaps.
    Null counts as an empty text.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.crc32("lang").alias("_language"),
        F.xxhash64("text").alias("_content"),
    ).withColumns({"_length": F.log("size"), "_row": F.xxhash64("doc_id", "text_crc32")})
    placed = staged(kd_shards(sized, ["_language", "_length"], F.col("_content"), F.col("_row"), shards), "shards")
    bucketed = placed.withColumn("_bucket", shuffled_bucket(F.col("_row"), placed.count()))
    ordered = with_totals_before(bucketed, "shard", "_bucket", ["_row", "doc_id"])
    return ordered.select("doc_id", "size", "text_crc32", "shard", F.col("rows_before").alias("slot"))
