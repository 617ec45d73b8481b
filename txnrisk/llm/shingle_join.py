"""Linking documents whose five-word shingles overlap, with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Documents with equal sets are one node. MinHash bands then say
which nodes are worth comparing; there are so many bands that a pair at the
threshold is missed less than once in a billion. Among the nodes of a band
that aren't connected yet, a signature tree finds the pairs: every tree node
holds the range of its documents' sizes and the union of their bitmaps, and
going down two trees at once, a pair of tree nodes is dropped as soon as the
greatest possible overlap is too small. What is left is decided right there
on the shingle sets themselves, and only links that join two groups are passed
on. So a large group sends on fewer links than it has members.

Groups of near copies can be large. A few cheap rounds first compare each
group with one of its members, so that most of a group is connected before
any tree is built; and a group too large for one task is cut into blocks
that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import discard, staged, with_any_columns
from txnrisk.llm.hashing import mixed, shingle_sets
from txnrisk.operators.relational import bitmap_join

BANDS, BAND_ROWS = 56, 4
#: Bits of a document's bitmap.
BITS = 2048
#: Nodes of a band that one task compares at once, and children of a tree node.
BLOCK, FANOUT = 2048, 8
#: Shingles of all its nodes together.
BLOCK_SHINGLES = 1 << 21
#: Pairs of tree nodes looked at in one step.
FRONTIER = 1 << 16

_random = np.random.Generator(np.random.PCG64(10))
_FACTORS = _random.integers(0, 2**32, (BANDS * BAND_ROWS, 1), np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (BANDS * BAND_ROWS, 1), np.uint32)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band from the smallest of each permuted hash."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full((len(_FACTORS), 1), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 4096):
        permuted = low[None, at : at + 4096] * _FACTORS + _OFFSETS
        smallest = np.minimum(smallest, permuted.min(axis=1, keepdims=True))
    rows = smallest.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mixed(key + (rows[:, i] << np.uint64(20)))
    return key


def _bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``BITS`` bits, as 64-bit words, for each of the sets that
    follow each other in ``shingles``."""
    bits = np.zeros((len(sizes), BITS), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), (shingles % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _profiles(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the whole set) and bands."""
    schema = documents.select("doc_id").schema.simpleString()[7:-1]
    schema += ", n_shingles long, node long, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = shingle_sets(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(_node, sets), pa.int64()),
                        pa.array([_band_keys(s).astype(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "node", "bands"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles."""
    if not len(shingles):
        return None
    return int(np.bitwise_xor.reduce(mixed(shingles + np.uint64(len(shingles)))).astype(np.int64))


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) for the ``wanted`` rows (doc_id, node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                nodes = batch.column("node").to_pylist()
                # Rows that share a doc_id may differ in their text.
                found = [(n, s.astype(np.int64)) for n, s in zip(nodes, shingle_sets(batch.column("text"))) if _node(s) == n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.int64()))],
                    ["node", "shingles"],
                )

    # Most texts have no near copy; they needn't be shuffled.
    texts = bitmap_join(documents.select("doc_id", "text"), wanted, "doc_id").join(wanted, "doc_id")
    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>")


def pairs_within(size: np.ndarray, bitmap: np.ndarray, part: np.ndarray, side: np.ndarray | None, percent: int) -> np.ndarray:
    """Pairs of rows that may reach ``percent`` similarity and lie in different
    ``part``s, found by going down a signature tree against itself.

    ``bitmap`` holds 64-bit words. With ``side``, pairs must also lie on
    different sides.
    """
    order = np.lexsort((size, part))
    size, bitmap, part = size[order], bitmap[order], part[order]
    hidden = size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)  # shingles that share a bit
    levels = [(size, size, hidden, bitmap, part, part)]
    while len(levels[-1][0]) > 1:
        low, high, hidden, bits, first, last = levels[-1]
        cut = np.arange(0, len(low), FANOUT)
        levels.append(
            (
                np.minimum.reduceat(low, cut),
                np.maximum.reduceat(high, cut),
                np.maximum.reduceat(hidden, cut),
                np.bitwise_or.reduceat(bits, cut, axis=0),
                np.minimum.reduceat(first, cut),
                np.maximum.reduceat(last, cut),
            )
        )
    stack = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    found = []
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(depth, pairs[FRONTIER:])]
            pairs = pairs[:FRONTIER]
        low, high, hidden, bits, first, last = levels[depth]
        a, b = pairs.T
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        fits &= (first[a] != last[b]) | (last[a] != first[b])
        a, b = a[fits], b[fits]
        overlap = np.minimum(hidden[a], hidden[b]) + np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        fits = (100 + percent) * overlap >= percent * (low[a] + low[b])
        a, b = a[fits], b[fits]
        if depth == 0:
            real = part[a] != part[b]
            if side is not None:
                real &= side[order[a]] != side[order[b]]
            found.append(np.stack([order[a[real]], order[b[real]]], axis=1))
            continue
        below = len(levels[depth - 1][0])
        child = np.arange(FANOUT)
        left = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
        right = (b[:, None, None] * FANOUT + child + 0 * child[:, None]).ravel()
        real = (left <= right) & (left < below) & (right < below)
        if len(a):
            stack.append((depth - 1, np.stack([left[real], right[real]], axis=1)))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def joining_links(pairs: np.ndarray, part: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Of ``pairs`` of rows those that are similar enough and join two parts
    which no earlier one has joined. Rows are the sets that follow each other
    in ``shingles``, numbers from 0 without gaps."""
    part, links = part.copy(), []
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(int(shingles.max()) + 1, bool)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    cuts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        left, right = int(pairs[a, 0]), pairs[a:b, 1]
        mine = shingles[starts[left] : starts[left] + sizes[left]]
        own[mine] = True
        for at in range(0, len(right), 64):
            others = right[at : at + 64]
            others = others[part[others] != part[left]]
            if not len(others):
                continue
            theirs = np.concatenate([own[shingles[starts[i] : starts[i] + sizes[i]]] for i in others.tolist()])
            both = np.add.reduceat(theirs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            near = others[100 * both >= percent * (sizes[left] + sizes[others] - both)]
            for i in near.tolist():
                if part[i] != part[left]:
                    links.append((left, i))
                    part[part == part[i]] = part[left]
        own[mine] = False
    return links


def _tree_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of different parts within each cell of
    ``cells`` (cell, side, node, part, shingles), which must come sorted by
    cell: enough of them to connect all parts that any link connects."""

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cell, node, part, side = (rows[c].to_numpy() for c in ("cell", "node", "part", "side"))
        sets = rows["shingles"].combine_chunks()
        ends = sets.offsets.to_numpy().astype(np.int64)
        values = sets.values.to_numpy().astype(np.uint64)
        cuts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
        links = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a < 2:
                continue
            sizes, shingles = np.diff(ends[a : b + 1]), values[ends[a] : ends[b]]
            sides = side[a:b] if (side[a:b] != side[a]).any() else None
            pairs = pairs_within(sizes, _bitmaps(shingles, sizes), part[a:b], sides, percent)
            if len(pairs):
                numbers = np.unique(shingles, return_inverse=True)[1]
                links += [(a + x, a + y) for x, y in joining_links(pairs, part[a:b], numbers, sizes, percent)]
        left, right = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of the last cell, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            if rows.num_rows:
                cell = rows["cell"].to_numpy()
                last = int(np.searchsorted(cell, cell[-1]))
                if last:
                    yield from search(rows.slice(0, last))
                held = rows.slice(last)
        if held:
            yield from search(held)

    return cells.mapInArrow(run, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_of_b"))
    both = F.size(F.array_intersect("_of_a", "_of_b"))
    either = F.size("_of_a") + F.size("_of_b") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= either * percent).select("a", "b")


def _merged(parts: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``parts`` (node, part) after joining the parts that ``links`` (a, b)
    connect; a part is named by its smallest node.

    Each step gives every part the smallest label among its neighbours and
    then that label's own, so that long chains shorten by more than half."""
    of_a, of_b = (parts.select(F.col("node").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab")
    edges = links.join(of_a, "a").join(of_b, "b").where("part_a <> part_b")
    edges = staged(
        edges.select(F.col("part_a").alias("x"), F.col("part_b").alias("y"))
        .union(edges.select("part_b", "part_a"))
        .distinct(),
        f"{name}-edges",
    )
    labels, moved, step, written = edges.select("x").distinct().withColumn("label", F.col("x")), 1, 0, [edges]
    while moved:
        near = edges.join(labels.select(F.col("x").alias("y"), F.col("label").alias("_near")), "y")
        least = near.groupBy("x").agg(F.min("_near").alias("_near"))
        hooked = staged(
            labels.join(least, "x").select("x", "label", F.least("label", "_near").alias("_hook")), f"{name}-hook{step}"
        )
        roots = hooked.select(F.col("x").alias("_hook"), F.col("_hook").alias("_root"))
        stepped = hooked.join(roots, "_hook").select("x", F.least("_hook", "_root").alias("_new"), "label")
        stepped = staged(stepped, f"{name}-step{step}")
        written += [hooked, stepped]
        moved = stepped.where("_new <> label").limit(1).count()
        labels, step = stepped.select("x", F.col("_new").alias("label")), step + 1
    merged = staged(
        parts.join(labels.withColumnRenamed("x", "part"), "part", "left").select(
            "node", F.coalesce("label", "part").alias("part")
        ),
        f"{name}-parts",
    )
    discard(*written)
    return merged


def _hub_pairs(members: DataFrame) -> DataFrame:
    """One pair (a, b) for each part: with the part's most frequent neighbour
    among the smallest parts of its bands. ``members``: key, node, part."""
    parts = members.groupBy("key", "part").agg(F.min("node").alias("node"))
    hubs = parts.groupBy("key").agg(F.min(F.struct("part", "node")).alias("hub"))
    met = parts.join(hubs, "key").where("part <> hub.part").groupBy("part", F.col("hub.part").alias("near"))
    met = met.agg(F.count("*").alias("times"), F.min(F.struct(F.col("node").alias("a"), F.col("hub.node").alias("b"))).alias("pair"))
    return met.groupBy("part").agg(F.max(F.struct("times", "pair")).alias("best")).select("best.pair.a", "best.pair.b")


def _cells(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of bands that still hold several parts, dealt into cells
    of bounded size so that any two members of a band share a cell. Of bands
    with the same members one is enough."""
    sized = members.join(sets.select("node", F.size("shingles").alias("_size")), "node")
    same = [F.count("*").alias("_n"), F.sum("_size").alias("_all"), F.bit_xor("node").alias("_x"), F.bit_xor(F.xxhash64("node")).alias("_y")]
    still = sized.groupBy("key").agg(F.min("part").alias("_a"), F.max("part").alias("_b"), *same).where("_a <> _b")
    still = still.groupBy("_n", "_all", "_x", "_y").agg(F.min("key").alias("key"))
    still = still.select("key", F.expr(f"greatest(_n div {BLOCK}, _all div {BLOCK_SHINGLES}) + 1").alias("blocks"))
    dealt = (
        members.join(still, "key")
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("cell", F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")))
    )
    full = dealt.join(sets, "node").select("cell", "side", "node", "part", "shingles")
    return full.repartition("cell").sortWithinPartitions("cell")


def link_documents(documents: DataFrame, percent: int = 75, hub_rounds: int = 2) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``
    (doc_id, text).

    Documents link when 100 * shared shingles >= ``percent`` * all shingles
    of the two; the bands are laid out for 75 or more. component_id is the
    smallest doc_id that links reach, the row's own included. Words are
    separated by ASCII white space and compared with A to Z lower-cased.
    Texts of one to four words are one shingle. Null texts, texts without
    words and rows without a doc_id link with nothing. Repeated rows come out
    as often as they went in. An empty table gives an empty result.
    """
    profiles = staged(_profiles(documents), "profiles")
    linkable = profiles.where("node IS NOT NULL AND doc_id IS NOT NULL")
    nodes = linkable.groupBy("node").agg(F.min("doc_id").alias("least_doc"))

    keyed = linkable.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b")).where("_a <> _b")
    shared = staged(shared.select("key"), "shared")
    keyed = staged(bitmap_join(keyed, shared, "key").join(shared, "key").distinct(), "keyed")
    discard(shared)
    involved = staged(keyed.select("node").distinct().join(nodes, "node"), "involved")
    sets = staged(_sets(documents, involved.select(F.col("least_doc").alias("doc_id"), "node")), "sets")

    parts = involved.select("node", F.col("node").alias("part"))
    for i in range(hub_rounds):
        pairs = _hub_pairs(keyed.join(parts, "node"))
        parts = _merged(parts, _similar(pairs, sets, percent), f"hubs{i}")
    links = staged(_tree_links(_cells(keyed.join(parts, "node"), sets), percent), "links")
    discard(keyed, sets)
    parts = _merged(parts, links, "trees")

    least = parts.join(involved, "node").groupBy("part").agg(F.min("least_doc").alias("component"))
    named = nodes.join(parts.join(least, "part").select("node", "component"), "node", "left").select(
        F.col("node").alias("_node"), F.coalesce("component", "least_doc").alias("_component")
    )
    found = profiles.join(named, F.expr("node = _node AND doc_id IS NOT NULL"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without near copies: of each component of
    ``link_documents`` the document with the smallest doc_id stays. Rows with
    a doc_id in common count as one document, of which the first text in
    code-point order stays; rows without one all stay. Extra columns are kept,
    whatever their names."""

    def first_ones(own: DataFrame) -> DataFrame:
        links = link_documents(own, percent)
        gone = links.where("component_id <> doc_id").select("doc_id").distinct()
        again = Window.partitionBy("doc_id").orderBy("text")
        rest = own.join(gone, "doc_id", "left_anti").withColumn("_again", F.row_number().over(again))
        return rest.where("_again = 1 OR doc_id IS NULL")

    return with_any_columns(documents, ("doc_id", "text"), first_ones)
