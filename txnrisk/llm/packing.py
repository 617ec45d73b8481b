"""Packing tokenized documents into training sequences of one length, each of
which holds the sources in the proportions of the whole corpus.

The documents of a source wait in a queue, shuffled, and are sent in packets
of a few tokens. In each round every queue's deficit grows by its share of a
window; a queue sends as soon as its deficit makes up a packet, and carries the
rest over to the next round. As the shares are fixed, the round in which a
packet is sent follows from its number alone. So the deficits never have to
be handed from one window, or one task, to the next, and all rounds are
worked out at once.

Sequences are cut from what the queues send one after another. Only the last
one can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.batch_bpe import BatchEncoder, spread
from txnrisk.llm.bpe import share_tokenizer, tokenizer
from txnrisk.llm.common import shuffled_bucket, staged, with_totals_before
from txnrisk.llm.interning import byte_set, find_words, intern, slices

#: Copies of a source's facts that its documents are joined with.
SALTS = 32
#: Rounds whose turns are put in order in one task.
ROUND_RUN = 1024

_SPACES = byte_set(range(9, 14), 32)


def _ids(texts: pa.Array, encoder: BatchEncoder, end: int) -> pa.ListArray:
    """Token ids of each text and ``end`` after them. Each distinct run of
    characters between white space is encoded once."""
    words = find_words(texts, _SPACES)
    number, owners, _ = intern(words.data, words.starts, words.lengths)
    lengths = words.lengths[owners] + 1
    lines = np.append(words.data, np.uint8(0))[spread(words.starts[owners], lengths)]
    lines[np.cumsum(lengths) - 1] = 10
    tokens, sizes = encoder.encode(lines.tobytes().decode())
    counts = sizes[number]
    upto = np.concatenate([[0], np.cumsum(counts)])[words.begins]
    ids = np.insert(tokens[spread((np.cumsum(sizes) - sizes)[number], counts)], upto[1:], end)
    return pa.ListArray.from_arrays(pa.array(upto + np.arange(len(upto)), pa.int32()), pa.array(ids, pa.int32()))


def encode_for_packing(documents: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """row, doc_id, source, doc_tokens and ids of ``documents`` (doc_id,
    source, text), with the id ``end`` after each text."""
    definition = share_tokenizer(documents, tokenizer_path)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text")
    schema = rows.drop("text").schema.simpleString()[7:-1] + ", doc_tokens long, ids array<int>"
    names = ["row", "doc_id", "source", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer(definition.value))
        for whole in batches:
            for batch in slices(whole, "text", size=8 << 20):
                ids = _ids(batch.column("text"), encoder, end)
                sizes = pa.array(np.diff(ids.offsets.to_numpy()).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], sizes, ids], names)

    return rows.mapInArrow(run, schema)


def _queues(encoded: DataFrame, packet: int) -> DataFrame:
    """row, source_no, packets (of the whole source), and where the document
    begins and ends in its source's queue (_from, _to)."""
    sized = encoded.select("row", "doc_id", "source", "doc_tokens")
    sources = (
        sized.groupBy("source")
        .agg(F.sum("doc_tokens").alias("_tokens"))
        .select(
            F.col("source").alias("_source"),
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
            F.ceil(F.col("_tokens") / packet).alias("packets"),
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    rows = sized.count()
    hashed = sized.withColumn("_hash", F.xxhash64("doc_id", "doc_tokens")).withColumn("_bucket", shuffled_bucket(F.col("_hash"), rows, 4096))
    numbered = hashed.join(sources, F.expr(f"source <=> _source AND row % {SALTS} = _salt"))
    queued = with_totals_before(numbered, "source_no", "_bucket", ["_hash", "doc_id", "row"], "doc_tokens")
    return queued.select(
        "row", "source_no", "packets", F.col("weight_before").alias("_from"), (F.col("weight_before") + F.col("doc_tokens")).alias("_to")
    )


def _sent(queues: DataFrame, rounds: int, packet: int) -> DataFrame:
    """The documents of ``queues`` cut into what is sent in one round: row,
    source_no, round, begin (place in the document), and _first and _end
    (places in the queue).

    Packet k of a source with n of them goes in round (2k + 1) * rounds div 2n,
    as its deficit begins at half a packet; or small sources would all wait
    for the end. Products may pass 64 bits, so they are decimals.
    """
    first, last = f"_from div {packet}", f"(_to - 1) div {packet}"
    round_of = f"(cast(2 * k + 1 as decimal(19,0)) * cast({rounds} as decimal(18,0))) div (2 * packets)"

    def begins(which: str) -> str:
        product = f"cast(2 * packets as decimal(19,0)) * cast({which} as decimal(18,0))"
        return f"({product} + {rounds} - 1) div (2L * {rounds}) * {packet}"

    return (
        queues.withColumn("round", F.explode(F.expr(f"array_distinct(transform(sequence({first}, {last}), k -> {round_of}))")))
        .withColumn("_first", F.greatest("_from", F.expr(begins("round"))))
        .withColumn("_end", F.least("_to", F.expr(begins("round + 1"))))
        .select("row", "source_no", "round", (F.col("_first") - F.col("_from")).alias("begin"), "_first", "_end")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 2048, end: int = 1, packet: int = 128) -> DataFrame:
    """Pack all ``documents`` (doc_id, source, text) into sequences of
    ``window`` tokens.

    One row per piece: doc_id, start (its document's tokens before it),
    length, doc_tokens, sequence_id, offset (its place in the sequence) and
    ids. A document is its tokens and the id ``end``, so a null or empty text
    is that id alone. A document's pieces hold each of its tokens once. In
    every sequence each source, null being one too, has about its share of all
    tokens, give or take a ``packet``. To train on other shares, mix the
    sources first. Repeated rows are packed as often as they occur; an empty
    table gives no pieces.
    """
    encoded = staged(encode_for_packing(documents, tokenizer_path, end), "encoded")
    tokens = encoded.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    sent = staged(_sent(_queues(encoded, packet), max(-(-tokens // window), 1), packet), "sent")
    turns = sent.groupBy("round", "source_no").agg(F.sum(F.col("_end") - F.col("_first")).alias("_tokens"), F.min("_first").alias("_turn_first"))
    turns = turns.withColumns({"_all": F.lit(0), "_run": F.expr(f"round div {ROUND_RUN}")})
    placed = with_totals_before(turns, "_all", "_run", ["round", "source_no"], "_tokens")
    placed = placed.select("round", "source_no", (F.col("weight_before") - F.col("_turn_first")).alias("_shift"))
    cuts = (
        sent.join(placed, ["round", "source_no"])
        .withColumns({"_at": F.col("_first") + F.col("_shift"), "_upto": F.col("_end") + F.col("_shift")})
        .withColumn("sequence_id", F.explode(F.expr(f"sequence(_at div {window}, (_upto - 1) div {window})")))
        .withColumn("_cut", F.greatest("_at", F.col("sequence_id") * window))
        .withColumn("length", F.least("_upto", (F.col("sequence_id") + 1) * window) - F.col("_cut"))
        .withColumn("start", F.col("begin") + F.col("_cut") - F.col("_at"))
        .withColumn("offset", F.col("_cut") % window)
    )
    pieces = cuts.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("_pieces"))
    return (
        encoded.join(pieces, "row")
        .select("doc_id", "doc_tokens", "ids", F.explode("_pieces").alias("_piece"))
        .select("doc_id", "_piece.*", "doc_tokens", F.expr("slice(ids, cast(_piece.start + 1 as int), cast(_piece.length as int))").alias("ids"))
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32, the CRC-32 of the ids as little-endian
    unsigned 32-bit numbers, in place of the ids."""
    kept = [c for c in pieces.columns if c != "ids"]
    schema = pieces.select(*kept).schema.simpleString()[7:-1] + ", ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, data = ids.offsets.to_pylist(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    return pieces.select(*kept, "ids").mapInArrow(run, schema)
