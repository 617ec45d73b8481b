"""The corpus operators applied to the tables of a data folder, with the
settings meant for production. Each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    bpe,
    kd_shards,
    line_dedup,
    mixing,
    one_bit_search,
    packing,
    phrases,
    quality,
    resampling,
    secret_scan,
    shingle_join,
    suffix_tree_lm,
    unigram_counts,
)
from txnrisk.llm.common import read

SHARDS = 40


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    places, mix = mixing.mix_documents(read(spark, data_dir, "documents"))
    return mixing.words_taken(places, mix).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "first_slot", "n_slots"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of equal bytes and a slot in it for each document."""
    placed = kd_shards.shard_documents(read(spark, data_dir, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return one_bit_search.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of the quality rules on each document."""
    return quality.judge(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that repeat an earlier one, exactly or but for one edit."""
    return line_dedup.repeated_lines(read(spark, data_dir, "documents")).drop("version")


def count_unigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    pieces = unigram_counts.ranked_pieces(tokenizer_file("piece_bpe_32k.model"))
    return unigram_counts.count_tokens(read(spark, data_dir, "documents"), pieces)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, plain or wrapped in encodings."""
    return secret_scan.secrets_by_document(read(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a fifth isn't trained on."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return suffix_tree_lm.score_documents(read(spark, data_dir, "documents"), held_out)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of what they decode to."""
    return bpe.digest_round_trip(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return shingle_join.link_documents(read(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    drawn = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.with_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
