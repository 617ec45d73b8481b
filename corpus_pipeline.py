"""From raw documents to tokens for training, in five stages.

Each stage is a function of (spark, documents, data_dir). Its result is
written to the shared checkpoint folder and read back as the next stage's
documents, so a run that loses executors never starts from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import q
from txnrisk.llm import bpe, line_dedup, mixing, quality, shingle_join
from txnrisk.llm.common import read, staged
from txnrisk.llm.queries import tokenizer_file


def drop_poor_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    columns = [F.col(f"_own.{q(c)}").alias(c) for c in documents.columns]
    judged = quality.judge(documents.select(F.struct(*map(q, documents.columns)).alias("_own"), "text"))
    # A filter isn't moved below a row number. Without one, the verdict would be
    # pushed down with all the measures written out in it, again and again.
    numbered = judged.select("_own", "kept", F.monotonically_increasing_id().alias("_row"))
    return numbered.where("kept AND _row >= 0").select(*columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier one go, also within a document."""
    return line_dedup.drop_repeated_lines(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return shingle_join.keep_one_of_each(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sources are repeated or cut to their share of the mix."""
    return mixing.mixed_texts(documents)


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Texts become token ids: doc_id, source and ids."""
    return bpe.encode_documents(documents, tokenizer_file("word_bpe_49k.json"), ("doc_id", "source"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    documents = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
