"""Readers for the transaction tables.

Tables are Parquet, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import table_path

TRANSACTIONS = "card_txn"
IDENTITIES = "txn_identity"
CSV_LINES = "txn_csv_lines"
STREAM = "txn_stream"
LABELS = "txn_labels"
MODEL_SCORES = "model_scores"

KEY = "TransactionID"
LABEL = "isFraud"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions as stored, repeated deliveries included."""
    return read_table(spark, data_dir, TRANSACTIONS)


def identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity records as stored, repeated deliveries included."""
    return read_table(spark, data_dir, IDENTITIES)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arriving transactions as a bounded table (batch view of the stream)."""
    return read_table(spark, data_dir, STREAM)
