"""Jobs that watch labelled and arriving transactions together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import drift, relational
from txnrisk.operators.card_history import card_history, one_per_transaction
from txnrisk.session import run_dir, table_path
from txnrisk.sources import tables
from txnrisk.sources.staging import stage_table
from txnrisk.sources.tables import KEY
from txnrisk.streaming.arrivals import read_arrivals
from txnrisk.streaming.labels import read_labelled, read_labels, start_labelling


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card history as known at that moment, for labelled
    and arrived transactions alike, written as a table."""
    transactions = one_per_transaction(tables.transactions(spark, data_dir), tables.stream_table(spark, data_dir))
    return stage_table(card_history(transactions), f"{run_dir(spark, 'card_history_features')}/features")


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the arrived transactions has moved from the
    labelled history; a large distance calls for a new training."""
    history = relational.dedupe(tables.transactions(spark, data_dir))
    arrived = relational.dedupe(tables.stream_table(spark, data_dir))
    report = drift.column_drift(history, arrived, leave_out=[KEY, "TransactionDT"])
    return report.withColumnsRenamed({"missing_old": "missing_history", "missing_new": "missing_arrived"})


def stream_label_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the arriving transactions with their delayed labels, both read as
    streams, until no file is left; gives the labelled table as it is then."""
    out = run_dir(spark, "stream_label_arrivals")
    arrivals = read_arrivals(spark, table_path(data_dir, tables.STREAM), max_files_per_trigger=100)
    labels = read_labels(spark, table_path(data_dir, tables.LABELS))
    start_labelling(arrivals, labels, f"{out}/labelled", f"{out}/checkpoint").awaitTermination()
    columns = ["event_time", "TransactionAMT", "ProductCD", tables.LABEL, "label_time"]
    return read_labelled(spark, f"{out}/labelled").select(KEY, *columns)
