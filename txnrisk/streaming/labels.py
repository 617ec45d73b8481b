"""Joining arriving transactions with labels that become known days later.

Both sides are streams, and either may come first by any length of time. So
Spark keeps all rows of both in the join's state, on the executors' disks,
and appends a row to the labelled table as soon as a transaction and a label
meet. A repeated delivery or a corrected label is one more row; reading the
table chooses the first delivery and the latest label. Nothing that was
written is ever changed, and Spark's file sink writes each row once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions import q
from txnrisk.sources.tables import KEY, LABEL
from txnrisk.streaming.arrivals import stream_schema

LABEL_SCHEMA = "TransactionID bigint, isFraud int, label_time timestamp"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_labels(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of the Parquet label files under ``path``."""
    reader = spark.readStream.schema(LABEL_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def start_labelling(
    transactions: DataFrame, labels: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append to ``target`` every meeting of a delivery in ``transactions``,
    all columns kept, with a row of ``labels`` (TransactionID, isFraud,
    label_time). Start it again with the same ``checkpoint`` to go on."""
    spark = transactions.sparkSession
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        writer = transactions.join(labels, KEY).writeStream.outputMode("append").format("parquet").option("path", target)
        writer = writer.option("checkpointLocation", checkpoint).queryName("label_arrivals")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)


def read_labelled(spark: SparkSession, target: str) -> DataFrame:
    """The labelled transactions as of now: for each TransactionID the columns
    of its first delivery with the label that became known last.

    Two labels of the same time count as the greater one. Transactions without
    a label and labels without a transaction are not in the table."""
    schema = stream_schema().add(LABEL, T.IntegerType()).add("label_time", T.TimestampType())
    met = spark.read.schema(schema).parquet(target)
    own = [f.name for f in stream_schema().fields if f.name != KEY]
    latest = met.groupBy(KEY).agg(
        F.min_by(F.struct(*map(q, own)), "arrival_time").alias("_first"), F.max(F.struct("label_time", LABEL)).alias("_label")
    )
    return latest.select(KEY, *[F.col(f"_first.{q(c)}").alias(c) for c in own], f"_label.{LABEL}", "_label.label_time")
