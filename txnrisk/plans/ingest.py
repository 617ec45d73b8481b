"""Jobs that take in raw CSV drops and stage tables.

CSV drops are judged line by line, good rows are written as a typed table
and bad lines are quarantined with their reason. Corrections are merged
into a persistent table holding the current row of every transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import relational
from txnrisk.session import run_dir
from txnrisk.sources import csv_drops, tables, upsert
from txnrisk.sources.staging import read_staged, write_table
from txnrisk.sources.tables import KEY


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good CSV lines; bad lines go to a quarantine table."""
    out = run_dir(spark, "ingest_transaction_csv")
    judged = csv_drops.judge_lines(tables.csv_lines(spark, data_dir))
    write_table(judged, f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    write_table(csv_drops.quarantine(judged), f"{out}/quarantine")
    good = csv_drops.good_rows(judged)
    write_table(good, f"{out}/transactions")
    return read_staged(spark, f"{out}/transactions", good.schema)


def csv_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of stored, skipped, good and bad lines."""
    judged = csv_drops.judge_lines(tables.csv_lines(spark, data_dir))
    return csv_drops.quarantine_summary(judged)


def merge_drops(spark: SparkSession, lines: DataFrame, table: str, files: list[str] | None = None) -> DataFrame:
    """Upsert the good rows of the given drop files (all by default) into
    the keyed table at ``table``; returns its current rows."""
    judged = csv_drops.judge_lines(lines)
    good = csv_drops.good_rows(judged)
    if files is None:
        files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    batch = good.where(F.col("file_name").isin(files))
    cols = [f.name for f in csv_drops.CSV_SCHEMA.fields] + ["file_name", "line_no"]
    return upsert.upsert(spark, table, batch.select(*cols), KEY, ["file_name", "line_no"], files)


def merge_csv_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction: the last good line in file-name,
    line-number order wins, merged into a persistent keyed table."""
    out = run_dir(spark, "merge_csv_corrections")
    lines = tables.csv_lines(spark, data_dir)
    return merge_drops(spark, lines, f"{out}/transactions")


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated transactions, replace the copy wholly by
    writing again, and read it back under the declared schema, in cell form."""
    out = run_dir(spark, "stage_table")
    r = relational.dedupe(tables.transactions(spark, data_dir))
    write_table(r, f"{out}/staged")
    write_table(r, f"{out}/staged", mode="overwrite")
    staged = read_staged(spark, f"{out}/staged", r.schema)
    return relational.to_cells(staged).drop("position")
