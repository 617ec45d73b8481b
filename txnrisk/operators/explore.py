"""Fraud-rate reports by category.

A per-level report is one conditional aggregate — ``count_if`` for the fraud
rows beside ``count(*)`` — rather than two aggregates joined back together.
Partial aggregation on every task means a hot level (one product code holds
most rows) is combined map-side before the shuffle and cannot overload a
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import q
from txnrisk.operators.profile import string_columns
from txnrisk.sources.tables import LABEL


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # One row per class after the aggregate, so the unpartitioned window that
    # adds up the total holds only a handful of rows.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        F.col(q(label)),
        F.col("count").cast("long"),
        (F.col("count").cast("double") / total.cast("double")).alias("share"),
    )


def fraud_counts(
    df: DataFrame, by: str, label: str = LABEL, positive: int = 1, keep_all: bool = False
) -> DataFrame:
    """by, count_fraud, count and fraud_rate per level of ``by``.

    By default only non-null levels with at least one fraud row appear, as
    an inner join of fraud counts to totals would give; ``keep_all`` keeps the
    null level and fraud-free levels too.
    """
    agg = df.groupBy(q(by)).agg(
        F.count_if(F.col(q(label)) == F.lit(positive)).cast("long").alias("count_fraud"),
        F.count(F.lit(1)).cast("long").alias("count"),
    )
    if not keep_all:
        agg = agg.where(F.col(q(by)).isNotNull() & (F.col("count_fraud") > 0))
    return agg.select(
        F.col(q(by)),
        "count_fraud",
        "count",
        F.try_divide(F.col("count_fraud").cast("double"), F.col("count").cast("double")).alias("fraud_rate"),
    )


def fraud_by_product(df: DataFrame, label: str = LABEL, keep_all: bool = False) -> DataFrame:
    return fraud_counts(df, "ProductCD", label, keep_all=keep_all)


def fraud_by_card(df: DataFrame, label: str = LABEL, keep_all: bool = False) -> DataFrame:
    return fraud_counts(df, "card4", label, keep_all=keep_all)


def fraud_by_email_domain(df: DataFrame, column: str = "P_emaildomain", label: str = LABEL) -> DataFrame:
    """domain, count_fraud, count and fraud_rate per mail domain, spelling
    variants together: surrounding white space of any kind is removed and
    letters are lower-cased. Blank domains count as null, which has a row too."""
    name = F.lower(F.regexp_replace(q(column), r"(?U)^\s+|\s+$", ""))
    domains = df.select(F.nullif(name, F.lit("")).alias("domain"), q(label))
    return fraud_counts(domains, "domain", label, keep_all=True)


def _level_counts(df: DataFrame, cols: Sequence[str], label: str, positive: int) -> DataFrame:
    """(column, level, count_fraud, count) for several columns in one shuffle:
    the columns are unpivoted next to the label and grouped together."""
    structs = [F.struct(F.col(q(c)).alias("level")).alias(c) for c in cols]
    long = df.select(F.col(q(label)).alias("__label"), *structs).unpivot(
        ["__label"], list(cols), "column", "v"
    )
    return long.groupBy("column", F.col("v.level").alias("level")).agg(
        F.count_if(F.col("__label") == F.lit(positive)).cast("long").alias("count_fraud"),
        F.count(F.lit(1)).cast("long").alias("count"),
    )


def fraud_by_category_report(
    df: DataFrame, dims: Sequence[str] = ("ProductCD", "card4"), label: str = LABEL, positive: int = 1
) -> DataFrame:
    """dimension, level, count_fraud, count, fraud_rate for each dimension;
    null levels and levels without fraud are left out."""
    agg = _level_counts(df, dims, label, positive)
    agg = agg.where(F.col("level").isNotNull() & (F.col("count_fraud") > 0))
    return agg.select(
        F.col("column").alias("dimension"),
        "level",
        "count_fraud",
        "count",
        (F.col("count_fraud").cast("double") / F.col("count").cast("double")).alias("fraud_rate"),
    )


def fraud_rates_all_categoricals(df: DataFrame, label: str = LABEL, positive: int = 1) -> DataFrame:
    """Fraud counts and rates for every level of every string column, null
    and fraud-free levels included; per column the counts sum to the rows."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column string, level string, count_fraud bigint, count bigint, fraud_rate double"
        )
    agg = _level_counts(df, cols, label, positive)
    return agg.select(
        "column",
        "level",
        "count_fraud",
        "count",
        (F.col("count_fraud").cast("double") / F.col("count").cast("double")).alias("fraud_rate"),
    )
