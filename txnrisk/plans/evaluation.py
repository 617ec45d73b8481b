"""Jobs that evaluate stored model scores against the fraud labels.

The scored table pairs each model's score and hard prediction with the label
of the scored transaction: repeated scoring rows and repeated transactions
are removed first, rows without a labelled transaction are dropped, and the
label becomes a double. Every metric is computed per ``model_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import metrics, relational
from txnrisk.sources import tables
from txnrisk.sources.tables import KEY, LABEL

BY = ["model_name"]


def scored_pairs(spark: SparkSession, data_dir: str, require: str = "score") -> DataFrame:
    """model_name, TransactionID, label, score, prediction for scoring rows
    with a non-null ``require`` column."""
    scores = tables.model_scores(spark, data_dir).dropDuplicates([KEY, "model_name"])
    scores = scores.where(F.col(require).isNotNull())
    labels = relational.dedupe(tables.transactions(spark, data_dir).select(KEY, LABEL))
    return scores.join(labels, KEY).select(
        "model_name",
        KEY,
        F.col(LABEL).cast("double").alias("label"),
        "score",
        "prediction",
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_under_roc(scored_pairs(spark, data_dir), BY)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_under_pr(scored_pairs(spark, data_dir), BY)


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_curve_areas(scored_pairs(spark, data_dir), BY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_pairs(spark, data_dir), BY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(scored_pairs(spark, data_dir), BY)


def hard_label_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hard_label_areas(scored_pairs(spark, data_dir, "prediction"), BY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored_pairs(spark, data_dir, "prediction"), BY)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(scored_pairs(spark, data_dir, "prediction"), BY)


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_precision_recall(scored_pairs(spark, data_dir, "prediction"), BY)


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_recall(scored_pairs(spark, data_dir, "prediction"), BY)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compare_models(scored_pairs(spark, data_dir), BY)


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    wrong = metrics.misclassified(scored_pairs(spark, data_dir, "prediction"))
    return wrong.select("model_name", KEY, "label", "score", "prediction")
