import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from txnrisk.operators import metrics

SCHEMA = "label double, score double, prediction double"


def _matrix(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


@pytest.mark.parametrize(
    "cells, expected",
    [
        ((814, 140, 2316, 36711), dict(auc_pr=0.5665381879629106, auc_roc=0.6281324074853549,
                                       accuracy=0.9385708211400415, precision_1=0.8532494758909853,
                                       recall_1=0.2600638977635783)),
        ((1720, 278, 1410, 36573), dict(auc_pr=0.6845942664565936, auc_roc=0.7709884368993762,
                                        accuracy=0.9577799454741002, precision_1=0.8608608608608609,
                                        recall_1=0.549520766773163)),
    ],
)
def test_golden_confusion_matrices(spark, cells, expected):
    pred = _matrix(spark, *cells)
    areas = metrics.hard_label_areas(pred).collect()[0]
    acc = metrics.accuracy(pred).collect()[0]["accuracy"]
    pr = {r["class"]: r for r in metrics.class_precision_recall(pred).collect()}
    assert math.isclose(areas["auc_pr"], expected["auc_pr"], rel_tol=1e-12)
    assert math.isclose(areas["auc_roc"], expected["auc_roc"], rel_tol=1e-12)
    assert math.isclose(acc, expected["accuracy"], rel_tol=1e-12)
    assert math.isclose(pr[1.0]["precision"], expected["precision_1"], rel_tol=1e-12)
    assert math.isclose(pr[1.0]["recall"], expected["recall_1"], rel_tol=1e-12)
    wr = metrics.weighted_recall(pred).collect()[0]["weighted_recall"]
    assert math.isclose(wr, acc, rel_tol=1e-12)
    cm = metrics.confusion_matrix(pred).collect()
    assert sum(r["n"] for r in cm) == sum(cells) and len(cm) == 4


def _scored(spark, n=3000, seed=7, digits=2):
    import random

    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        y = 1.0 if rnd.random() < 0.1 else 0.0
        s = round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * y, 0.2))), digits)
        rows.append((y, s, 1.0 if s > 0.5 else 0.0))
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_areas_match_mllib_without_bins(spark):
    df = _scored(spark)
    got = metrics.curve_areas(df).collect()[0]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert math.isclose(got["auc_roc"], ev.evaluate(df), rel_tol=1e-9)
    assert math.isclose(got["auc_pr"], ev.setMetricName("areaUnderPR").evaluate(df), rel_tol=1e-9)


def test_two_level_running_totals_match_a_single_window(spark):
    from pyspark.sql import Window

    df = _scored(spark).withColumn("g", (F.rand(3) * 3).cast("int"))
    pts = metrics.curve_points(df, ["g"], buckets=5)
    w = Window.partitionBy("g").orderBy(F.col("score").desc())
    ref = df.groupBy("g", "score").agg(F.count_if(F.col("label") == 1).alias("p")).withColumn("tp", F.sum("p").over(w))
    a = sorted((r["g"], r["score"], r["tp"]) for r in pts.collect())
    b = sorted((r["g"], r["score"], r["tp"]) for r in ref.collect())
    assert a == b


def test_binned_areas_close_to_exact(spark):
    df = _scored(spark, n=20000, digits=12)
    exact = metrics.curve_areas(df).collect()[0]
    binned = metrics.binned_curve_areas(df, num_bins=1000).collect()[0]
    assert abs(binned["auc_roc"] - exact["auc_roc"]) <= 0.02 * exact["auc_roc"]
    assert abs(binned["auc_pr"] - exact["auc_pr"]) <= 0.02 * exact["auc_pr"]


def test_binned_areas_are_exact_for_few_scores_with_a_rare_top_one(spark):
    rows = [(1.0, 0.99, 1.0)] * 2 + [(float(i % 9 == 0), (i % 14) / 20, 0.0) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact, binned = metrics.curve_areas(df).first(), metrics.binned_curve_areas(df).first()
    assert math.isclose(binned["auc_roc"], exact["auc_roc"], rel_tol=1e-9)
    assert math.isclose(binned["auc_pr"], exact["auc_pr"], rel_tol=1e-9)


def test_degenerate_score_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in metrics.curve_areas(empty).collect()] == [(None, None)]
    one_class = spark.createDataFrame([(0.0, 0.3, 0.0), (0.0, 0.7, 1.0)], SCHEMA)
    r = metrics.curve_areas(one_class).collect()[0]
    assert r["auc_roc"] is None and r["auc_pr"] is None
    h = metrics.hard_label_areas(one_class).collect()[0]
    assert h["auc_roc"] is None
    tied = spark.createDataFrame([(1.0, 0.5, 0.0), (0.0, 0.5, 0.0), (0.0, 0.5, 0.0)], SCHEMA)
    assert metrics.curve_areas(tied).collect()[0]["auc_roc"] == 0.5
    pr = {r["class"]: r for r in metrics.class_precision_recall(tied).collect()}
    assert pr[1.0]["precision"] == 0.0 and pr[1.0]["recall"] == 0.0


def test_roc_curve_ends_at_one(spark):
    df = _scored(spark)
    pts = sorted(metrics.roc_curve(df).collect(), key=lambda r: -r["threshold"])
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    assert all(a["tpr"] <= b["tpr"] and a["fpr"] <= b["fpr"] for a, b in zip(pts, pts[1:]))
