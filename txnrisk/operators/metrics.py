"""Evaluation metrics over scored tables, computed as Spark aggregates.

Every metric takes a DataFrame with a ``label`` column (0.0/1.0), a ``score``
column (higher means more likely fraud) or a ``prediction`` column (0.0/1.0),
and optional grouping columns (``by``, one evaluation per group, for example
per model). No row passes through Python and nothing is collected.

Hard-label metrics reduce each group to its four confusion counts in one
aggregate. Score-based curves need running totals in descending score order;
a window over a whole group would put the group in one task, so the running
totals are computed in two levels instead (see :func:`curve_points`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "label"
SCORE = "score"
PREDICTION = "prediction"

# Score buckets per group for the two-level running totals; each bucket holds
# roughly 1/CURVE_BUCKETS of the group's distinct scores.
CURVE_BUCKETS = 256
# Join keys over which the scores of one group are spread.
_SALTS = 64


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _div0(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0 (as MLlib reports undefined precision and recall)."""
    return F.coalesce(_div(a, b), F.lit(0.0))


# ------------------------------------------------------------ hard labels


def confusion_counts(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: tp, fp, fn, tn and rows (rows with a prediction)."""
    lab, prd = F.col(LABEL), F.col(PREDICTION)
    agg = [
        F.count_if((lab == 1.0) & (prd == 1.0)).alias("tp"),
        F.count_if((lab == 0.0) & (prd == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (prd == 0.0)).alias("fn"),
        F.count_if((lab == 0.0) & (prd == 0.0)).alias("tn"),
    ]
    grouped = pred.groupBy(*by).agg(*agg) if by else pred.agg(*agg)
    cols = [F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]
    out = grouped.select(*by, *cols)
    return out.withColumn("rows", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))


def confusion_matrix(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """by..., label, prediction, n for the four (label, prediction) pairs,
    zero counts included; rows are actual classes, ascending."""
    cc = confusion_counts(pred, by)
    cells = F.array(
        F.struct(F.lit(0.0).alias(LABEL), F.lit(0.0).alias(PREDICTION), F.col("tn").alias("n")),
        F.struct(F.lit(0.0).alias(LABEL), F.lit(1.0).alias(PREDICTION), F.col("fp").alias("n")),
        F.struct(F.lit(1.0).alias(LABEL), F.lit(0.0).alias(PREDICTION), F.col("fn").alias("n")),
        F.struct(F.lit(1.0).alias(LABEL), F.lit(1.0).alias(PREDICTION), F.col("tp").alias("n")),
    )
    return cc.select(*by, F.inline(cells))


def _accuracy() -> Column:
    return _div(F.col("tp") + F.col("tn"), F.col("rows"))


def accuracy(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(TP + TN) / rows per group."""
    return confusion_counts(pred, by).select(*by, _accuracy().alias("accuracy"))


def class_precision_recall(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall of class 0.0 and class 1.0 per group; 0 when undefined."""
    cc = confusion_counts(pred, by)
    per_class = F.array(
        F.struct(
            F.lit(0.0).alias("class"),
            _div0(F.col("tn"), F.col("tn") + F.col("fn")).alias("precision"),
            _div0(F.col("tn"), F.col("tn") + F.col("fp")).alias("recall"),
        ),
        F.struct(
            F.lit(1.0).alias("class"),
            _div0(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
            _div0(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ),
    )
    return cc.select(*by, F.inline(per_class))


def weighted_recall(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Recall of each class weighted by its share of rows (equal to accuracy)."""
    cc = confusion_counts(pred, by)
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    wr = _div0(pos, F.col("rows")) * _div0(F.col("tp"), pos) + _div0(neg, F.col("rows")) * _div0(F.col("tn"), neg)
    return cc.select(*by, wr.alias("weighted_recall"))


def hard_label_area_columns() -> tuple[Column, Column]:
    """(auc_roc, auc_pr) of the single operating point given by 0/1
    predictions, from the confusion counts tp, fp, fn, tn and rows.

    ROC area = (recall + specificity) / 2. PR area is the trapezoid from
    (0, precision) to (recall, precision) to (1, fraud share): r*q + (1-r)(q+pi)/2,
    or the fraud share when nothing is predicted positive. Null when a class
    is missing from the labels.
    """
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    pos, neg = tp + fn, tn + fp
    both = (pos > 0) & (neg > 0)
    r = _div(tp, pos)
    spec = _div(tn, neg)
    pi = _div(pos, rows)
    qv = _div(tp, tp + fp)
    pr = F.when(tp + fp == 0, pi).otherwise(r * qv + (F.lit(1.0) - r) * (qv + pi) / F.lit(2.0))
    return F.when(both, (r + spec) / F.lit(2.0)), F.when(both, pr)


def hard_label_areas(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cc = confusion_counts(pred, by)
    roc, pr = hard_label_area_columns()
    return cc.select(*by, roc.alias("auc_roc"), pr.alias("auc_pr"))


def misclassified(pred: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Rows whose prediction differs from the label."""
    return pred.where(F.col(label) != F.col(prediction))


# ------------------------------------------------------------------ curves


def distinct_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """by..., score, p and n: positives and negatives at each distinct score."""
    lab = F.col(LABEL)
    return scored.groupBy(*by, SCORE).agg(
        F.count_if(lab == 1.0).cast("long").alias("p"),
        F.count_if(lab == 0.0).cast("long").alias("n"),
    )


def _in_score_ranges(pts: DataFrame, by: Sequence[str], ranges: int, name: str) -> DataFrame:
    """Number the score ranges of each group from 0 for the highest scores.

    The ranges are cut at approximate quantiles of the distinct scores, a
    bounded array per group. The arrays are copied over ``_SALTS`` join keys,
    so that a group with most of the scores is not joined in one task.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = pts.groupBy(*by).agg(F.percentile_approx(SCORE, fractions, 10 * ranges).alias("__bounds"))
    bounds = bounds.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = pts.withColumn("__salt", F.pmod(F.xxhash64(SCORE), F.lit(_SALTS)).cast("int"))
    # Binary search for the number of boundaries that the score reaches.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(ranges.bit_length()))])
    reached = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: at + F.when(F.get("__bounds", at + step - 1) <= F.col(SCORE), step).otherwise(0),
    )
    joined = salted.join(bounds, [*by, "__salt"])
    return joined.withColumn(name, F.size("__bounds") - reached).drop("__bounds", "__salt")


def curve_points(scored: DataFrame, by: Sequence[str] = (), buckets: int = CURVE_BUCKETS) -> DataFrame:
    """One row per group and distinct score, in no particular order, with
    p and n (positives and negatives at that score), tp and fp (positives
    and negatives scored at least that high) and the group totals n_pos and n_neg.

    The running totals are exact and never gather a group into one task:

    1. rows are reduced to distinct scores (partial aggregation first);
    2. the distinct scores of each group are cut into ``buckets`` ranges at
       approximate quantiles (a bounded array per group), so equal scores
       share a bucket and buckets are of similar size;
    3. bucket totals give each bucket's offset through a small window over at
       most ``buckets`` rows per group;
    4. the running total inside each bucket is a window partitioned by
       (group, bucket), then the offset is added.
    """
    by, scored = _grouped(scored, by)
    return running_counts(distinct_scores(scored, by), by, buckets)


def running_counts(points: DataFrame, by: Sequence[str], buckets: int = CURVE_BUCKETS) -> DataFrame:
    """:func:`curve_points` of rows already counted: ``points`` has by...,
    score, p and n, each score of a group once."""
    with_b = _in_score_ranges(points, by, buckets, "__bucket")

    tot = with_b.groupBy(*by, "__bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    wg = Window.partitionBy(*by)
    wo = wg.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(
        *by,
        "__bucket",
        F.coalesce(F.sum("bp").over(wo), F.lit(0)).alias("op"),
        F.coalesce(F.sum("bn").over(wo), F.lit(0)).alias("on"),
        F.sum("bp").over(wg).alias("n_pos"),
        F.sum("bn").over(wg).alias("n_neg"),
    )
    wi = Window.partitionBy(*by, "__bucket").orderBy(F.col(SCORE).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = with_b.select(
        *by, "__bucket", SCORE, "p", "n",
        F.sum("p").over(wi).alias("rp"),
        F.sum("n").over(wi).alias("rn"),
    )
    out = running.join(offsets, [*by, "__bucket"])
    keep = [c for c in by if c != _ALL]
    return out.select(
        *keep,
        SCORE,
        "p",
        "n",
        (F.col("op") + F.col("rp")).cast("long").alias("tp"),
        (F.col("on") + F.col("rn")).cast("long").alias("fp"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """by..., threshold, fpr, tpr: one point per distinct score."""
    pts = curve_points(scored, by)
    return pts.select(
        *by,
        F.col(SCORE).alias("threshold"),
        _div(F.col("fp"), F.col("n_neg")).alias("fpr"),
        _div(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )


def pr_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """by..., threshold, recall, precision: one point per distinct score."""
    pts = curve_points(scored, by)
    return pts.select(
        *by,
        F.col(SCORE).alias("threshold"),
        _div(F.col("tp"), F.col("n_pos")).alias("recall"),
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Grouping columns for a possibly ungrouped evaluation: a constant group
    stands in when ``by`` is empty and is dropped again by the callers."""
    by = list(by)
    if by:
        return by, df
    return [_ALL], df.withColumn(_ALL, F.lit(0))


_ALL = "__all"


def _area_terms(pts: DataFrame, by: Sequence[str]) -> DataFrame:
    p, n, tp, fp = (F.col(c) for c in ("p", "n", "tp", "fp"))
    prec = _div(tp, tp + fp)
    prev_tp, prev_fp = tp - p, fp - n
    # the previous point's precision; the highest score reuses its own
    prec_prev = F.when(prev_tp + prev_fp == 0, prec).otherwise(_div(prev_tp, prev_tp + prev_fp))
    return pts.select(
        *by,
        "n_pos",
        "n_neg",
        (n.cast("double") * ((tp - p).cast("double") + p.cast("double") / 2.0)).alias("roc_term"),
        (p.cast("double") * (prec_prev + prec) / 2.0).alias("pr_term"),
    )


def _areas(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return _areas_under(curve_points(scored, by), by)


def _areas_under(points: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    terms = _area_terms(points, by)
    agg = [
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum("roc_term").alias("roc_sum"),
        F.sum("pr_term").alias("pr_sum"),
    ]
    g = terms.groupBy(*by).agg(*agg) if by else terms.agg(*agg)
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    roc = F.when((n_pos > 0) & (n_neg > 0), F.col("roc_sum") / (n_pos.cast("double") * n_neg.cast("double")))
    pr = F.when(n_pos > 0, F.col("pr_sum") / n_pos.cast("double"))
    return g.select(*by, roc.alias("auc_roc"), pr.alias("auc_pr"))


def area_under_roc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area: the chance a random positive outscores a random
    negative, ties counting half. Null when a class is missing."""
    return _areas(scored, by).select(*by, "auc_roc")


def area_under_roc_of_counts(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`area_under_roc` of the result of :func:`distinct_scores`. The
    curve goes over ``points`` several times, so scores that are expensive to
    work out should be counted and persisted first."""
    return _areas_under(running_counts(points, by), by).select(*by, "auc_roc")


def area_under_pr(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact trapezoid area under precision against recall (not average
    precision). Null when there are no positives."""
    return _areas(scored, by).select(*by, "auc_pr")


def curve_areas(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both exact areas in one plan."""
    return _areas(scored, by)


def binned_curve_areas(scored: DataFrame, by: Sequence[str] = (), num_bins: int = 1000) -> DataFrame:
    """Approximate ROC and PR areas from at most ``num_bins`` bins of adjacent
    distinct scores per group, for score tables whose exact curve would be
    too long. The areas are trapezoids over the bins' cumulative points.

    Each bin holds about as many distinct scores, however many rows have
    them. A rare top score thus keeps its own bin where distinct scores are
    few, and the areas are then exact.
    """
    by, scored = _grouped(scored, by)
    binned = _in_score_ranges(distinct_scores(scored, by), by, num_bins, "__bin")
    bins = binned.groupBy(*by, "__bin").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    # at most num_bins rows per group: a window per group is bounded
    wg = Window.partitionBy(*by)
    wc = wg.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = bins.select(
        *by, "p", "n",
        F.sum("p").over(wc).alias("tp"),
        F.sum("n").over(wc).alias("fp"),
        F.sum("p").over(wg).alias("n_pos"),
        F.sum("n").over(wg).alias("n_neg"),
    )
    terms = _area_terms(pts, by)
    agg = [F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
           F.sum("roc_term").alias("roc_sum"), F.sum("pr_term").alias("pr_sum")]
    g = terms.groupBy(*by).agg(*agg)
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    return g.select(
        *[c for c in by if c != _ALL],
        F.when((n_pos > 0) & (n_neg > 0), F.col("roc_sum") / (n_pos.cast("double") * n_neg.cast("double"))).alias("auc_roc"),
        F.when(n_pos > 0, F.col("pr_sum") / n_pos.cast("double")).alias("auc_pr"),
    )


def compare_models(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group: n_rows, exact score-based areas, hard-label areas,
    accuracy and class-1 precision and recall."""
    by = list(by)
    areas = _areas(scored, by)
    cc = confusion_counts(scored, by)
    roc_h, pr_h = hard_label_area_columns()
    hard = cc.select(
        *by,
        roc_h.alias("auc_roc_hard"),
        pr_h.alias("auc_pr_hard"),
        _accuracy().alias("accuracy"),
        _div0(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_1"),
        _div0(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall_1"),
    )
    n_rows = scored.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return n_rows.join(areas, by).join(hard, by).select(
        *by, "n_rows", "auc_roc", "auc_pr", "auc_roc_hard", "auc_pr_hard", "accuracy", "precision_1", "recall_1"
    )
