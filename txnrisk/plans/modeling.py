"""Model preparation, training, tuning and held-out evaluation jobs.

Model input follows the project's preparation: the merged table is cleaned
(columns at least 95% present, complete rows), every string column is
indexed and one-hot encoded with encoders fitted on all clean rows, and the
rows are split 70/30 by a hash of the key. The encoded rows are written once,
partitioned by part, so every search and fit starts from columnar files
instead of recomputing the join and the profile.

Several jobs can share one preparation: ``prepare_input`` writes it to a folder,
and each training job takes that folder as ``prepared``. Without it, a job
prepares its own input from the stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import features as feat
from txnrisk.operators import metrics, models, profile, relational, sampling, tuning
from txnrisk.plans.exploration import clean, merged
from txnrisk.session import run_dir
from txnrisk.sources.staging import stage_table, write_table
from txnrisk.sources.tables import IDENTITIES, KEY, LABEL, TRANSACTIONS


#: The column that the encoded rows are partitioned by.
PART = "_part"


@dataclass
class ModelInput:
    train: DataFrame
    test: DataFrame
    features: list[tuple[str, str]]
    out: str

    @property
    def predictors(self) -> list[str]:
        return [n for n, _ in self.features]


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def write_input(m: DataFrame, out: str) -> None:
    """Clean and encode the merged rows ``m`` and write them below ``out``
    with the fitted encoders."""
    rows, _ = profile.clean_table(m)
    encoder, encoded = feat.encode_categoricals(rows)
    encoder.write().save(f"{out}/encoder")
    write_table(encoded.withColumn(PART, sampling.split_part()), f"{out}/encoded", partition_by=[PART])


def prepare_input(spark: SparkSession, data_dir: str, out: str) -> str:
    """Merge, clean, encode and split the stored tables into the new folder
    ``out``, for use by any number of training jobs."""
    write_input(stage_table(merged(spark, data_dir), f"{out}/merged"), out)
    return out


def prepare(spark: SparkSession, data_dir: str, job: str, prepared: str | None = None) -> ModelInput:
    """The model input in the folder ``prepared``, or one made for this run.
    What the job writes goes to a new run folder either way."""
    out = run_dir(spark, job)
    encoded = spark.read.parquet(f"{prepared or prepare_input(spark, data_dir, out)}/encoded")
    train, test = (encoded.where(F.col(PART) == part).drop(PART) for part in ("train", "test"))
    return ModelInput(train, test, feat.select_features(train), out)


# -------------------------------------------------------------- preparation


def encode_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds of the encoded training and test tables."""
    mi = prepare(spark, data_dir, "encode_and_split")
    parts = mi.train.withColumn("part", F.lit("train")).unionByName(mi.test.withColumn("part", F.lit("test")))
    return parts.groupBy("part").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("n_fraud"),
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted encoding of every string column of the clean table; the
    encoders are kept and the encoded table is written beside them."""
    out = run_dir(spark, "encode_categoricals")
    c = stage_table(clean(spark, data_dir), f"{out}/clean")
    encoder, encoded = feat.encode_categoricals(c)
    encoder.write().save(f"{out}/encoder")
    write_table(encoded, f"{out}/encoded")
    return feat.encoding_report(c)


def _predictors(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """The clean table's predictors. Their names follow from its columns, so
    nothing is encoded and no level counted."""
    pruned, _ = profile.prune_sparse_columns(merged(spark, data_dir))
    return feat.select_features(pruned)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictor list of the encoded clean table."""
    return feat.feature_table(spark, _predictors(spark, data_dir))


def reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictor list without the engineered V columns."""
    return feat.feature_table(spark, feat.reduced_features(_predictors(spark, data_dir)))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    from txnrisk.sources import tables

    txn = relational.dedupe(tables.transactions(spark, data_dir).select(KEY))
    return sampling.with_part(txn)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    from txnrisk.sources import tables

    txn = relational.dedupe(tables.transactions(spark, data_dir).select(KEY))
    train, _ = sampling.split(txn)
    return sampling.assign_folds(train)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    from txnrisk.sources import tables

    txn = relational.dedupe(tables.transactions(spark, data_dir))
    return feat.string_index(txn, ["ProductCD", "card4", "card6", "P_emaildomain"])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    from txnrisk.sources import tables

    txn = relational.dedupe(tables.transactions(spark, data_dir))
    return feat.one_hot_positions(txn, ["ProductCD", "card6"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TransactionID, label and [TransactionAMT, C1, C2, V11, one-hot ProductCD]."""
    from pyspark.ml.functions import vector_to_array

    from txnrisk.sources import tables

    cols = ["TransactionAMT", "C1", "C2", "V11", "ProductCD"]
    txn = relational.dedupe(tables.transactions(spark, data_dir))
    rows = profile.drop_incomplete_rows(txn.select(KEY, LABEL, *cols), cols)
    _, encoded = feat.encode_categoricals(rows, ["ProductCD"])
    assembled = feat.assemble_features(encoded, ["TransactionAMT", "C1", "C2", "V11", feat.vector_col("ProductCD")])
    return assembled.select(KEY, "label", vector_to_array("features").alias("features"))


# --------------------------------------------------------------- single fits


def _fit_and_score(spark: SparkSession, data_dir: str, prepared: str | None, job: str, classifier) -> DataFrame:
    mi = prepare(spark, data_dir, job, prepared)
    model = models.fit(with_label(mi.train), mi.predictors, classifier)
    return models.score(model, with_label(mi.test))


def fit_logistic(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    return _fit_and_score(spark, data_dir, prepared, "fit_logistic", models.logistic(regParam=0.01, elasticNetParam=0.0, maxIter=15))


def fit_tree(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    return _fit_and_score(spark, data_dir, prepared, "fit_tree", models.tree(maxDepth=5, maxBins=135))


def fit_gbt(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    return _fit_and_score(spark, data_dir, prepared, "fit_gbt", models.boosted(maxDepth=5, maxBins=200, maxIter=20))


# ------------------------------------------------------------------ searches


def _search(mi: ModelInput, candidates, predictors=None) -> tuning.SearchResult:
    train = sampling.assign_folds(with_label(mi.train))
    return tuning.cross_validate(train, list(predictors or mi.predictors), candidates)


def _write_search(spark: SparkSession, mi: ModelInput, result: tuning.SearchResult, name: str) -> DataFrame:
    summary = result.summary(spark)
    write_table(summary, f"{mi.out}/{name}_results")
    write_table(result.per_fold(spark), f"{mi.out}/{name}_folds")
    models.save_model(result.best_model, f"{mi.out}/{name}_best_model")
    return spark.read.parquet(f"{mi.out}/{name}_results")


def tune_mixed(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """12 logistic and 2 tree candidates by 4-fold ROC area; best refitted and saved."""
    mi = prepare(spark, data_dir, "tune_mixed", prepared)
    return _write_search(spark, mi, _search(mi, tuning.mixed_candidates()), "mixed")


def tune_gbt(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """8 boosted-tree candidates by 4-fold ROC area; best refitted and saved."""
    mi = prepare(spark, data_dir, "tune_gbt", prepared)
    return _write_search(spark, mi, _search(mi, tuning.gbt_candidates()), "gbt")


def tune_reduced_tree(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """Two trees on the predictors without the engineered V columns."""
    mi = prepare(spark, data_dir, "tune_reduced_tree", prepared)
    reduced = [n for n, _ in feat.reduced_features(mi.features)]
    return _write_search(spark, mi, _search(mi, tuning.tree_candidates(), reduced), "reduced_tree")


def cv_results(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """Per-fold ROC areas of every mixed-search candidate, written as a table."""
    mi = prepare(spark, data_dir, "cv_results", prepared)
    result = _search(mi, tuning.mixed_candidates())
    write_table(result.per_fold(spark), f"{mi.out}/cv_results")
    return spark.read.parquet(f"{mi.out}/cv_results")


def best_worst(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    mi = prepare(spark, data_dir, "best_worst", prepared)
    summary = _search(mi, tuning.mixed_candidates()).summary(spark)
    return tuning.best_worst(summary)


def score(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """Held-out scores from the saved best model of the mixed search."""
    mi = prepare(spark, data_dir, "score", prepared)
    result = _search(mi, tuning.mixed_candidates())
    path = models.save_model(result.best_model, f"{mi.out}/best_model")
    return models.score(models.load_model(path), with_label(mi.test))


def persist_model(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """Save the best mixed-search model, reload it and score the test rows
    with both copies side by side."""
    mi = prepare(spark, data_dir, "persist_model", prepared)
    result = _search(mi, tuning.mixed_candidates())
    path = models.save_model(result.best_model, f"{mi.out}/best_model")
    test = with_label(mi.test)
    mem = models.score(result.best_model, test, keep=[KEY])
    loaded = models.score(models.load_model(path), test, keep=[KEY]).select(
        KEY,
        F.col("probability").alias("probability_reloaded"),
        F.col("prediction").alias("prediction_reloaded"),
    )
    return mem.join(loaded, KEY)


def _holdout_report(scored: DataFrame) -> DataFrame:
    """Hard-label metrics of the held-out predictions and the ROC area of
    their probabilities, as one row."""
    cc = metrics.confusion_counts(scored)
    roc_h, pr_h = metrics.hard_label_area_columns()
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))

    def div0(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    hard = cc.select(
        roc_h.alias("auc_roc_hard"),
        pr_h.alias("auc_pr_hard"),
        F.try_divide((tp + tn).cast("double"), rows.cast("double")).alias("accuracy"),
        div0(tp, tp + fp).alias("precision_1"),
        div0(tp, tp + fn).alias("recall_1"),
        div0(tn, tn + fn).alias("precision_0"),
        div0(tn, tn + fp).alias("recall_0"),
    )
    auc = metrics.area_under_roc(scored.withColumn("score", F.col("probability")))
    from txnrisk.sources.staging import combine_scalars

    return combine_scalars(hard, auc)


def _train_and_evaluate(spark: SparkSession, data_dir: str, prepared: str | None, job: str, candidates, misclassified: bool) -> DataFrame:
    mi = prepare(spark, data_dir, job, prepared)
    result = _search(mi, candidates)
    _write_search(spark, mi, result, "search")
    model = models.load_model(f"{mi.out}/search_best_model")
    preds = models.score(model, with_label(mi.test))
    write_table(preds, f"{mi.out}/test_predictions")
    preds = spark.read.parquet(f"{mi.out}/test_predictions")
    if misclassified:
        write_table(metrics.misclassified(preds), f"{mi.out}/misclassified")
    report = _holdout_report(preds)
    return report.select(
        F.lit(result.best.number).cast("int").alias("best_candidate"),
        "auc_roc_hard", "auc_pr_hard", "accuracy", "precision_1", "recall_1", "precision_0", "recall_0",
        "auc_roc",
    )


def train_and_evaluate_mixed(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    return _train_and_evaluate(spark, data_dir, prepared, "train_and_evaluate_mixed", tuning.mixed_candidates(), True)


def train_and_evaluate_boosted(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    return _train_and_evaluate(spark, data_dir, prepared, "train_and_evaluate_boosted", tuning.gbt_candidates(), False)


def train_fraud_model_from_raw(spark: SparkSession, data_dir: str, prepared: str | None = None) -> DataFrame:
    """From the raw tables to a saved fraud model and its held-out report:
    both searches, the winner by mean cross-validated ROC area (the mixed
    search on a tie), one report row per family winner and the overall one."""
    mi = prepare(spark, data_dir, "train_fraud_model_from_raw", prepared)
    mixed = _search(mi, tuning.mixed_candidates())
    gbt = _search(mi, tuning.gbt_candidates())
    _write_search(spark, mi, mixed, "mixed")
    _write_search(spark, mi, gbt, "gbt")
    test = with_label(mi.test)
    rows = []
    for name, res in (("mixed", mixed), ("gbt", gbt)):
        mean, _ = res.mean_std(res.best.number)
        preds = models.score(res.best_model, test)
        rep = _holdout_report(preds).select(
            F.lit(name).alias("model"), F.lit(mean).cast("double").alias("mean_auc"),
            "auc_roc", "accuracy", "precision_1", "recall_1",
        )
        rows.append((name, mean, rep))
    m_mean, g_mean = rows[0][1], rows[1][1]
    overall = rows[1] if (g_mean is not None and (m_mean is None or g_mean > m_mean)) else rows[0]
    winner = gbt if overall[0] == "gbt" else mixed
    models.save_model(winner.best_model, f"{mi.out}/fraud_model")
    report = rows[0][2].unionByName(rows[1][2]).unionByName(overall[2].withColumn("model", F.lit("overall")))
    write_table(report, f"{mi.out}/report")
    return spark.read.parquet(f"{mi.out}/report")
