"""Classifier pipelines: assemble the predictors, fit, score, save and load.

A fitted model is a ``PipelineModel`` of a ``VectorAssembler`` followed by the
classifier, so it scores any table that carries the predictor columns.
Scoring is a projection of JVM functions over the input — no shuffle — and
returns the fraud probability as a plain double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import q
from txnrisk.operators.features import assembler
from txnrisk.sources.tables import KEY

LABEL_COL = "label"


def logistic(**params) -> LogisticRegression:
    """Elastic-net logistic regression on standardised predictors with an
    intercept and threshold 0.5 (Spark's defaults), no class weights."""
    defaults = dict(regParam=0.01, elasticNetParam=0.0, maxIter=15)
    defaults.update(params)
    return LogisticRegression(featuresCol="features", labelCol=LABEL_COL, **defaults)


def tree(**params) -> DecisionTreeClassifier:
    """Gini decision tree; probability is the leaf's fraud share."""
    defaults = dict(maxDepth=5, maxBins=135, impurity="gini", seed=11)
    defaults.update(params)
    return DecisionTreeClassifier(featuresCol="features", labelCol=LABEL_COL, **defaults)


def boosted(**params) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss and step size 0.1."""
    defaults = dict(maxDepth=5, maxBins=200, maxIter=20, lossType="logistic", stepSize=0.1, seed=11)
    defaults.update(params)
    return GBTClassifier(featuresCol="features", labelCol=LABEL_COL, **defaults)


def classifier_pipeline(features: Sequence[str], classifier, handle_invalid: str = "error") -> Pipeline:
    return Pipeline(stages=[assembler(features, handle_invalid), classifier])


def fit(train: DataFrame, features: Sequence[str], classifier) -> PipelineModel:
    """Fit ``classifier`` on the listed predictors of ``train`` (which has a
    double ``label`` column)."""
    return classifier_pipeline(features, classifier).fit(train)


def fit_logistic(train: DataFrame, features: Sequence[str], **params) -> PipelineModel:
    return fit(train, features, logistic(**params))


def fit_tree(train: DataFrame, features: Sequence[str], **params) -> PipelineModel:
    return fit(train, features, tree(**params))


def fit_gbt(train: DataFrame, features: Sequence[str], **params) -> PipelineModel:
    return fit(train, features, boosted(**params))


def fraud_probability(col: str = "probability") -> Column:
    """The class-1 element of a probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (KEY, LABEL_COL), threshold: float = 0.5) -> DataFrame:
    """keep..., probability (of fraud) and prediction (1.0 above ``threshold``)."""
    out = model.transform(df)
    prob = fraud_probability()
    return out.select(
        *[F.col(q(c)) for c in keep],
        prob.alias("probability"),
    ).withColumn("prediction", F.when(F.col("probability") > threshold, 1.0).otherwise(0.0))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a fitted pipeline; an existing model is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
