"""Categorical encoding and feature assembly with Spark ML.

Levels of every string column are counted in one shuffle (the columns are
unpivoted and grouped together) and ranked by descending frequency, ties by
ascending text in code-point order. The ranked labels then build a
``StringIndexerModel`` directly, so fitting the indexers costs one job for
all columns instead of one per column. One-hot vectors drop the last level,
which therefore encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import is_numeric, q
from txnrisk.operators.profile import string_columns
from txnrisk.sources.tables import KEY, LABEL

INDEX_SUFFIX = "_index"
VECTOR_SUFFIX = "classVec"


def index_col(c: str) -> str:
    return c + INDEX_SUFFIX


def vector_col(c: str) -> str:
    return c + VECTOR_SUFFIX


def level_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column, level, frequency, index for the non-null levels of ``cols``.

    The window that ranks the levels is partitioned by column, so each
    column's distinct levels (not its rows) are sorted in one task.
    """
    structs = [F.struct(F.col(q(c)).alias("level")).alias(c) for c in cols]
    long = df.select(*structs).unpivot([], list(cols), "column", "v").select(
        "column", F.col("v.level").alias("level")
    )
    freq = long.where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.count(F.lit(1)).cast("long").alias("frequency")
    )
    w = Window.partitionBy("column").orderBy(F.col("frequency").desc(), F.col("level").asc())
    return freq.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def fit_indexers(df: DataFrame, cols: Sequence[str], handle_invalid: str = "error") -> list[StringIndexerModel]:
    """One ``StringIndexerModel`` per column, all fitted from a single
    :func:`level_table` job (labels in index order).

    ``handle_invalid='keep'`` maps unseen levels and nulls to an extra index,
    which the one-hot encoder then encodes as all zeros.
    """
    cols = list(cols)
    rows = level_table(df, cols).select("column", "level", "index").collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in rows:
        by_col[r["column"]].append((r["index"], r["level"]))
    return [
        StringIndexerModel.from_labels(
            [lvl for _, lvl in sorted(by_col[c])],
            inputCol=c,
            outputCol=index_col(c),
            handleInvalid=handle_invalid,
        )
        for c in cols
    ]


def fit_encoder(df: DataFrame, cols: Sequence[str] | None = None, handle_invalid: str = "error") -> PipelineModel:
    """Index and one-hot encode ``cols`` (every string column by default):
    adds ``<c>_index`` and ``<c>classVec``, keeping the originals."""
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        return PipelineModel(stages=[])
    indexers = fit_indexers(df, cols, handle_invalid)
    # Without its last level, a column of one level has an empty vector, which
    # the encoder refuses to make.
    constant = [i.getInputCol() for i in indexers if len(i.labels) < 2 and handle_invalid == "error"]
    empty = [VectorAssembler(inputCols=[], outputCol=vector_col(c)) for c in constant]
    varied = [c for c in cols if c not in constant]
    if not varied:
        return PipelineModel(stages=[*indexers, *empty])
    encoder = OneHotEncoder(
        inputCols=[index_col(c) for c in varied],
        outputCols=[vector_col(c) for c in varied],
        dropLast=True,
        handleInvalid="error",
    )
    # The encoder reads the level counts from the indexers' column metadata,
    # so fitting it runs no job.
    enc_model = encoder.fit(PipelineModel(stages=list(indexers)).transform(df.limit(0)))
    return PipelineModel(stages=[*indexers, enc_model, *empty])


def encode_categoricals(
    df: DataFrame, cols: Sequence[str] | None = None, handle_invalid: str = "error"
) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoders on ``df`` and return them with the encoded table."""
    model = fit_encoder(df, cols, handle_invalid)
    return model, model.transform(df)


def encoding_report(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """column, level, frequency, index, width (levels - 1) and slot (the hot
    position, null for the last level) of each fitted encoding."""
    cols = list(cols) if cols is not None else string_columns(df)
    levels = level_table(df, cols)
    k = F.count(F.lit(1)).over(Window.partitionBy("column"))
    out = levels.withColumn("width", (k - 1).cast("int"))
    return out.select(
        "column", "level", "frequency", "index", "width",
        F.when(F.col("index") < F.col("width"), F.col("index")).cast("int").alias("slot"),
    )


def string_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column, level, frequency, index for each listed column."""
    return level_table(df, cols)


def one_hot_positions(df: DataFrame, cols: Sequence[str], key: str = KEY) -> DataFrame:
    """key, column, width, hot for every row and listed column with a value:
    the row's one-hot vector of width k-1 given by its hot position, null for
    the last level (all zeros). Rows are matched to their level's index by an
    equi-join on (column, level) with the level table, which holds one row
    per distinct level."""
    cols = list(cols)
    levels = encoding_report(df, cols).select("column", "level", "width", "slot")
    structs = [F.struct(F.col(q(c)).alias("level")).alias(c) for c in cols]
    long = df.select(key, *structs).unpivot([key], cols, "column", "v").select(
        key, "column", F.col("v.level").alias("level")
    )
    long = long.where(F.col("level").isNotNull())
    return long.join(levels, ["column", "level"]).select(
        key, "column", "width", F.col("slot").alias("hot")
    )


def select_features(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[tuple[str, str]]:
    """Predictors of an encoded clean table: (name, kind) for every numeric
    column other than the key and the label in table order, then the one-hot
    vector of every string column in table order. Raw strings and their
    indexes are left out."""
    strings = string_columns(df)
    derived = {index_col(c) for c in strings} | {vector_col(c) for c in strings}
    numeric = [
        (f.name, "numeric")
        for f in df.schema.fields
        if is_numeric(f.dataType) and f.name not in (key, label) and f.name not in derived
    ]
    return numeric + [(vector_col(c), "onehot") for c in strings]


def reduced_features(features: Sequence[tuple[str, str]], exclude_prefix: str = "V") -> list[tuple[str, str]]:
    """The predictor list without names starting with ``exclude_prefix``."""
    return [(n, k) for n, k in features if not n.startswith(exclude_prefix)]


def feature_table(spark, features: Sequence[tuple[str, str]]) -> DataFrame:
    """feature, position (1-based), kind."""
    return spark.createDataFrame(
        [(n, i, k) for i, (n, k) in enumerate(features, start=1)],
        "feature string, position int, kind string",
    )


def assembler(features: Sequence[str], handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid=handle_invalid)


def assemble_features(
    df: DataFrame, features: Sequence[str], label: str = LABEL, key: str = KEY
) -> DataFrame:
    """key, label (as double) and one feature vector of the listed columns in order."""
    out = assembler(features).transform(df)
    return out.select(key, F.col(q(label)).cast("double").alias("label"), "features")
