from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnrisk.operators import features as feat
from txnrisk.operators import sampling


def _levels(spark):
    rows = [("c",)] * 3 + [("a",)] * 2 + [("b",)] * 2 + [("d",)] + [(None,)]
    return spark.createDataFrame(rows, "g string")


def test_index_by_frequency_then_text(spark):
    lv = {r["level"]: r["index"] for r in feat.string_index(_levels(spark), ["g"]).collect()}
    assert lv == {"c": 0, "a": 1, "b": 2, "d": 3}


def test_one_hot_drops_last_level(spark):
    df = _levels(spark)
    model, enc = feat.encode_categoricals(df.where(F.col("g").isNotNull()))
    vecs = {r["g"]: r["v"] for r in enc.select("g", vector_to_array("gclassVec").alias("v")).collect()}
    assert vecs["c"] == [1.0, 0.0, 0.0] and vecs["d"] == [0.0, 0.0, 0.0]
    report = {r["level"]: (r["width"], r["slot"]) for r in feat.encoding_report(df, ["g"]).collect()}
    assert report == {"c": (3, 0), "a": (3, 1), "b": (3, 2), "d": (3, None)}


def test_unseen_level_encodes_as_zeros_with_keep(spark):
    train = spark.createDataFrame([("x",), ("y",), ("y",)], "g string")
    model = feat.fit_encoder(train, ["g"], handle_invalid="keep")
    new = spark.createDataFrame([("z",), (None,), ("x",)], "g string")
    out = {r["g"]: r["v"] for r in model.transform(new).select("g", vector_to_array("gclassVec").alias("v")).collect()}
    assert out["z"] == [0.0, 0.0] and out[None] == [0.0, 0.0] and out["x"] == [0.0, 1.0]


def test_default_encoder_rejects_unseen_levels(spark):
    import pytest

    train = spark.createDataFrame([("x",), ("y",)], "g string")
    model = feat.fit_encoder(train, ["g"])
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "g string")).collect()


def test_select_and_reduce_features(spark):
    df = spark.createDataFrame(
        [(1, 0, 2.0, 3.0, "A"), (2, 1, 1.0, 0.5, "E")],
        "TransactionID bigint, isFraud int, C1 double, V1 double, ProductCD string",
    )
    _, enc = feat.encode_categoricals(df)
    f = feat.select_features(enc)
    assert f == [("C1", "numeric"), ("V1", "numeric"), ("ProductCDclassVec", "onehot")]
    assert feat.reduced_features(f) == [("C1", "numeric"), ("ProductCDclassVec", "onehot")]


def test_splits_and_folds_are_stable_and_disjoint(spark):
    df = spark.range(5000).select(F.col("id").alias("TransactionID"))
    a = {r[0]: r[1] for r in sampling.with_part(df).collect()}
    b = {r[0]: r[1] for r in sampling.with_part(df.repartition(13).orderBy(F.rand(1))).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.66 < share < 0.74
    folds = sampling.assign_folds(df).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3]
    assert sum(r["count"] for r in folds) == 5000


def test_column_with_one_level_goes_through_to_a_reloaded_model(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from txnrisk.operators import models

    rows = [(i, "only", "ab"[i % 2], float(i), float(i % 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "TransactionID long, constant string, varied string, amount double, label double")
    _, encoded = feat.encode_categoricals(df)
    names = ["amount", feat.vector_col("constant"), feat.vector_col("varied")]
    assert encoded.first()[feat.vector_col("constant")].size == 0
    fitted = models.fit(encoded, names, models.tree(maxDepth=2))
    fitted.write().save(f"{tmp_path}/model")
    again = PipelineModel.load(f"{tmp_path}/model")
    predictions = [[r.prediction for r in m.transform(encoded).orderBy("TransactionID").collect()] for m in (fitted, again)]
    assert predictions[0] == predictions[1] == [float(i % 2) for i in range(40)]
