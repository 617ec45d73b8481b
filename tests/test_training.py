"""Training, search, scoring and saving over one small prepared input."""

import random

import pytest

from txnrisk.operators import metrics, sampling
from txnrisk.plans import modeling


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Made-up transactions whose fraud depends on the amount and the product."""
    draw = random.Random(5)
    rows = []
    for key in range(600):
        amount, product = draw.uniform(0, 100), draw.choice("ACE")
        fraud = draw.random() < (0.8 if amount > 70 or product == "E" else 0.1)
        rows.append((key, int(fraud), amount, draw.random(), None if key % 2 else 1.0, product, "same"))
    columns = "TransactionID long, isFraud int, TransactionAMT double, V1 double, V2 double, ProductCD string, card4 string"
    folder = str(tmp_path_factory.mktemp("input") / "prepared")
    modeling.write_input(spark.createDataFrame(rows, columns), folder)
    return folder


def test_prepared_input_is_complete_and_split_by_key(spark, prepared):
    found = modeling.prepare(spark, "", "test", prepared)
    assert found.predictors == ["TransactionAMT", "V1", "ProductCDclassVec", "card4classVec"]
    train, test = ({r[0] for r in part.select("TransactionID").collect()} for part in (found.train, found.test))
    assert len(train) + len(test) == 600 and not train & test
    wanted = sampling.split(spark.range(600).withColumnRenamed("id", "TransactionID"))[1]
    assert test == {r[0] for r in wanted.collect()}


@pytest.mark.parametrize("job", [modeling.fit_logistic, modeling.fit_gbt])
def test_fits_score_each_test_row_once(spark, prepared, job):
    rows = job(spark, "", prepared).collect()
    test = modeling.prepare(spark, "", "test", prepared).test
    assert sorted(r.TransactionID for r in rows) == sorted(r[0] for r in test.select("TransactionID").collect())
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
    fraud, other = ([r.probability for r in rows if r.label == label] for label in (1, 0))
    assert sum(fraud) / len(fraud) > sum(other) / len(other) + 0.2


def test_held_out_rows_are_scored_once(spark):
    scored = spark.range(200).selectExpr("id % 2 AS fold", "cast(id % 3 = 0 AS double) AS label", "id % 7 / 7.0D AS score")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counts = metrics.distinct_scores(scored.coalesce(1).mapInArrow(count, scored.schema), ["fold"]).persist()
    found = {r.fold: r.auc_roc for r in metrics.area_under_roc_of_counts(counts, ["fold"]).collect()}
    assert found == {r.fold: r.auc_roc for r in metrics.area_under_roc(scored, ["fold"]).collect()}
    assert seen.value == 200
