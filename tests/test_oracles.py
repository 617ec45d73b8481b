"""Jobs checked against their DuckDB statements on the sf0.01 tables."""

import pytest

from tests.duck import assert_same_rows, run
from txnrisk.plans import evaluation, exploration, modeling, oracles

CASES = [
    ("project", exploration.project, oracles.PROJECT),
    ("class_balance", exploration.class_balance, oracles.CLASS_BALANCE),
    ("fraud_by_product", exploration.fraud_by_product, oracles.FRAUD_BY_PRODUCT),
    ("fraud_by_card", exploration.fraud_by_card, oracles.FRAUD_BY_CARD),
    ("fraud_by_category_report", exploration.fraud_by_category_report, oracles.FRAUD_BY_CATEGORY_REPORT),
    ("join_match_report", exploration.join_match_report, oracles.JOIN_MATCH_REPORT),
    ("drop_incomplete_rows", exploration.drop_incomplete_rows, oracles.DROP_INCOMPLETE_ROWS),
    ("split", modeling.split, oracles.SPLIT),
    ("assign_folds", modeling.assign_folds, oracles.ASSIGN_FOLDS),
    ("string_index", modeling.string_index, oracles.STRING_INDEX),
    ("one_hot", modeling.one_hot, oracles.ONE_HOT),
    ("confusion_matrix", evaluation.confusion_matrix, oracles.CONFUSION_MATRIX),
    ("accuracy", evaluation.accuracy, oracles.ACCURACY),
    ("class_precision_recall", evaluation.class_precision_recall, oracles.CLASS_PRECISION_RECALL),
    ("weighted_recall", evaluation.weighted_recall, oracles.WEIGHTED_RECALL),
    ("hard_label_areas", evaluation.hard_label_areas, oracles.HARD_LABEL_AREAS),
    ("misclassified", evaluation.misclassified, oracles.MISCLASSIFIED),
    ("area_under_roc", evaluation.area_under_roc, oracles.AREA_UNDER_ROC),
    ("area_under_pr", evaluation.area_under_pr, oracles.AREA_UNDER_PR),
    ("roc_curve", evaluation.roc_curve, oracles.ROC_CURVE),
    ("pr_curve", evaluation.pr_curve, oracles.PR_CURVE),
    ("compare_models", evaluation.compare_models, oracles.COMPARE_MODELS),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    df = job(spark, sf001)
    cols, expected = run(sf001, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("name, job, sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    df = job(spark, odd)
    cols, expected = run(odd, sql)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
