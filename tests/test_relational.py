from pyspark.sql import functions as F

from txnrisk.operators import relational


def test_join_on_key_multiplicity_and_one_key(spark):
    left = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (None, 30), (4, 40)], "TransactionID bigint, v int")
    right = spark.createDataFrame([(1, 100), (1, 100), (1, 100), (2, 200), (None, 300), (5, 500)], "TransactionID bigint, w int")
    j = relational.join_on_key(left, right)
    assert j.columns == ["TransactionID", "v", "w"]
    counts = {r["TransactionID"]: r["count"] for r in j.groupBy("TransactionID").count().collect()}
    assert counts == {1: 6, 2: 1}
    m = relational.merge_tables(left, right)
    assert sorted(tuple(r) for r in m.collect()) == [(1, 10, 100), (2, 20, 200)]


def test_to_cells_keeps_types_nulls_and_nan(spark):
    df = spark.createDataFrame(
        [(1, 2.5, " Meridian ", None), (2, float("nan"), None, 7)], "TransactionID bigint, x double, s string, k int"
    )
    cells = {(r["TransactionID"], r["column_name"]): r for r in relational.to_cells(df).collect()}
    assert len(cells) == 6
    assert cells[(1, "x")]["position"] == 2 and cells[(1, "x")]["num_value"] == 2.5
    assert cells[(1, "s")]["text_value"] == " Meridian " and cells[(1, "s")]["num_value"] is None
    assert cells[(2, "x")]["num_value"] != cells[(2, "x")]["num_value"]
    assert cells[(1, "k")]["num_value"] is None and cells[(2, "k")]["num_value"] == 7.0


def test_preview_takes_smallest_keys(spark):
    df = spark.range(100).select(F.col("id").alias("TransactionID")).repartition(7)
    got = [r[0] for r in relational.preview(df, 5).collect()]
    assert got == [0, 1, 2, 3, 4]


def test_merged_plan_prunes_columns(spark, sf001):
    from txnrisk.plans import exploration

    plan = exploration.fraud_by_product(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "V60" not in plan and "id_38" not in plan


def test_mail_domains_are_counted_across_spellings(spark):
    from txnrisk.operators import explore

    rows = [("A.test", 1), (" a.TEST\t", 0), (" a.test", 0), ("b.test", 0), (None, 1), ("", 0), ("  ", 0)]
    df = spark.createDataFrame(rows, "P_emaildomain string, isFraud int")
    found = {r["domain"]: (r["count_fraud"], r["count"]) for r in explore.fraud_by_email_domain(df).collect()}
    assert found == {"a.test": (1, 3), "b.test": (0, 1), None: (1, 3)}


def test_fraud_filter_reaches_the_scan(spark, sf001):
    from txnrisk.plans import exploration

    plan = exploration.filter_label(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(isFraud,1)" in plan


def test_only_rows_of_repeated_keys_are_grouped(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None), (3, None), (None, "c"), (None, "c")]
    df = spark.createDataFrame(rows, "TransactionID bigint, s string")
    once = relational.dedupe(df)
    assert sorted(map(tuple, once.collect()), key=str) == sorted({*rows}, key=str)
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan


def test_rows_without_a_partner_are_not_shuffled(spark, monkeypatch):
    txn = spark.range(20_000).select(F.col("id").alias("TransactionID"), F.col("id").cast("string").alias("v"))
    txn = txn.unionByName(txn.where("TransactionID % 7 = 0"))
    ident = spark.range(0, 40_000, 100).select(F.col("id").alias("TransactionID"), F.lit("x").alias("w"))
    for bits in (relational.BITMAP_BITS, 2):  # with 2 bits nearly every key is taken for a match
        monkeypatch.setattr(relational, "BITMAP_BITS", bits)
        merged = relational.merge_tables(txn, ident)
        assert sorted(map(tuple, merged.collect())) == [(i, str(i), "x") for i in range(0, 20_000, 100)]
        assert relational.dedupe(txn).count() == 20_000
    monkeypatch.undo()
    kept = relational.bitmap_join(txn, ident, "TransactionID")
    assert 200 <= kept.count() < 400
    assert "hashpartitioning(TransactionID" not in kept._jdf.queryExecution().executedPlan().toString()
