import math

from txnrisk.operators import profile


def _threshold_table(spark):
    rows = []
    for i in range(1000):
        rows.append(tuple(i if i < n else None for n in (944, 945, 994, 995)))
    return spark.createDataFrame(rows, "a int, b int, c int, d int")


def test_rounded_shares_decided_on_integers(spark):
    df = _threshold_table(spark)
    shares = {r["column"]: r["share"] for r in profile.completeness(df).collect()}
    assert shares == {"a": 0.94, "b": 0.95, "c": 0.99, "d": 1.0}
    pruned, kept = profile.prune_sparse_columns(df)
    assert kept == ["b", "c", "d"] and pruned.columns == kept
    assert [r["column"] for r in profile.complete_columns(df).collect()] == ["d"]
    _, exact = profile.prune_sparse_columns(df, decimals=None)
    assert exact == ["c", "d"]


def test_nan_counts_present_but_row_is_dropped(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert profile.non_null_counts(df).collect()[0]["non_null"] == 2
    assert [r["x"] for r in profile.drop_incomplete_rows(df).collect()] == [1.0]


def test_cardinality_counts_null_as_level(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), (" a", "x")], "g string, h string")
    got = {r["column"]: r["n_levels"] for r in profile.cardinality(df).collect()}
    assert got == {"g": 3, "h": 2}
    approx = {r["column"]: r["approx_levels"] for r in profile.approx_cardinality(df).collect()}
    assert approx == {"g": 3, "h": 1}


def test_high_cardinality_flags_32_and_more(spark):
    rows = [(f"a{i % 31}", f"b{i % 32}", f"c{i % 33}") for i in range(99)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert sorted(r["column"] for r in profile.high_cardinality(df).collect()) == ["b", "c"]
    reduced, report = profile.drop_high_cardinality(df)
    assert reduced.columns == ["a"] and [tuple(r) for r in report.collect()] == [("a", 1, "string")]


def test_describe_is_typed_and_follows_nan_rules(spark):
    df = spark.createDataFrame([(1.0, "b", 5), (float("nan"), "a", None), (3.0, None, None)], "x double, s string, k int")
    d = {r["column"]: r for r in profile.describe_columns(df).collect()}
    assert d["x"]["count"] == 3 and math.isnan(d["x"]["mean"]) and math.isnan(d["x"]["max"]) and d["x"]["min"] == 1.0
    assert d["s"]["min_text"] == "a" and d["s"]["max_text"] == "b" and d["s"]["mean"] is None
    assert d["k"]["count"] == 1 and d["k"]["stddev"] is None and d["k"]["mean"] == 5.0


def test_wide_profile_is_one_job(spark):
    from pyspark.sql import functions as F

    wide = spark.range(50).select(*[F.when(F.col("id") % (i + 2) != 0, F.col("id")).alias(f"c{i}") for i in range(434)])
    prof = profile.completeness(wide)
    assert prof.count() == 434
    # one aggregate node for all columns, not one per column
    plan = prof._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") <= 2
