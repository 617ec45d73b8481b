from txnrisk.plans import ingest
from txnrisk.sources import upsert

HEADER = "TransactionID,isFraud,TransactionDT,TransactionAMT,ProductCD,card1,card4,card6,addr1,P_emaildomain,C1,D1,M4,V11"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# Every line below is made up for the test, including the broken ones.
DROP_A = [
    "﻿" + HEADER,
    "1,0,100,10.5,A,7421,meridian,debit,282,a.test,1,2,M0,3",
    '2,1,101,20,E,5,"north, card",credit,,"x ""y"" z",,,,NaN\r',
    "",
    HEADER,
    '3,0,102,1.0,A,5,"open,quote,debit,1,b,1,1,M0,1',
    "4,0,103,1.0,A,5,meridian",
    "5,0,104,abc,A,5,meridian,debit,1,b,1,1,M0,1",
    "6,2,105,1.0,A,5,meridian,debit,1,b,1,1,M0,1",
    ",0,106,1.0,A,5,meridian,debit,1,b,1,1,M0,1",
    "7,0,107,1.0,A,5,meridian,debit,1,b,1,1,M0,1,extra",
    "8,0,108,-1.5e3,A,5,meridian,debit,1,b,1,1,M0,1",
]
DROP_B = [
    HEADER,
    "1,1,100,99.0,A,7421,meridian,debit,282,a.test,1,2,M0,3",
    "9,0,109,1.0,K,6, kestrel ,debit,1,b,1,1,M2,1",
]


def test_upsert_one_at_a_time_equals_one_pass_and_is_idempotent(spark, tmp_path):
    lines = _lines(spark, {"a.csv": DROP_A, "b.csv": DROP_B})
    one_pass = ingest.merge_drops(spark, lines, str(tmp_path / "one"))
    step = str(tmp_path / "steps")
    ingest.merge_drops(spark, lines, step, ["a.csv"])
    stepped = ingest.merge_drops(spark, lines, step, ["b.csv"])
    again = ingest.merge_drops(spark, lines, step, ["a.csv"])
    def rows(df):
        def norm(v):
            return "NaN" if isinstance(v, float) and v != v else v

        return sorted(tuple(norm(v) for v in r) for r in df.collect())

    assert rows(one_pass) == rows(stepped) == rows(again)
    winner = {r["TransactionID"]: r for r in one_pass.collect()}
    assert winner[1]["isFraud"] == 1 and winner[1]["file_name"] == "b.csv"
    assert winner[9]["card4"] == " kestrel "
    assert len(upsert._versions(spark, step)) == 2


def test_upsert_finds_earlier_versions_under_a_file_uri(spark, tmp_path):
    lines = _lines(spark, {"a.csv": DROP_A, "b.csv": DROP_B})
    for name in ("a.csv", "b.csv", "b.csv"):
        ingest.merge_drops(spark, lines, f"file:{tmp_path}/table", [name])
    assert upsert._versions(spark, f"{tmp_path}/table") == [1, 2]
    assert upsert.merged_batches(spark, f"file:{tmp_path}/table") == {"a.csv", "b.csv"}


def test_an_interrupted_merge_does_not_block_the_next(spark, tmp_path):
    lines = _lines(spark, {"a.csv": DROP_A, "b.csv": DROP_B})
    table = f"{tmp_path}/table"
    ingest.merge_drops(spark, lines, table, ["a.csv"])
    spark.range(1).write.parquet(f"{table}/v=000002/ledger")  # stopped before its rows
    ingest.merge_drops(spark, lines, table, ["b.csv"])
    assert upsert._versions(spark, table) == [1, 3]
    assert upsert.merged_batches(spark, table) == {"a.csv", "b.csv"}
