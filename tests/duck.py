"""DuckDB over the Parquet tables, for comparing jobs with their SQL statements."""

import math
import os

import duckdb

TABLES = ["card_txn", "txn_identity", "model_scores", "txn_csv_lines", "txn_stream"]


def run(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(got, expected, tol=1e-9):
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
