"""Profiling and cleaning of wide tables.

Every profile is a single aggregation pass over the table, however many
columns it has: the per-column aggregates are computed together (with
partial aggregation on each task) and the one-row result is turned into one
row per column with ``unpivot`` on the executors. Only decisions that shape
the next plan — the names of the kept or dropped columns — reach the driver,
and their size is bounded by the table's width, not its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions import is_missing, is_numeric, is_string, q, rounded_share, rounded_share_hundredths

_ROWS = "__rows"


def _transpose(one_row: DataFrame, names: Sequence[str], value: str = "v") -> DataFrame:
    """Turn a one-row frame whose columns are structs named after the profiled
    columns into one row per profiled column."""
    long = one_row.unpivot([_ROWS], list(names), "column", value)
    return long


def non_null_counts(df: DataFrame) -> DataFrame:
    """Non-null values of every column in one pass: column_name, position,
    non_null. NaN is a value, so it counts as present."""
    prof = profile_counts(df)
    return prof.select(
        F.col("column").alias("column_name"), "position", "non_null"
    )


def profile_counts(df: DataFrame) -> DataFrame:
    """column, position (1-based), non_null and rows, from one aggregate."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias(_ROWS)]
    aggs += [
        F.struct(F.lit(pos).alias("position"), F.count(F.col(q(c))).alias("non_null")).alias(c)
        for pos, c in enumerate(names, start=1)
    ]
    one = df.agg(*aggs)
    long = _transpose(one, names)
    return long.select(
        "column",
        F.col("v.position").cast("int").alias("position"),
        F.col("v.non_null").cast("long").alias("non_null"),
        F.col(_ROWS).cast("long").alias("rows"),
    )


def completeness(df: DataFrame, decimals: int | None = 2) -> DataFrame:
    """column, position, non_null and the non-null share of every column.

    With ``decimals`` the share is rounded half up, decided exactly on the
    integer counts (0.945 gives 0.95); ``None`` keeps the exact ratio. The
    share is null for an empty table.
    """
    prof = profile_counts(df)
    if decimals is None:
        share = F.try_divide(F.col("non_null").cast("double"), F.col("rows").cast("double"))
    else:
        share = rounded_share(F.col("non_null"), F.col("rows"), decimals)
    return prof.select("column", "position", "non_null", share.alias("share"), "rows")


def _meets(non_null: Column, rows: Column, threshold: float, decimals: int | None) -> Column:
    if decimals is None:
        return non_null.cast("double") >= F.lit(threshold) * rows.cast("double")
    units = rounded_share_hundredths(non_null, rows, decimals)
    return units >= F.lit(int(round(threshold * 10**decimals)))


def complete_columns(df: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Columns that count as complete: share (rounded to ``decimals``) equal
    to 1, so with two places a column 99.5% present counts as complete."""
    prof = profile_counts(df)
    return prof.where(_meets(F.col("non_null"), F.col("rows"), 1.0, decimals)).select(
        "column", "position", "non_null"
    )


def sparse_column_report(df: DataFrame, min_share: float = 0.95, decimals: int | None = 2) -> DataFrame:
    """The columns kept by :func:`prune_sparse_columns`: column, position, share."""
    prof = completeness(df, decimals)
    return prof.where(_meets(F.col("non_null"), F.col("rows"), min_share, decimals)).select(
        "column", "position", "share"
    )


def prune_sparse_columns(
    df: DataFrame, min_share: float = 0.95, decimals: int | None = 2
) -> tuple[DataFrame, list[str]]:
    """Keep the columns whose non-null share (rounded to ``decimals``) reaches
    ``min_share``, in input order. Returns the pruned table and the kept names.

    One aggregation job decides the columns; the pruned table is then a plain
    projection, so the scan reads only the kept columns.
    """
    rows = sparse_column_report(df, min_share, decimals).select("column", "position").collect()
    kept = [r["column"] for r in sorted(rows, key=lambda r: r["position"])]
    return df.select(*[F.col(q(c)) for c in kept]), kept


def drop_incomplete_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default), or a
    NaN in a floating-point one. Repeated rows are kept as often as stored."""
    names = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [is_missing(c, types[c]) for c in names]
    if not missing:
        return df
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    return df.where(~any_missing)


def clean_table(
    merged: DataFrame, min_share: float = 0.95, decimals: int | None = 2
) -> tuple[DataFrame, list[str]]:
    """Columns at least ``min_share`` present, then only complete rows."""
    pruned, kept = prune_sparse_columns(merged, min_share, decimals)
    return drop_incomplete_rows(pruned), kept


def describe_columns(df: DataFrame) -> DataFrame:
    """Typed summary of every column in one pass.

    column, count (non-null; NaN counts), and for numeric columns mean,
    stddev (sample; null below two values), min and max as doubles; for
    string columns min_text and max_text in code-point order. NaN sorts above
    every number and makes mean and stddev NaN, as in Spark SQL.
    """
    aggs = [F.count(F.lit(1)).alias(_ROWS)]
    for pos, f in enumerate(df.schema.fields, start=1):
        c = F.col(q(f.name))
        if is_numeric(f.dataType):
            d = c.cast("double")
            vals = [F.avg(d), F.stddev_samp(d), F.min(d), F.max(d),
                    F.lit(None).cast("string"), F.lit(None).cast("string")]
        elif is_string(f.dataType):
            vals = [F.lit(None).cast("double")] * 4 + [F.min(c), F.max(c)]
        else:
            vals = [F.lit(None).cast("double")] * 4 + [F.lit(None).cast("string")] * 2
        names = ["mean", "stddev", "min", "max", "min_text", "max_text"]
        aggs.append(
            F.struct(
                F.lit(pos).alias("position"),
                F.count(c).cast("long").alias("count"),
                *[v.alias(n) for v, n in zip(vals, names)],
            ).alias(f.name)
        )
    long = _transpose(df.agg(*aggs), df.columns)
    return long.select(
        "column",
        F.col("v.count").alias("count"),
        F.col("v.mean").alias("mean"),
        F.col("v.stddev").alias("stddev"),
        F.col("v.min").alias("min"),
        F.col("v.max").alias("max"),
        F.col("v.min_text").alias("min_text"),
        F.col("v.max_text").alias("max_text"),
    )


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def _string_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, position, value) for the given string columns: one unpivot."""
    positions = {c: i for i, c in enumerate(df.columns, start=1)}
    structs = [
        F.struct(F.lit(positions[c]).alias("position"), F.col(q(c)).alias("value")).alias(c)
        for c in cols
    ]
    long = df.select(*structs).unpivot([], list(cols), "column", "v")
    return long.select("column", F.col("v.position").alias("position"), F.col("v.value").alias("value"))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct levels per string column, null counted as a level when
    it occurs: column, n_levels, in table order.

    All columns share one shuffle: the values are unpivoted, made distinct
    per column (with partial aggregation on each task), then counted.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        spark = df.sparkSession
        return spark.createDataFrame([], "column string, n_levels bigint")
    vals = _string_values(df, cols)
    levels = vals.select("column", "position", "value").distinct()
    counts = levels.groupBy("column", "position").agg(F.count(F.lit(1)).alias("n_levels"))
    return counts.orderBy("position").select("column", F.col("n_levels").cast("long"))


def approx_cardinality(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of every string
    column in one cheap pass, for tables too wide or too long for the exact
    count: the columns are unpivoted and one sketch per column is combined
    on each task before the shuffle, so memory per task is one fixed-size
    sketch per column whatever the row count."""
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, approx_levels bigint")
    vals = _string_values(df, cols)
    agg = vals.groupBy("column", "position").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_levels")
    )
    return agg.orderBy("position").select("column", "approx_levels")


def high_cardinality(df: DataFrame, min_levels: int = 32) -> DataFrame:
    """String columns with at least ``min_levels`` distinct values — those
    that would exceed a tree's default 32 bins if indexed."""
    return cardinality(df).where(F.col("n_levels") >= F.lit(min_levels))


def drop_high_cardinality(df: DataFrame, min_levels: int = 32) -> tuple[DataFrame, DataFrame]:
    """Drop the string columns flagged by :func:`high_cardinality`.

    Returns the reduced table and a report of the remaining columns:
    column, position (1-based among the remaining), type.
    """
    flagged = {r["column"] for r in high_cardinality(df, min_levels).collect()}
    kept = [f for f in df.schema.fields if f.name not in flagged]
    reduced = df.select(*[F.col(q(f.name)) for f in kept])
    report = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(kept, start=1)],
        "column string, position int, type string",
    )
    return reduced, report


def shape(df: DataFrame, stage: str) -> DataFrame:
    """One row: stage, n_rows, n_cols."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"),
        F.col("n_rows").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
    )


def table_shape(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts for each (stage, table) pair, as one table."""
    out = None
    for name, frame in stages:
        s = shape(frame, name)
        out = s if out is None else out.unionByName(s)
    return out


def string_type_count(df: DataFrame) -> int:
    return sum(1 for f in df.schema.fields if isinstance(f.dataType, T.StringType))
