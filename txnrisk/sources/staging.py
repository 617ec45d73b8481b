"""Writing tables to storage and reading them back.

Staging a table cuts the lineage of a long plan: later stages read the
written Parquet files (columnar, with pushed-down filters and pruned
columns) instead of recomputing joins and aggregates, and a lost executor
costs a re-read rather than a recomputation from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``path``. The default refuses to replace an existing
    table; pass ``mode='overwrite'`` to replace it wholly."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_staged(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a staged table back; with ``schema`` no inference pass is made and
    the declared names, order and types are enforced."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f"`{f.name}`" for f in schema.fields])
    return df


def stage_table(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` and return the copy read back under its own schema."""
    write_table(df, path, mode=mode, fmt=fmt)
    return read_staged(df.sparkSession, path, df.schema, fmt)


def combine_scalars(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with distinct column names into one row,
    without a join: the rows are unioned by name and folded by ``max``."""
    from pyspark.sql import functions as F

    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(f"`{c}`").alias(c) for c in out.columns])
