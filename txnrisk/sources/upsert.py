"""A keyed table that takes upserts: one current row per key.

Each merge writes a new numbered version of the table (the previous version
is left in place, so a failed merge never damages the current one). The
winner for a key is the row last in the given order, whatever its values,
so merging the same rows again changes nothing and merging a sequence of
batches one at a time gives the same rows as merging them all at once. A
ledger of merged batch names makes a repeated merge of a batch a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import q

_VERSION = "v="


def _versions(spark: SparkSession, path: str, begun: bool = False) -> list[int]:
    """Numbers of the versions that were written to the end, or with ``begun``
    of all, ascending. Spark's own file-system layer resolves the path, as it
    does for the tables."""
    inside = "" if begun else "/rows/_SUCCESS"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_VERSION}*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [status.getPath() if begun else status.getPath().getParent().getParent() for status in found]
    return sorted(int(folder.getName()[len(_VERSION):]) for folder in folders)


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of the keyed table, or None when it is empty."""
    v = _versions(spark, path)
    if not v:
        return None
    return spark.read.parquet(f"{path}/{_VERSION}{v[-1]:06d}/rows")


def merged_batches(spark: SparkSession, path: str) -> set[str]:
    v = _versions(spark, path)
    if not v:
        return set()
    ledger = spark.read.parquet(f"{path}/{_VERSION}{v[-1]:06d}/ledger")
    return {r["batch"] for r in ledger.collect()}


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    order: Sequence[str],
    batches: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` (the rows of the named ``batches``) into the table at
    ``path``: per key the row greatest in ``order`` wins. Batches already in
    the ledger are left out, so re-running a merged batch writes nothing."""
    done = merged_batches(spark, path)
    new = [b for b in batches if b not in done]
    existing = current(spark, path)
    if not new:
        return existing
    cols = updates.columns
    candidates = updates if existing is None else existing.select(*[q(c) for c in cols]).unionByName(updates)
    others = [c for c in cols if c != key]
    win = candidates.groupBy(key).agg(
        F.max_by(F.struct(*[q(c) for c in others]), F.struct(*[q(c) for c in order])).alias("w")
    )
    rows = win.select(key, *[F.col(f"w.{q(c)}").alias(c) for c in others]).select(*[q(c) for c in cols])
    # A merge that was interrupted leaves a version that never counts.
    versions = _versions(spark, path, begun=True)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/{_VERSION}{nxt:06d}"
    ledger = spark.createDataFrame([(b,) for b in sorted(done | set(new))], "batch string")
    ledger.coalesce(1).write.mode("errorifexists").parquet(f"{target}/ledger")
    rows.write.mode("errorifexists").parquet(f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")
