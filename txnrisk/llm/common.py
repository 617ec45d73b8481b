"""What several corpus operators share: the definition of a word, staging of
intermediate tables, and running totals that no single task has to add up."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.functions import q
from txnrisk.session import run_dir, table_path
from txnrisk.sources.staging import stage_table

#: A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


#: Spark's setting for removing a job's shuffle files as soon as it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs that end in here leave no shuffle files on the executors' disks."""
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_UP, before)


#: The new folder that each table of ``staged`` was written to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that
    later steps neither recompute it nor depend on any one executor. What was
    shuffled to make it isn't needed any more then."""
    folder = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    with shuffles_removed(df.sparkSession):
        table = stage_table(df, folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` has written. Only for tables that nothing
    will read again: all that was made from them must have been staged itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def with_any_columns(documents: DataFrame, used: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(documents)``, where ``change`` sees the ``used`` columns alone.
    The others are carried along in one struct, so that they may have any name."""
    others = [c for c in documents.columns if c not in used]
    carried = [F.struct(*map(q, others)).alias("_others")] if others else []
    changed = change(documents.select(*[c for c in used if c in documents.columns], *carried))
    return changed.select(*[F.col(f"_others.{q(c)}").alias(c) if c in others else c for c in documents.columns])


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled_bucket(hashed: Column, rows: int, rows_each: int = 20_000) -> Column:
    """The leading bits of a 64-bit hash: buckets of about ``rows_each`` rows
    whose order is the order of the hashes."""
    bits = max(0, (rows // rows_each).bit_length())
    return F.shiftright(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def with_totals_before(
    rows: DataFrame, group: str, bucket: str, order: list[str], weight: str | None = None
) -> DataFrame:
    """Add ``rows_before`` and, with ``weight``, ``weight_before``: how much
    of the row's group comes before it.

    ``bucket`` must rise with ``order``. Rows are sorted within (group,
    bucket) only; what earlier buckets hold is added from one total per
    bucket. A group that has a third of all rows is thus spread over many
    tasks.
    """
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    amounts = {"rows_before": F.lit(1)} | ({"weight_before": F.col(weight)} if weight else {})
    totals = rows.groupBy(group, bucket).agg(*[F.sum(v).alias(f"_{k}") for k, v in amounts.items()])
    totals = totals.select(
        group, bucket, *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in amounts]
    )
    placed = rows.withColumns({k: F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in amounts.items()})
    joined = placed.join(totals, [group, bucket])
    return joined.withColumns({k: (F.col(k) + F.col(f"_{k}")).cast("long") for k in amounts}).drop(
        *[f"_{k}" for k in amounts]
    )


def map_texts(
    documents: DataFrame,
    keep: list[str],
    results: str,
    make: Callable[[], Callable[[str], tuple]],
    rows_each: int = 256,
) -> DataFrame:
    """The ``keep`` columns with what a Python function makes of each text.

    ``make`` is called once per task and returns the function; that gets the
    whole text (null as an empty one) and returns one value for each column
    of the schema string ``results``. Rows go through in small Arrow batches,
    so a task holds few texts at a time.
    """
    source = documents.select(*keep, "text")
    schema = T.StructType([*[documents.schema[k] for k in keep], *T.StructType.fromDDL(results).fields])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for whole in batches:
            for start in range(0, whole.num_rows, rows_each):
                batch = whole.slice(start, rows_each)
                rows = [of_text(text or "") for text in batch.column(len(keep)).to_pylist()]
                made = zip(*rows)
                kept = [batch.column(i).cast(target.field(i).type) for i in range(len(keep))]
                own = [pa.array(values, field.type) for values, field in zip(made, list(target)[len(keep) :])]
                yield pa.RecordBatch.from_arrays([*kept, *own], schema=target)

    return source.mapInArrow(run, schema)
