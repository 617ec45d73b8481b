"""Projections, label filters, key joins and the wide-to-cell reshaping.

The merged table joins transactions to identity records on the key. Repeated
deliveries are removed from both before. Only rows whose key repeats are
shuffled and compared for that, and of the transactions only those that may have
an identity record. A small bitmap of hashed keys tells each task which they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import cell_struct, is_string, q
from txnrisk.sources.tables import KEY, LABEL

#: Entries of a bitmap of keys at most, as a power of two; each has 64 bits.
BITMAP_BITS = 20


def bitmap_join(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose key is in ``keys`` (column ``key``) and a few
    others for ``how='left_semi'``, and all the rest for ``'left_anti'``. Null
    is a key like any other. The rows stay where they are: what is sent
    to the tasks is a bitmap whose size is bounded however many keys there are."""
    hashed = f"xxhash64({q(key)})"
    place = F.expr(f"shiftrightunsigned({hashed}, {64 - BITMAP_BITS})")
    bit = F.expr(f"shiftleft(1L, cast({hashed} & 63 as int))")
    bitmap = keys.groupBy(place.alias("__place")).agg(F.bit_or(bit).alias("__bits"))
    return df.join(F.broadcast(bitmap), (place == F.col("__place")) & (F.col("__bits").bitwiseAND(bit) != 0), how)


def project(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``cols`` in order, renaming some of them; values and types unchanged."""
    rename = dict(rename or {})
    return df.select(*[F.col(q(c)).alias(rename.get(c, c)) for c in cols])


def filter_label(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Rows whose label equals ``value`` (the fraud rows by default)."""
    return df.where(F.col(q(label)) == F.lit(value))


def dedupe(df: DataFrame, key: str | None = KEY) -> DataFrame:
    """Remove repeated deliveries.

    With ``key``, rows sharing a key are taken to be copies (as the tables
    promise) and one is kept. Without a key every column is compared.

    Spark sorts rows with text to group them, which takes long for wide ones.
    So the keys that repeat are found first, and only their rows are shuffled
    and grouped.
    """
    if key is None:
        return df.distinct()
    if not any(is_string(f.dataType) for f in df.schema.fields if f.name != key):
        return df.dropDuplicates([key])
    repeated = df.groupBy(q(key)).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    once = bitmap_join(df, repeated, key, "left_anti")
    return once.unionByName(bitmap_join(df, repeated, key, "left_semi").dropDuplicates([key]))


def join_on_key(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join keeping one key column: all left columns in order,
    then the right columns except the key. Null keys never match and a key
    stored ``a`` times left and ``b`` times right gives ``a * b`` rows."""
    right_cols = [c for c in right.columns if c != key]
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{q(key)}") == F.col(f"r.{q(key)}"), "inner")
    return joined.select(
        *[F.col(f"l.{q(c)}").alias(c) for c in left.columns],
        *[F.col(f"r.{q(c)}").alias(c) for c in right_cols],
    )


def merge_tables(txn: DataFrame, ident: DataFrame, key: str = KEY) -> DataFrame:
    """The merged table: one row per key that both sides have, transaction
    columns first."""
    if txn.schema[key].dataType == ident.schema[key].dataType:  # or equal keys may differ in their hashes
        txn = bitmap_join(txn, ident, key)
    return join_on_key(dedupe(txn, key), dedupe(ident, key), key)


def to_cells(df: DataFrame, key: str = KEY, extra_ids: Iterable[str] = ()) -> DataFrame:
    """Reshape a wide table to cell form: one row per (row, column other than
    the key) with the column's 1-based position, the value as a double for
    numeric columns and the text for string columns.

    The cells of a row are one array that is then unfolded: no driver round
    trip, no per-column job and one projection of each row, however wide the table.
    """
    ids = [key, *extra_ids]
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), cell_struct(f.name, f.dataType, pos).alias("cell"))
        for pos, f in enumerate(df.schema.fields, start=1)
        if f.name not in ids
    ]
    long = df.select(*[F.col(q(c)) for c in ids], F.inline(F.array(*cells)))
    return long.select(
        *[F.col(q(c)) for c in ids],
        "column_name",
        F.col("cell.position").alias("position"),
        F.col("cell.num_value").alias("num_value"),
        F.col("cell.text_value").alias("text_value"),
    )


def preview(df: DataFrame, n: int = 25, order_by: str | None = KEY) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (a top-k, so Spark
    keeps only ``n`` rows per partition before the final merge)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(q(order_by)).asc_nulls_last()).limit(n)


def key_multiplicity(df: DataFrame, key: str = KEY, name: str = "copies") -> DataFrame:
    """Rows stored per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
