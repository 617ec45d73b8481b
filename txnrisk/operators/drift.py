"""How much the columns of new data differ from those of older data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import is_numeric, is_string, q
from txnrisk.operators.metrics import LABEL, SCORE, running_counts
from txnrisk.session import run_dir
from txnrisk.sources.staging import stage_table


def _long(df: DataFrame, cols: list[str], kind: str, is_new: bool) -> DataFrame:
    """column, value and whether the row is a new one, for all ``cols``."""
    wide = df.select(F.lit(float(is_new)).alias(LABEL), *[F.col(q(c)).cast(kind).alias(c) for c in cols])
    return wide.unpivot([LABEL], [q(c) for c in cols], "column", SCORE)


def column_drift(old: DataFrame, new: DataFrame, leave_out: Iterable[str] = ()) -> DataFrame:
    """One row per numeric or string column that both tables have: column,
    missing_old, missing_new (shares of null or NaN) and distance.

    The distance goes from 0 for the same distribution to 1 for no overlap,
    and is the same when the tables change places. For numbers it is the
    greatest difference between the shares of values up to any point. That is
    the greatest gap between true and false positive rate if the number
    were to tell new rows from old ones, so the curve's running totals, which no
    task adds up alone, serve for all columns at once. For strings it is half
    the sum of the differences between the levels' shares, compared exactly.
    It is null if either table has no value, as with an empty table.
    """
    left_out, kinds = set(leave_out), {f.name: f.dataType for f in new.schema.fields}
    shared = [f for f in old.schema.fields if f.name in kinds and f.name not in left_out]
    numbers = [f.name for f in shared if is_numeric(f.dataType) and is_numeric(kinds[f.name])]
    texts = [f.name for f in shared if is_string(f.dataType) and is_string(kinds[f.name])]
    reports = []
    is_new, value = F.col(LABEL) == 1.0, F.col(SCORE)
    for cols, kind in ((numbers, "double"), (texts, "string")):
        if not cols:
            continue
        rows = _long(old, cols, kind, False).unionByName(_long(new, cols, kind, True))
        if kind == "double":
            rows = rows.withColumn(SCORE, F.when(~F.isnan(SCORE), value))
        # Equal values are added up before anything else is done with them, and
        # kept, so that the tables are read and unfolded only once.
        counts = rows.groupBy("column", SCORE).agg(F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new"))
        counts = stage_table(counts, f"{run_dir(old.sparkSession, 'column_drift')}/counts")
        sides = [F.sum(c).alias(f"all_{c}") for c in ("n_old", "n_new")]
        sides += [F.coalesce(F.sum(F.when(value.isNull(), F.col(c))), F.lit(0)).alias(f"no_{c}") for c in ("n_old", "n_new")]
        totals = counts.groupBy("column").agg(*sides)
        if kind == "double":
            present = counts.where(value.isNotNull()).select("column", SCORE, F.col("n_new").alias("p"), F.col("n_old").alias("n"))
            points = running_counts(present, ["column"])
            gap = F.abs(F.try_divide("tp", "n_pos") - F.try_divide("fp", "n_neg"))
            distances = points.groupBy("column").agg(F.max(gap).alias("distance"))
        else:
            known = F.broadcast(totals.select("column", *[(F.col(f"all_{c}") - F.col(f"no_{c}")).alias(f"of_{c}") for c in ("n_old", "n_new")]))
            gap = F.abs(F.try_divide("n_old", "of_n_old") - F.try_divide("n_new", "of_n_new"))
            distances = counts.where(value.isNotNull()).join(known, "column").groupBy("column").agg((F.sum(gap) / 2).alias("distance"))
        missing = [F.try_divide(f"no_n_{c}", f"all_n_{c}").alias(f"missing_{c}") for c in ("old", "new")]
        reports.append(totals.join(F.broadcast(distances), "column", "left").select("column", *missing, "distance"))
    if not reports:
        return old.sparkSession.createDataFrame([], "column string, missing_old double, missing_new double, distance double")
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])
