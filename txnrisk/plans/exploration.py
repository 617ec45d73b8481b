"""Jobs over the merged transaction-identity table: loading, joining,
profiling, cleaning and fraud-rate reports.

The merged table (M) has one row per transaction that has an identity record:
repeated deliveries are removed from both inputs, the two are joined on
``TransactionID`` and the transaction columns come first. The clean table
keeps the columns of M at least 95% present (share rounded half up to two
places) and the rows complete in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import explore, profile, relational
from txnrisk.session import run_dir
from txnrisk.sources import tables
from txnrisk.sources.staging import combine_scalars, read_staged, stage_table, write_table
from txnrisk.sources.tables import KEY, LABEL

DROP_INCOMPLETE_COLUMNS = (
    ["TransactionID", "isFraud", "TransactionDT", "TransactionAMT", "ProductCD"]
    + [f"card{i}" for i in range(1, 7)]
    + [f"C{i}" for i in range(1, 15)]
    + ["D1"]
    + [f"V{i}" for i in range(11, 31)]
)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """M, computed lazily from the stored tables."""
    return relational.merge_tables(tables.transactions(spark, data_dir), tables.identities(spark, data_dir))


def staged_merge(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """M written below ``out`` and read back, for jobs that go over it more than once."""
    return stage_table(merged(spark, data_dir), f"{out}/merged")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, computed from a staged M (one profiling job decides its columns)."""
    df, _ = profile.clean_table(staged_merge(spark, data_dir, run_dir(spark, "clean")))
    return df


# ---------------------------------------------------------------- relational


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few transaction columns, renamed: TransactionID, label, amount, ProductCD."""
    return relational.project(
        tables.transactions(spark, data_dir),
        [KEY, LABEL, "TransactionAMT", "ProductCD"],
        {LABEL: "label", "TransactionAMT": "amount"},
    )


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud rows of M in cell form. Repeated deliveries are equal, so the
    filter comes first and reaches the scan."""
    fraud = relational.filter_label(tables.transactions(spark, data_dir))
    return relational.to_cells(relational.merge_tables(fraud, tables.identities(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` rows of M by key, in cell form. The keys are found from
    the key columns alone; only their rows are then read in full."""
    txn = tables.transactions(spark, data_dir)
    ident = tables.identities(spark, data_dir)
    matched = txn.select(KEY).join(ident.select(KEY), KEY, "left_semi").distinct()
    first = F.broadcast(relational.preview(matched, n, KEY))  # n rows
    return relational.to_cells(
        relational.merge_tables(txn.join(first, KEY, "left_semi"), ident.join(first, KEY, "left_semi"))
    )


def merge_transaction_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write M wide with a shape report of inputs and output, and return M in
    cell form read back from the written copy."""
    out = run_dir(spark, "merge_transaction_identity")
    txn = tables.transactions(spark, data_dir)
    ident = tables.identities(spark, data_dir)
    m = relational.merge_tables(txn, ident)
    write_table(m, f"{out}/merged")
    staged = read_staged(spark, f"{out}/merged", m.schema)
    shapes = profile.table_shape([("transactions", txn), ("identities", ident), ("merged", staged)])
    write_table(shapes, f"{out}/shapes")
    return relational.to_cells(staged)


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join of the tables as stored, in cell form: one row per joined
    key and column, with ``copies`` = left copies times right copies.

    Each side is reduced to one row per key with its multiplicity instead of
    materialising every duplicated pair.
    """
    txn = tables.transactions(spark, data_dir)
    ident = tables.identities(spark, data_dir)
    m = relational.merge_tables(txn, ident)
    mult = relational.key_multiplicity(txn, KEY, "a").join(relational.key_multiplicity(ident, KEY, "b"), KEY)
    mult = mult.select(KEY, (F.col("a") * F.col("b")).cast("long").alias("copies"))
    # joined before the table grows to one row per cell
    cells = relational.to_cells(m.join(mult, KEY), extra_ids=["copies"])
    return cells.select(KEY, "column_name", "position", "num_value", "text_value", "copies")


def join_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-key validation for each side: stored rows, distinct keys, repeated
    rows, keys matched and unmatched on the other side, and the rows of M."""
    txn = tables.transactions(spark, data_dir)
    ident = tables.identities(spark, data_dir)
    n_joined = relational.merge_tables(txn, ident).agg(F.count(F.lit(1)).alias("n_joined"))

    def side(name: str, df: DataFrame, other: DataFrame) -> DataFrame:
        keys = df.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY).alias("n_keys"))
        n_distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
        n_matched = keys.join(other.select(KEY), KEY, "left_semi").agg(F.count(F.lit(1)).alias("n_matched"))
        row = combine_scalars(counts, n_distinct, n_matched, n_joined)
        return row.select(
            F.lit(name).alias("side"),
            F.col("n_rows").cast("long"),
            F.col("n_keys").cast("long"),
            (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeated"),
            F.col("n_matched").cast("long"),
            (F.col("n_keys") - F.col("n_matched")).cast("long").alias("n_unmatched"),
            F.col("n_joined").cast("long"),
        )

    return side("transactions", txn, ident).unionByName(side("identities", ident, txn))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts as stored, merged and cleaned."""
    txn = tables.transactions(spark, data_dir)
    ident = tables.identities(spark, data_dir)
    m = staged_merge(spark, data_dir, run_dir(spark, "table_shape"))
    c, _ = profile.clean_table(m)
    return profile.table_shape([("transactions", txn), ("identities", ident), ("merged", m), ("clean", c)])


# ------------------------------------------------------------------ reports


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_balance(merged(spark, data_dir))


def fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, total and fraud rate per product code of M."""
    return explore.fraud_by_product(merged(spark, data_dir))


def fraud_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, total and fraud rate per card network of M."""
    return explore.fraud_by_card(merged(spark, data_dir))


def fraud_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, total and fraud rate per purchaser mail domain of M."""
    return explore.fraud_by_email_domain(merged(spark, data_dir))


def fraud_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write M, then report fraud per product code and per card network."""
    out = run_dir(spark, "fraud_by_category_report")
    m = merged(spark, data_dir)
    write_table(m, f"{out}/merged")
    staged = read_staged(spark, f"{out}/merged", m.schema)
    return explore.fraud_by_category_report(staged)


def fraud_rates_all_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.fraud_rates_all_categoricals(merged(spark, data_dir))


# ---------------------------------------------------------------- profiling


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(merged(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.non_null_counts(merged(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness(merged(spark, data_dir)).drop("rows")


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.complete_columns(merged(spark, data_dir))


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of M kept at a 95% rounded non-null share; the pruned table is
    written beside the report."""
    out = run_dir(spark, "prune_sparse_columns")
    m = staged_merge(spark, data_dir, out)
    pruned, _ = profile.prune_sparse_columns(m)
    write_table(pruned, f"{out}/pruned")
    return profile.sparse_column_report(m)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions complete in a fixed set of columns."""
    txn = tables.transactions(spark, data_dir)
    picked = txn.select(*DROP_INCOMPLETE_COLUMNS)
    return profile.drop_incomplete_rows(picked)


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cardinality(merged(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_cardinality(merged(spark, data_dir))


def high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.high_cardinality(clean(spark, data_dir))


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the clean table's string columns with 32 or more levels; the
    reduced table is written and its remaining columns reported."""
    out = run_dir(spark, "drop_high_cardinality")
    reduced, report = profile.drop_high_cardinality(clean(spark, data_dir))
    write_table(reduced, f"{out}/reduced")
    return report


def profile_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write M, its completeness profile and the clean table; report their shapes."""
    out = run_dir(spark, "profile_and_clean")
    m = merged(spark, data_dir)
    write_table(m, f"{out}/merged")
    m = read_staged(spark, f"{out}/merged", m.schema)
    prof = profile.completeness(m).select("column", "non_null", "share")
    write_table(prof, f"{out}/profile")
    c, kept = profile.clean_table(m)
    write_table(c, f"{out}/clean")
    c = read_staged(spark, f"{out}/clean", c.schema)
    n_string = profile.string_type_count(c)
    merged_stats = m.agg(F.count(F.lit(1)).cast("long").alias("rows_merged"))
    clean_stats = c.agg(
        F.count(F.lit(1)).cast("long").alias("rows_clean"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("fraud_clean"),
    )
    return combine_scalars(merged_stats, clean_stats).select(
        "rows_merged",
        F.lit(len(m.columns)).cast("int").alias("cols_merged"),
        "rows_clean",
        F.lit(len(c.columns)).cast("int").alias("cols_clean"),
        F.lit(n_string).cast("int").alias("string_cols_clean"),
        "fraud_clean",
    )
