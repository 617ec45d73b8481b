"""Column expressions shared by the operators."""

from txnrisk.functions.columns import (
    NUMERIC_TYPES,
    cell_struct,
    column_kinds,
    hash_bucket,
    is_missing,
    is_numeric,
    is_string,
    q,
    rounded_share,
    rounded_share_hundredths,
)

__all__ = [
    "NUMERIC_TYPES",
    "cell_struct",
    "column_kinds",
    "hash_bucket",
    "is_missing",
    "is_numeric",
    "is_string",
    "q",
    "rounded_share",
    "rounded_share_hundredths",
]
