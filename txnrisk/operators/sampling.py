"""Reproducible splits and cross-validation folds.

Rows are assigned by hashing their key (see
:func:`txnrisk.functions.hash_bucket`), never by a random generator, so the
assignment is the same on every run, for every partitioning and row order,
and a row's part can be recomputed anywhere from its key alone. Different
salts keep the holdout split and the folds independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import hash_bucket
from txnrisk.sources.tables import KEY

SPLIT_SALT = "11"
FOLD_SALT = "fold"


def split_part(key: str = KEY, train_percent: int = 70, salt: str = SPLIT_SALT):
    """'train' when the key's bucket modulo 100 is below ``train_percent``, else 'test'."""
    return F.when(hash_bucket(key, salt, 100) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def split(
    df: DataFrame, key: str = KEY, train_percent: int = 70, salt: str = SPLIT_SALT
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by key hash: about ``train_percent``% of keys train."""
    part = split_part(key, train_percent, salt)
    return df.where(part == "train"), df.where(part == "test")


def with_part(df: DataFrame, key: str = KEY, train_percent: int = 70, salt: str = SPLIT_SALT) -> DataFrame:
    return df.withColumn("part", split_part(key, train_percent, salt))


def fold_of(key: str = KEY, k: int = 4, salt: str = FOLD_SALT):
    return hash_bucket(key, salt, k)


def assign_folds(df: DataFrame, key: str = KEY, k: int = 4, salt: str = FOLD_SALT, name: str = "fold") -> DataFrame:
    """Add a fold number in [0, k) derived from the key."""
    return df.withColumn(name, fold_of(key, k, salt))
