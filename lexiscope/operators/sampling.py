"""Reproducible samples, splits and folds from seeded hashes of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.hashing import keyed_md5, md5_bucket


def hash_sample(df: DataFrame, key: str, size: int, seed: str = "sample") -> DataFrame:
    """The ``size`` rows with the smallest ``md5('<seed>:<key>')``, as (key, h).

    ``orderBy(...).limit`` plans as a per-partition top-k merged at the end, so
    no full sort or single large task is needed.
    """
    return df.select(key, keyed_md5(seed, F.col(key)).alias("h")).orderBy("h", key).limit(size)


def hash_split(key: str, seed: str = "2", train_percent: int = 70) -> F.Column:
    """'train' when the key's bucket (of 100) is below ``train_percent``, else 'test'."""
    return F.when(md5_bucket(seed, F.col(key), 100) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def hash_fold(key: str, folds: int = 10, seed: str = "123") -> F.Column:
    return md5_bucket(seed, F.col(key), folds)
