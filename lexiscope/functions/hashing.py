"""Seeded hashes that give layout-independent samples, splits and folds.

A row's draw depends only on its key and a seed, so repartitioning, re-running
or losing an executor never changes which rows are drawn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_md5(seed: str, key: Column) -> Column:
    """md5 hex digest of the text ``'<seed>:<decimal key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def md5_bucket(seed: str, key: Column, buckets: int) -> Column:
    """First 8 hex digits of ``keyed_md5`` read as an unsigned integer, modulo ``buckets``."""
    head = F.conv(F.substring(keyed_md5(seed, key), 1, 8), 16, 10).cast("long")
    return (head % F.lit(buckets)).cast("int")
