"""Layout-independent samples and splits of current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators.sampling import hash_sample, hash_split
from lexiscope.plans import inputs


def sample_posts(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The ``size`` current posts with the smallest md5 of ``'sample:<post_id>'``."""
    return hash_sample(inputs.posts(spark, data_dir, ["post_id"]), "post_id", size, seed="sample")


def train_test_split(spark: SparkSession, data_dir: str, task: str = "sentiment") -> DataFrame:
    """(post_id, label, split) for current posts with a gold label; 70/30 by md5 of ``'2:<post_id>'``."""
    rows = inputs.labelled_posts(spark, data_dir, task)
    return rows.select("post_id", "label", hash_split("post_id", seed="2", train_percent=70).alias("split"))
