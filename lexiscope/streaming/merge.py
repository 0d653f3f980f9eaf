"""Merge posts into the current-posts table by arrival day.

The UTC date of ``ingested_at`` makes a batch.  The stored table has one partition a day, with the highest
version that each post had among that day's arrivals; tombstones stay in it, so a lower version can't bring
a deleted post back.  A run adds the days that the table lacks, all in one pass, however many they are.

The newest stored day is written anew, since more of its rows may have arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators.posts import CURRENT_COLUMNS, latest_versions
from lexiscope.streaming.tables import BATCH, latest, read_versions, write_batches

MICROS_PER_DAY = 86_400_000_000
STORED = ("post_id bigint, version int, author_id bigint, created_at timestamp, edited_at timestamp, lang string, "
          "source_app string, body string, is_deleted boolean")


def day_number(ts: str) -> Column:
    """Days from 1970-01-01 to the UTC date of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def merge_daily(spark: SparkSession, posts: DataFrame, table_dir: str) -> DataFrame:
    """Apply the arrival days of ``posts`` that ``table_dir`` lacks; returns the live current posts.

    Rows without an arrival time form a batch of their own, which every run writes anew.
    """
    path = f"{table_dir}/posts"
    stored = read_versions(spark, path, STORED)
    applied = sorted(r[0] for r in stored.select(BATCH).distinct().collect() if r[0] is not None)
    day = day_number("ingested_at")
    arrived = posts.withColumn(BATCH, day).where(day.isNull() | ~day.isin(applied[:-1]))
    # Rebalancing gives each day files by its size: small days one, large days many.
    write_batches(latest_versions(arrived, [*CURRENT_COLUMNS, "is_deleted"], within=[BATCH]).hint("rebalance", BATCH), path)
    # Of equal versions the one that arrived first stays.
    order = F.struct("version", -F.col(BATCH))
    return latest(read_versions(spark, path, STORED), "post_id", order).where(~F.col("is_deleted")).select(*CURRENT_COLUMNS)
