"""Jobs over the raw feed and the annotations: current posts, gold labels, arrival reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.labels import TASK_CLASSES
from lexiscope.operators import labels as label_ops
from lexiscope.operators.posts import current_posts, quarantine
from lexiscope.plans import inputs
from lexiscope.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every post; deleted posts and re-delivered copies removed."""
    return inputs.posts(spark, data_dir)


def ingest_posts_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``current_posts`` and ``quarantine`` (rows missing post_id, version or created_at).

    Both are overwritten whole and are a pure function of the input, so a rerun
    after a stop writes the same tables.
    """
    raw = read_table(spark, data_dir, "posts")
    current_posts(raw).write.mode("overwrite").parquet(f"{out_dir}/current_posts")
    quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def incremental_post_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the current-posts table by merging posts in daily arrival batches.

    ``table_dir`` holds the stored table, with one partition a date; a rerun
    with the same folder skips the dates already applied.  Without one, a new folder below the checkpoint folder is used.
    """
    from lexiscope.session import scratch_dir
    from lexiscope.streaming.merge import merge_daily

    table_dir = table_dir or scratch_dir(spark, "incremental_post_merge")
    return merge_daily(spark, read_table(spark, data_dir, "posts"), table_dir)


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised gold label per (post_id, task), with the number of distinct annotations."""
    return inputs.labels(spark, data_dir)


def current_labels_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    raw = read_table(spark, data_dir, "post_labels")
    label_ops.current_labels(raw).write.mode("overwrite").parquet(f"{out_dir}/gold_labels")
    label_ops.invalid_label_counts(raw).write.mode("overwrite").parquet(f"{out_dir}/invalid_labels")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose annotators gave different valid labels for the same task."""
    return label_ops.label_conflicts(read_table(spark, data_dir, "post_labels"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labels per task over the current posts, with missing labels counted as null."""
    tasks = F.array(*[F.lit(t) for t in TASK_CLASSES])
    per_task = inputs.posts(spark, data_dir, ["post_id"]).select("post_id", F.explode(tasks).alias("task"))
    gold = inputs.labels(spark, data_dir).select("post_id", "task", "label")
    return (
        per_task.join(gold, ["post_id", "task"], "left")
        .groupBy("task", "label")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC arrival day: rows, rows later than ``late_after_s`` and the largest delay.

    Copies share (post_id, version), so one map-side-combined aggregate on that
    pair removes re-deliveries before the per-day aggregate.
    """
    raw = read_table(spark, data_dir, "posts")
    versions = raw.groupBy("post_id", "version").agg(
        F.first("ingested_at").alias("ingested_at"),
        F.first(F.coalesce("edited_at", "created_at")).alias("made_at"),
    )
    delay = (F.unix_micros("ingested_at") - F.unix_micros("made_at")) / F.lit(1_000_000.0)
    return (
        versions.withColumn("delay", delay)
        .groupBy(utc_day(F.col("ingested_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") > late_after_s).alias("n_late"),
            F.max("delay").alias("max_delay_s"),
        )
    )
