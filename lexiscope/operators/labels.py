"""Gold labels: one normalised label per post and task, plus label-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.labels import valid_label


def distinct_annotations(labels: DataFrame) -> DataFrame:
    """Annotation rows without exact copies.

    Copies are removed by an aggregate keyed on the whole row, which combines
    map-side and spreads one post's many annotations over many tasks; the
    per-(post_id, task) aggregate that follows combines map-side again, so a
    post holding a large share of all annotations never lands whole in one
    task.
    """
    return labels.dropDuplicates()


def current_labels(labels: DataFrame) -> DataFrame:
    """Latest label per (post_id, task); ties go to the greatest label, null lowest."""
    rows = distinct_annotations(labels).withColumn("norm", valid_label(F.col("label"), F.col("task")))
    order = F.struct(F.col("labeled_at"), F.col("norm").isNotNull(), F.coalesce(F.col("norm"), F.lit("")))
    return (
        rows.groupBy("post_id", "task")
        .agg(
            F.max_by(F.struct(F.col("norm").alias("label"), F.col("labeled_at")), order).alias("chosen"),
            F.count(F.lit(1)).alias("n_annotations"),
        )
        .select(
            "post_id",
            "task",
            F.col("chosen.label").alias("label"),
            F.col("chosen.labeled_at").alias("labeled_at"),
            "n_annotations",
        )
    )


def invalid_label_counts(labels: DataFrame) -> DataFrame:
    """Validation output: annotation rows per task whose label is not valid for it."""
    rows = labels.withColumn("norm", valid_label(F.col("label"), F.col("task")))
    return rows.groupBy("task").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("norm").isNull()).alias("n_invalid"),
    )


def task_labels(current: DataFrame, task: str) -> DataFrame:
    """(post_id, label) of one task, label possibly null."""
    return current.where(F.col("task") == task).select("post_id", "label")


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs whose annotators gave at least two distinct valid labels."""
    chosen = current_labels(labels)
    valid = labels.withColumn("norm", valid_label(F.col("label"), F.col("task"))).where(F.col("norm").isNotNull())
    spread = (
        valid.groupBy("post_id", "task")
        .agg(F.array_sort(F.collect_set("norm")).alias("labels"))
        .where(F.size("labels") >= 2)
    )
    return spread.join(chosen.select("post_id", "task", F.col("label").alias("chosen")), ["post_id", "task"], "left")
