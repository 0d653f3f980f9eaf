"""Shared inputs of the jobs, built lazily from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators.labels import current_labels, task_labels
from lexiscope.operators.posts import CURRENT_COLUMNS, current_posts
from lexiscope.operators.sentiment import category_lexicon, weights_lexicon, POLARITIES
from lexiscope.operators.tokens import count_kept_words, count_words, flag_stopwords, stop_words, tokenize_outer
from lexiscope.sources.tables import read_table


TEXT = ["post_id", "body"]


def posts(spark: SparkSession, data_dir: str, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """The current posts, with only ``columns`` (``post_id`` always) read from the feed."""
    return current_posts(read_table(spark, data_dir, "posts"), columns)


def stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_words(read_table(spark, data_dir, "stop_list"))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights_lexicon(read_table(spark, data_dir, "word_weights"))


def polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_lexicon(read_table(spark, data_dir, "word_polarity"))


def emotion_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_lexicon(read_table(spark, data_dir, "word_emotions"), POLARITIES)


def emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_lexicon(read_table(spark, data_dir, "word_emotions"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labels per (post_id, task)."""
    return current_labels(read_table(spark, data_dir, "post_labels"))


def gold(spark: SparkSession, data_dir: str, task: str = "sentiment") -> DataFrame:
    """(post_id, label) for one task, label possibly null."""
    return task_labels(labels(spark, data_dir), task)


def flagged_tokens(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), docs: DataFrame | None = None,
                   id_col: str = "post_id") -> DataFrame:
    """Every token of every current post with its stop-word flag; one null row for a post without tokens."""
    docs = posts(spark, data_dir, TEXT) if docs is None else docs
    return flag_stopwords(tokenize_outer(docs, id_col, "body", keep), stop(spark, data_dir))


def flagged_counts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), docs: DataFrame | None = None) -> DataFrame:
    """(post_id, *keep, word, n, kept): as ``flagged_tokens``, with one row for each distinct word of a post."""
    docs = posts(spark, data_dir, TEXT) if docs is None else docs
    return flag_stopwords(count_words(docs, "post_id", "body", keep), stop(spark, data_dir))


def kept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, word, n): occurrences of each word of each current post after stop-word removal."""
    return flagged_counts(spark, data_dir).where(F.col("kept")).select("post_id", "word", "n")


def totalled_counts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), docs: DataFrame | None = None) -> DataFrame:
    """(post_id, *keep, word, n, total): as ``kept_counts``, with the number of words that the post keeps."""
    docs = posts(spark, data_dir, TEXT) if docs is None else docs
    return count_kept_words(docs, stop(spark, data_dir), "post_id", "body", keep)


def labelled_posts(spark: SparkSession, data_dir: str, task: str = "sentiment") -> DataFrame:
    """Current posts with a non-null gold label for ``task``, with the label."""
    g = gold(spark, data_dir, task).where(F.col("label").isNotNull())
    return posts(spark, data_dir, TEXT).join(g, "post_id")
