"""Cleaning and tokenising jobs over the current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import tokens as tok
from lexiscope.plans import inputs


def _rewrite(spark: SparkSession, data_dir: str, fn, out: str = "body_out") -> DataFrame:
    return inputs.posts(spark, data_dir, inputs.TEXT).select("post_id", fn(F.col("body")).alias(out))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cleaning rules, in order, over every current post body."""
    return _rewrite(spark, data_dir, T.clean_text, "clean_body")


def strip_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rewrite(spark, data_dir, T.strip_handles)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rewrite(spark, data_dir, T.strip_urls)


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rewrite(spark, data_dir, T.strip_digits)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rewrite(spark, data_dir, T.strip_punctuation)


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, pos, word): lower-case tokens of every current post; stop words kept."""
    return tok.tokenize(inputs.posts(spark, data_dir, inputs.TEXT), "post_id", "body").select("post_id", "pos", "word")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post tokens without stop words; ``pos`` keeps the original position."""
    return tok.remove_stopwords(tokenize_posts(spark, data_dir), inputs.stop(spark, data_dir)).select(
        "post_id", "pos", "word"
    )


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept token occurrences that have a weighted-lexicon entry, with its score."""
    return tok.match_lexicon(remove_stopwords(spark, data_dir), inputs.weights(spark, data_dir)).select(
        "post_id", "pos", "word", "score"
    )


def unmatched_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words missing from the weighted lexicon, with occurrences and posts holding them."""
    missing = inputs.kept_counts(spark, data_dir).join(inputs.weights(spark, data_dir), "word", "left_anti")
    return missing.groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("n_posts")
    )


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts that keep no token, with why: null_body, no_tokens or only_stopwords."""
    docs = inputs.posts(spark, data_dir, inputs.TEXT).withColumn("null_body", F.col("body").isNull())
    flagged = inputs.flagged_tokens(spark, data_dir, keep=("null_body",), docs=docs)
    per_post = flagged.groupBy("post_id").agg(
        F.count_if(F.col("kept")).alias("n_kept"),
        F.count("word").alias("n_tokens"),
        F.first("null_body").alias("null_body"),
    )
    reason = (
        F.when(F.col("null_body"), F.lit("null_body"))
        .when(F.col("n_tokens") == 0, F.lit("no_tokens"))
        .otherwise(F.lit("only_stopwords"))
    )
    return per_post.where(F.col("n_kept") == 0).select("post_id", reason.alias("reason"))
