"""Term statistics of current posts: counts, totals, entropy, TF-IDF at three grains, top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators import features as feat
from lexiscope.operators import tokens as tok
from lexiscope.operators.terms import tfidf, top_k
from lexiscope.plans import inputs


def _labelled_counts(spark: SparkSession, data_dir: str, labelled_only: bool) -> DataFrame:
    """(post_id, label, word, n) over kept words, with the post's gold sentiment label (inner join when ``labelled_only``)."""
    docs = (inputs.labelled_posts(spark, data_dir) if labelled_only
            else inputs.posts(spark, data_dir, inputs.TEXT).join(inputs.gold(spark, data_dir), "post_id", "left"))
    counts = inputs.flagged_counts(spark, data_dir, keep=("label",), docs=docs)
    return counts.where(F.col("kept")).select("post_id", "label", "word", "n")


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each kept word per gold sentiment class."""
    return _labelled_counts(spark, data_dir, True).groupBy("label", "word").agg(F.sum("n").alias("n"))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each kept word per current post, with the post's gold label (may be null)."""
    return _labelled_counts(spark, data_dir, False).select("post_id", "word", "label", "n")


def document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens and distinct kept words per current post, 0 for posts with none."""
    return inputs.flagged_counts(spark, data_dir).groupBy("post_id").agg(
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("total"), F.count_if("kept").alias("distinct_words")
    )


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept word: total occurrences and the number of posts holding it."""
    return tok.word_totals(inputs.kept_counts(spark, data_dir), "post_id")


def document_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy in bits of each post's kept-word distribution."""
    return inputs.kept_counts(spark, data_dir).groupBy("post_id").agg(feat.entropy_expr(F.col("n")).alias("entropy"))


def dominant_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent kept word of each post with its weighted score and polarity."""
    scored = feat.score_counts(inputs.kept_counts(spark, data_dir), inputs.weights(spark, data_dir))
    return feat.dominant_term(scored, "post_id").select(
        "post_id", "word", "n", F.col("score").cast("int").alias("score"), "polarity"
    )


def corpus_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all kept tokens taken by each (post, word) pair."""
    counts = inputs.kept_counts(spark, data_dir)
    total = counts.agg(F.sum("n").alias("_all")).withColumn("_k", F.lit(0))
    return (
        counts.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .select("post_id", "word", (F.col("n") / F.col("_all")).alias("probability"))
    )


def tfidf_by_document(spark: SparkSession, data_dir: str, label_task: str | None = None) -> DataFrame:
    """TF-IDF with each current post as a document; with ``label_task`` also the post's gold ``label``, null if it has none."""
    docs, keep = inputs.posts(spark, data_dir, inputs.TEXT), ()
    if label_task is not None:
        docs, keep = docs.join(inputs.gold(spark, data_dir, label_task), "post_id", "left"), ("label",)
    counts = inputs.totalled_counts(spark, data_dir, keep, docs)
    return tfidf(counts, ("post_id",), (), "total").select("post_id", *keep, "word", "n", "tf", "idf", "tf_idf")


def tfidf_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with each gold sentiment class as one document."""
    return tfidf(class_term_counts(spark, data_dir), ("label",)).select("label", "word", "n", "tf", "idf", "tf_idf")


def tfidf_within_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post TF-IDF with N and df taken inside each gold sentiment class."""
    counts = inputs.totalled_counts(spark, data_dir, ("label",), inputs.labelled_posts(spark, data_dir))
    return tfidf(counts, ("post_id",), ("label",), "total").select("post_id", "label", "word", "n", "tf", "idf", "tf_idf")


def distinctive_terms(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Post terms whose within-class TF-IDF reaches ``threshold``."""
    return tfidf_within_class(spark, data_dir).where(F.col("tf_idf") >= threshold).select(
        "post_id", "label", "word", "tf_idf"
    )


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent kept words of each gold sentiment class."""
    ranked = top_k(class_term_counts(spark, data_dir), ("label",), [F.col("n").desc(), F.col("word")], k)
    return ranked.select("label", F.col("rank").cast("int"), "word", "n")


def top_tfidf_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive words of each current post by TF-IDF."""
    # Dealt out by post first: ranked where they are read, the words would be sorted in pieces of whole files.
    rows = tfidf_by_document(spark, data_dir).select("post_id", "word", "tf_idf").repartition("post_id")
    ranked = top_k(rows, ("post_id",), [F.col("tf_idf").desc(), F.col("word")], k)
    return ranked.select("post_id", F.col("rank").cast("int"), "word", "tf_idf")


def approx_distinct_words_by_class(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct kept words per gold sentiment class (bounded memory per class)."""
    return (
        _labelled_counts(spark, data_dir, True)
        .groupBy("label")
        .agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    )
