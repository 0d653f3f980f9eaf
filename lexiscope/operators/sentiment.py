"""Lexicon scoring of documents.

Every function takes a per-token frame from ``tokenize_outer`` +
``flag_stopwords`` (one row per token, a null-word row for a document without
tokens), so aggregating it by document yields a row for *every* document
without a join back to a document list.  Lexicons are joined by checked
broadcast and the aggregate runs on the partitioning the tokens already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.labels import three_way
from lexiscope.operators.joins import checked_broadcast

EMOTION_CATEGORIES = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
)
POLARITIES = ("positive", "negative")


def weights_lexicon(word_weights: DataFrame) -> DataFrame:
    return checked_broadcast(word_weights.select("word", "score").where(F.col("word").isNotNull()))


def category_lexicon(table: DataFrame, categories: tuple[str, ...] | None = None) -> DataFrame:
    lex = table.select("word", "category").where(F.col("word").isNotNull() & F.col("category").isNotNull())
    if categories is not None:
        lex = lex.where(F.col("category").isin(*categories))
    return checked_broadcast(lex.distinct())


def weighted_scores(flagged: DataFrame, weights: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(id, score, predicted): sum of kept-token weights, 0 and neutral when nothing matches."""
    scored = flagged.join(weights, "word", "left")
    return scored.groupBy(id_col).agg(
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("score"))), F.lit(0)).cast("long").alias("score")
    ).withColumn("predicted", three_way(F.col("score")))


def polarity_counts(
    flagged: DataFrame, lexicon: DataFrame, id_col: str = "post_id", label_col: str | None = None
) -> DataFrame:
    """(id, positive, negative, score, predicted) from a word-category lexicon.

    Each kept occurrence adds one per matching entry, so a word with both
    polarities adds to both.  With ``label_col`` a token matches only entries
    whose category equals that column (the label-join variant); a null label
    matches nothing.
    """
    if label_col is None:
        matched = flagged.join(lexicon, "word", "left")
    else:
        lex = lexicon.withColumnRenamed("word", "_lex_word")
        matched = flagged.join(
            lex,
            (flagged["word"] == lex["_lex_word"]) & (flagged[label_col] == lex["category"]),
            "left",
        ).drop("_lex_word")
    kept = F.coalesce(F.col("kept"), F.lit(False))
    out = matched.groupBy(id_col).agg(
        F.count_if(kept & (F.col("category") == "positive")).alias("positive"),
        F.count_if(kept & (F.col("category") == "negative")).alias("negative"),
    )
    return out.withColumn("score", F.col("positive") - F.col("negative")).withColumn(
        "predicted", three_way(F.col("score"))
    )


def emotion_profile(flagged: DataFrame, lexicon: DataFrame, id_col: str = "post_id") -> DataFrame:
    """One column per emotion category counting kept matches, 0 when none."""
    matched = flagged.join(lexicon, "word", "left")
    kept = F.coalesce(F.col("kept"), F.lit(False))
    return matched.groupBy(id_col).agg(
        *[F.count_if(kept & (F.col("category") == c)).alias(c) for c in EMOTION_CATEGORIES]
    )


def lexicon_profile(weights: DataFrame, polarity: DataFrame, emotion_polarity: DataFrame) -> DataFrame:
    """One row per word of any of the three lexicons: its weight and its positive / negative entry counts.

    Counting entries per word keeps the meaning of a word listed under both
    polarities (it adds one to each) while the token stream joins a single row
    per word, so all three methods score from one join.
    """
    zero = F.lit(0).cast("long")
    parts = [
        weights.select("word", F.col("score").cast("long").alias("w_score"), *[zero.alias(c) for c in
                                                                               ("p_pos", "p_neg", "e_pos", "e_neg")]),
        polarity.select("word", zero.alias("w_score"), (F.col("category") == "positive").cast("long").alias("p_pos"),
                        (F.col("category") == "negative").cast("long").alias("p_neg"), zero.alias("e_pos"),
                        zero.alias("e_neg")),
        emotion_polarity.select("word", zero.alias("w_score"), zero.alias("p_pos"), zero.alias("p_neg"),
                                (F.col("category") == "positive").cast("long").alias("e_pos"),
                                (F.col("category") == "negative").cast("long").alias("e_neg")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    profile = union.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("w_score", "p_pos", "p_neg", "e_pos", "e_neg")])
    return checked_broadcast(profile)


def method_scores(flagged: DataFrame, profile: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(id, weighted, polarity, emotion): the three methods' net scores per document, from one join."""
    matched = flagged.join(profile, "word", "left")
    kept = F.coalesce(F.col("kept"), F.lit(False))

    def total(expr):
        return F.coalesce(F.sum(F.when(kept, expr)), F.lit(0)).cast("long")

    return matched.groupBy(id_col).agg(
        total(F.col("w_score")).alias("weighted"),
        total(F.col("p_pos") - F.col("p_neg")).alias("polarity"),
        total(F.col("e_pos") - F.col("e_neg")).alias("emotion"),
    )
