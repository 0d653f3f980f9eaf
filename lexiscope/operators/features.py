"""Per-document word statistics: entropy, dominant word and polarity sums.

All are single aggregates over one row per (document, distinct word); the
entropy uses ``H = log2(T) - (1/T) * sum(n log2 n)`` with ``T = sum(n)``, so no
window is needed to normalise first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.labels import token_polarity


def entropy_expr(n: Column) -> Column:
    """Aggregate expression: Shannon entropy in bits of the counts ``n`` of one document."""
    total = F.sum(n)
    s = F.sum(n * F.log2(n))
    return F.greatest(F.log2(total) - s / total, F.lit(0.0)) + F.lit(0.0)


def dominant_order() -> Column:
    """Most frequent first; ties to the smallest polarity, score, then word."""
    return F.struct(-F.col("n"), F.col("polarity"), F.col("score"), F.col("word"))


def scored_word_counts(tokens: DataFrame, weights: DataFrame, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, word, n, score, polarity): unmatched words score 0 and count as positive."""
    return score_counts(tokens.groupBy(id_col, *keep, "word").agg(F.count(F.lit(1)).alias("n")), weights)


def score_counts(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Adds score and polarity to word counts: unmatched words score 0 and count as positive."""
    return (
        counts.join(weights, "word", "left")
        .withColumn("score", F.coalesce(F.col("score"), F.lit(0)).cast("int"))
        .withColumn("polarity", token_polarity(F.col("score")))
    )


def document_features(scored: DataFrame, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, polarity, entropy, positive, negative) from ``scored_word_counts``."""
    return scored.groupBy(id_col, *keep).agg(
        F.min_by(F.col("polarity"), dominant_order()).alias("polarity"),
        entropy_expr(F.col("n")).alias("entropy"),
        F.coalesce(F.sum(F.when(F.col("score") > 0, F.col("score"))), F.lit(0)).cast("long").alias("positive"),
        F.coalesce(F.sum(F.when(F.col("score") < 0, F.col("score"))), F.lit(0)).cast("long").alias("negative"),
    )


def dominant_term(scored: DataFrame, id_col: str) -> DataFrame:
    """(id, word, n, score, polarity) of the most frequent word."""
    best = F.min_by(F.struct("word", "n", "score", "polarity"), dominant_order()).alias("best")
    return scored.groupBy(id_col).agg(best).select(id_col, "best.*")


def positional_sums(scored: DataFrame, id_col: str) -> DataFrame:
    """Polarity sums that read score positions from the first document.

    Words of each document are ranked by the dominant-word order.  P and M are
    the ranks holding a positive or a negative score in the document with the
    lowest id.  A document's ``positive`` sums its scores at ranks in P and is
    null if P reaches past its last rank (0 when P is empty); ``negative`` does
    the same over M, with null turned into 0.  The first document's ranks are
    one document's words, so that table is small and broadcast.
    """
    w = Window.partitionBy(id_col).orderBy(F.col("n").desc(), "polarity", "score", "word")
    ranked = scored.withColumn("rank", F.row_number().over(w))
    first_id = ranked.agg(F.min(id_col).alias(id_col))
    first = ranked.join(F.broadcast(first_id), id_col).select(
        "rank", (F.col("score") > 0).alias("in_p"), (F.col("score") < 0).alias("in_m")
    ).where(F.col("in_p") | F.col("in_m"))
    reach = first.agg(
        F.max(F.when(F.col("in_p"), F.col("rank"))).alias("p_max"),
        F.max(F.when(F.col("in_m"), F.col("rank"))).alias("m_max"),
    ).withColumn("_k", F.lit(0))
    per_doc = (
        ranked.join(F.broadcast(first), "rank", "left")
        .groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("in_p"), F.col("score")).otherwise(0)).alias("p_sum"),
            F.sum(F.when(F.col("in_m"), F.col("score")).otherwise(0)).alias("m_sum"),
        )
        .withColumn("_k", F.lit(0))
        .join(F.broadcast(reach), "_k", "left")
    )
    positive = F.when(F.col("p_max").isNull(), F.lit(0)).when(F.col("p_max") > F.col("rows"), F.lit(None)).otherwise(
        F.col("p_sum")
    )
    negative = F.when(F.col("m_max").isNull() | (F.col("m_max") > F.col("rows")), F.lit(0)).otherwise(F.col("m_sum"))
    return per_doc.select(id_col, positive.cast("long").alias("positive"), negative.cast("long").alias("negative"))
