"""Lexicon sentiment of current posts, its evaluation against gold labels, and reports."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.labels import SENTIMENT_CLASSES, three_way
from lexiscope.operators import evaluation as ev
from lexiscope.operators import sentiment as sent
from lexiscope.plans import inputs
from lexiscope.operators.joins import checked_broadcast
from lexiscope.plans.posts import utc_day
from lexiscope.storage import stored

MICROS_PER_HOUR = 3_600_000_000


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, score, predicted) from the weighted lexicon; unmatched posts score 0, neutral."""
    return sent.weighted_scores(inputs.flagged_tokens(spark, data_dir), inputs.weights(spark, data_dir))


def polarity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sent.polarity_counts(inputs.flagged_tokens(spark, data_dir), inputs.polarity(spark, data_dir))


def emotion_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sent.polarity_counts(inputs.flagged_tokens(spark, data_dir), inputs.emotion_polarity(spark, data_dir))


def _label_join(spark: SparkSession, data_dir: str, lexicon: DataFrame) -> DataFrame:
    docs = inputs.posts(spark, data_dir, inputs.TEXT).join(
        inputs.gold(spark, data_dir).withColumnRenamed("label", "gold"), "post_id", "left"
    )
    flagged = inputs.flagged_tokens(spark, data_dir, keep=("gold",), docs=docs)
    return sent.polarity_counts(flagged, lexicon, label_col="gold")


def polarity_sentiment_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity counts where a match also needs the lexicon category to equal the post's gold label."""
    return _label_join(spark, data_dir, inputs.polarity(spark, data_dir))


def emotion_sentiment_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_join(spark, data_dir, inputs.emotion_polarity(spark, data_dir))


def emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept matches per post for each of the ten emotion-lexicon categories."""
    return sent.emotion_profile(inputs.flagged_tokens(spark, data_dir), inputs.emotions(spark, data_dir))


def _pairs(scores: DataFrame, gold: DataFrame) -> DataFrame:
    """(predicted, actual) for posts with a non-null gold label."""
    return scores.join(gold.where(F.col("label").isNotNull()), "post_id").select(
        "predicted", F.col("label").alias("actual")
    )


METHODS = ("weighted", "polarity", "emotion")


def _method_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the three lexicon methods, one row per method.

    The corpus is tokenised once and joined once against a per-word profile
    of all three lexicons; one aggregate per post gives the three scores and
    one aggregate over the labelled posts gives all 27 cells.
    """
    profile = sent.lexicon_profile(
        inputs.weights(spark, data_dir), inputs.polarity(spark, data_dir), inputs.emotion_polarity(spark, data_dir)
    )
    scores = sent.method_scores(inputs.flagged_tokens(spark, data_dir), profile)
    labelled = scores.join(inputs.gold(spark, data_dir).where(F.col("label").isNotNull()), "post_id")
    predicted = labelled.select(
        F.col("label").alias("actual"), *[three_way(F.col(m)).alias(m) for m in METHODS]
    )
    # One aggregate: the per-method cell rows are computed side by side, then stacked.
    wide = predicted.agg(*[F.struct(F.lit(m).alias("method"), *ev.cell_aggregates(
        SENTIMENT_CLASSES, predicted=m, actual="actual")).alias(m) for m in METHODS])
    return wide.select(F.explode(F.array(*[F.col(m) for m in METHODS])).alias("r")).select("r.*")


def compare_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per lexicon method and class against gold sentiment labels."""
    return ev.class_metrics(_method_cells(spark, data_dir), SENTIMENT_CLASSES, keep=("method",))


def compare_lexicons_marginal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells rebuilt from class totals alone (positions paired, not documents)."""
    return ev.marginal_confusion(_method_cells(spark, data_dir), SENTIMENT_CLASSES, keep=("method",))


def _weighted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(weighted_sentiment(spark, data_dir), inputs.gold(spark, data_dir))
    return ev.confusion_cells(pairs, SENTIMENT_CLASSES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-lexicon predictions against gold sentiment, all nine cells."""
    return ev.confusion_long(_weighted_cells(spark, data_dir), SENTIMENT_CLASSES)


def overall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.overall_report(_weighted_cells(spark, data_dir), SENTIMENT_CLASSES)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.class_report(_weighted_cells(spark, data_dir), SENTIMENT_CLASSES)


def significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.significance_report(_weighted_cells(spark, data_dir), SENTIMENT_CLASSES)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the kept-token stream each lexicon covers, before any scoring."""
    names = ("weighted", "polarity", "emotion")
    lexicons = {
        "weighted": inputs.weights(spark, data_dir).select("word"),
        "polarity": inputs.polarity(spark, data_dir).select("word").distinct(),
        "emotion": inputs.emotion_polarity(spark, data_dir).select("word").distinct(),
    }
    kept = inputs.kept_counts(spark, data_dir)
    for name, lex in lexicons.items():
        kept = kept.join(checked_broadcast(lex.withColumn(f"in_{name}", F.lit(True))), "word", "left")
    flags = {n: F.coalesce(F.col(f"in_{n}"), F.lit(False)) for n in names}
    # Per (post, word) counts feed both the per-word and the per-post totals: tokenise once.
    pairs = stored(kept.select("post_id", "word", "n", *[flags[n].alias(f"in_{n}") for n in names]), "covered_words")
    per_word = pairs.groupBy("word").agg(
        F.sum("n").alias("n"), *[F.max(f"in_{n}").alias(f"in_{n}") for n in names]
    )
    per_post = pairs.groupBy("post_id").agg(*[F.max(f"in_{n}").alias(f"in_{n}") for n in names])
    word_side = per_word.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("all_tokens"),
        *[F.coalesce(F.sum(F.when(F.col(f"in_{n}"), F.col("n"))), F.lit(0)).alias(f"tok_{n}") for n in names],
        *[F.count_if(F.col(f"in_{n}")).alias(f"words_{n}") for n in names],
    ).withColumn("_k", F.lit(0))
    post_side = per_post.agg(*[F.count_if(F.col(f"in_{n}")).alias(f"posts_{n}") for n in names]).withColumn(
        "_k", F.lit(0)
    )
    both = word_side.join(post_side, "_k")
    rows = [
        F.struct(
            F.lit(n).alias("lexicon"),
            F.col(f"tok_{n}").cast("long").alias("matched_tokens"),
            F.col(f"words_{n}").cast("long").alias("matched_words"),
            F.col(f"posts_{n}").cast("long").alias("matched_posts"),
            F.when(F.col("all_tokens") > 0, F.col(f"tok_{n}") / F.col("all_tokens")).alias("token_share"),
        )
        for n in names
    ]
    return both.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _class_counts(group_cols, scored: DataFrame) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("predicted") == "positive").alias("n_positive"),
        F.count_if(F.col("predicted") == "neutral").alias("n_neutral"),
        F.count_if(F.col("predicted") == "negative").alias("n_negative"),
        F.sum("score").alias("total_score"),
    )


def _scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with their weighted score; both sides are clustered on post_id, so the join does not shuffle."""
    cols = ["post_id", "author_id", "created_at", "lang", "source_app"]
    return inputs.posts(spark, data_dir, cols).join(weighted_sentiment(spark, data_dir), "post_id")


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts and how their weighted sentiment splits.

    The aggregate combines map-side, so the account holding a tenth of all
    posts sends one partial row per task to the shuffle.
    """
    out = _class_counts(("author_id",), _scored_posts(spark, data_dir))
    return out.withColumn("total_score", F.col("total_score").cast("long")).withColumn(
        "mean_score", F.col("total_score") / F.col("n_posts")
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day: posts by predicted class and their mean weighted score."""
    scored = _scored_posts(spark, data_dir).withColumn("day", utc_day(F.col("created_at")))
    out = _class_counts(("day",), scored)
    return out.withColumn("mean_score", F.col("total_score") / F.col("n_posts")).drop("total_score")


def sentiment_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts per (lang, source_app) with subtotals per dimension and a grand total.

    A subtotal's absent dimension reads ``ALL``; a null language stays null, as
    ``grouping()`` tells the two apart.
    """
    scored = _scored_posts(spark, data_dir)
    out = scored.cube("lang", "source_app").agg(
        F.grouping("lang").alias("_gl"),
        F.grouping("source_app").alias("_gs"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("predicted") == "positive").alias("n_positive"),
        F.count_if(F.col("predicted") == "neutral").alias("n_neutral"),
        F.count_if(F.col("predicted") == "negative").alias("n_negative"),
        F.avg("score").alias("mean_score"),
    )
    return out.select(
        F.when(F.col("_gl") == 1, F.lit("ALL")).otherwise(F.col("lang")).alias("lang"),
        F.when(F.col("_gs") == 1, F.lit("ALL")).otherwise(F.col("source_app")).alias("source_app"),
        "n_posts",
        "n_positive",
        "n_neutral",
        "n_negative",
        "mean_score",
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weighted scores per gold sentiment class.

    ``percentile_approx`` keeps a bounded sketch per class, so a class holding
    most posts costs no more memory than a small one; rank error is at most
    ``n / accuracy``.
    """
    scored = weighted_sentiment(spark, data_dir).join(
        inputs.gold(spark, data_dir).where(F.col("label").isNotNull()), "post_id"
    )
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "label", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def hour_start(ts) -> F.Column:
    """Start of the UTC hour of a timestamp."""
    micros = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the hourly stream: per UTC creation hour, current posts by predicted class."""
    scored = _scored_posts(spark, data_dir).withColumn("hour", hour_start(F.col("created_at")))
    return _class_counts(("hour",), scored).drop("total_score")


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gold sentiment class: how often the three lexicon methods agree with each other and with the label.

    One row per class of labelled current posts: n_posts, n_all_agree (the
    three predictions are equal), n_all_correct, n_none_correct, and the
    posts each method gets right.  All from one tokenisation and one join.
    """
    profile = sent.lexicon_profile(
        inputs.weights(spark, data_dir), inputs.polarity(spark, data_dir), inputs.emotion_polarity(spark, data_dir)
    )
    scores = sent.method_scores(inputs.flagged_tokens(spark, data_dir), profile)
    labelled = scores.join(inputs.gold(spark, data_dir).where(F.col("label").isNotNull()), "post_id")
    pred = {m: three_way(F.col(m)) for m in METHODS}
    right = {m: pred[m] == F.col("label") for m in METHODS}
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if((pred["weighted"] == pred["polarity"]) & (pred["polarity"] == pred["emotion"])).alias("n_all_agree"),
        F.count_if(right["weighted"] & right["polarity"] & right["emotion"]).alias("n_all_correct"),
        F.count_if(~right["weighted"] & ~right["polarity"] & ~right["emotion"]).alias("n_none_correct"),
        *[F.count_if(right[m]).alias(f"n_{m}_correct") for m in METHODS],
    )


def lexicon_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weighted-lexicon word met in labelled posts: how often its sign agrees with the posts' gold labels.

    A word with a positive score agrees with a positive post and disagrees
    with a negative one (and the reverse for a negative score); neutral posts
    and zero scores count neither way.  One row per word: score,
    occurrences, n_posts, n_agree, n_disagree and agreement =
    n_agree / (n_agree + n_disagree), null when both are 0.  Entries that
    mostly disagree are candidates to fix or drop.
    """
    gold = inputs.gold(spark, data_dir).where(F.col("label").isNotNull())
    docs = inputs.posts(spark, data_dir, inputs.TEXT).join(gold, "post_id")
    flagged = inputs.flagged_tokens(spark, data_dir, keep=("label",), docs=docs).where(F.col("kept"))
    matched = flagged.join(inputs.weights(spark, data_dir), "word")
    per_post = matched.groupBy("post_id", "word").agg(
        F.count(F.lit(1)).alias("n"), F.first("score").alias("score"), F.first("label").alias("label")
    )
    agree = ((F.col("score") > 0) & (F.col("label") == "positive")) | ((F.col("score") < 0) & (F.col("label") == "negative"))
    disagree = ((F.col("score") > 0) & (F.col("label") == "negative")) | ((F.col("score") < 0) & (F.col("label") == "positive"))
    out = per_post.groupBy("word").agg(
        F.first("score").alias("score"),
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(agree).alias("n_agree"),
        F.count_if(disagree).alias("n_disagree"),
    )
    total = F.col("n_agree") + F.col("n_disagree")
    return out.withColumn("agreement", F.when(total > 0, F.col("n_agree") / total))
