"""Reports that explain sentiment: what changed it, who and what it is about, and how far labels can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.functions.labels import SENTIMENT_CLASSES, three_way, valid_label
from lexiscope.functions.text import HANDLE_PATTERN, strip_handles, strip_urls, token_array
from lexiscope.models.topics import fit_text_topics
from lexiscope.operators import tokens as tok
from lexiscope.operators.sentiment import weighted_scores
from lexiscope.operators.posts import is_well_formed
from lexiscope.plans import inputs
from lexiscope.plans.sentiment import utc_day
from lexiscope.sources.tables import read_table

HASHTAG_PATTERN = r"(?:^|\p{IsWhite_Space})#([\p{L}\p{M}\p{Nd}_]+)"
NEGATOR_PATTERN = r"^(no|not|never|without|.*n['\x{2019}]t)$"


def labels_as_seen(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every gold label with the version of the post that was live when the label was given.

    ``status`` tells what became of the post since: same, edited, deleted, or unknown where no version was
    live then.  Labels and versions meet in one join by post, and one aggregate picks both the version seen
    and the latest one.  With ``out_dir`` the table is also written.
    """
    labels = inputs.labels(spark, data_dir).where(F.col("label").isNotNull()).select("post_id", "task", "label", "labeled_at")
    made = F.coalesce("edited_at", "created_at")
    versions = (read_table(spark, data_dir, "posts").where(is_well_formed())
                .select("post_id", F.struct("version", "body", "is_deleted").alias("v"), made.alias("made_at")).distinct())
    live = ~F.col("v.is_deleted") & (F.col("made_at") <= F.col("labeled_at"))
    met = labels.join(versions, "post_id", "left").groupBy("post_id", "task").agg(
        F.first("label").alias("label"),
        F.max_by("v", F.when(live, F.col("v.version"))).alias("seen"),
        F.max_by("v", F.col("v.version")).alias("latest"))
    status = (F.when(F.col("seen").isNull(), "unknown").when(F.col("latest.is_deleted"), "deleted")
              .when(~F.col("seen.body").eqNullSafe(F.col("latest.body")), "edited").otherwise("same"))
    table = met.select("post_id", "task", "label", "seen.version", "seen.body", status.alias("status"))
    if out_dir is not None:
        table.write.mode("overwrite").parquet(f"{out_dir}/labelled_texts")
    return table


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator and task, how often valid labels equal the gold label, also over labels that others share.

    A post's only label always equals its gold label, so ``shared_agreement`` counts only posts that another
    annotator labelled too.
    """
    rows = read_table(spark, data_dir, "post_labels").withColumn("label", valid_label(F.col("label"), F.col("task"))).distinct()
    valid = F.when(F.col("label").isNotNull(), F.col("annotator"))
    others = rows.groupBy("post_id", "task").agg((F.min(valid) != F.max(valid)).alias("shared"))
    gold = inputs.labels(spark, data_dir).select("post_id", "task", F.col("label").alias("chosen"))
    counted = F.col("label").isNotNull() & F.col("chosen").isNotNull()
    matching, shared = F.col("label") == F.col("chosen"), F.coalesce("shared", F.lit(False))
    totals = rows.join(gold, ["post_id", "task"]).join(others, ["post_id", "task"]).groupBy("annotator", "task").agg(
        F.count_if(counted).alias("n_labels"), F.count_if(counted & matching).alias("n_matching"),
        F.count_if(counted & shared).alias("n_shared"), F.count_if(counted & shared & matching).alias("_both"))
    return totals.select("annotator", "task", "n_labels", "n_matching", _share("n_matching", "n_labels").alias("agreement"),
                         "n_shared", _share("_both", "n_shared").alias("shared_agreement"))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted lexicon lacks, with their smoothed log-odds between positive and negative posts."""
    posts = inputs.labelled_posts(spark, data_dir).where(F.col("label").isin("positive", "negative"))
    positive, negative = (F.count_if(F.col("label") == c) for c in ("positive", "negative"))
    n = posts.agg(positive.alias("p"), negative.alias("n")).first()
    known = read_table(spark, data_dir, "word_weights").select("word")
    kept = inputs.flagged_tokens(spark, data_dir, keep=("label",), docs=posts).where("kept").join(known, "word", "left_anti")
    counts = (kept.select("post_id", "label", "word").distinct().groupBy("word")
              .agg(positive.alias("n_positive"), negative.alias("n_negative")))
    lean = F.log2((F.col("n_positive") + 0.5) / (n["p"] + 1) / ((F.col("n_negative") + 0.5) / (n["n"] + 1)))
    return counts.withColumn("lean", lean)


def _week(time: Column) -> Column:
    """The Monday of a time's week, in UTC."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every lexicon word moved the mean sentiment of a week against the latest earlier week with posts.

    A word's contribution is the sum of its scores over all posts of the week.  Each one is added to its own
    week and taken from the next, so no join between weeks is needed.
    """
    docs = inputs.posts(spark, data_dir, ["post_id", "created_at", "body"]).withColumn("week", _week(F.col("created_at")))
    sizes = docs.groupBy("week").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("week")  # one row a week
    weeks = sizes.select("week", "n", F.lead("week").over(order).alias("following"), F.lag("week").over(order).isNull().alias("first"))
    tokens = inputs.flagged_tokens(spark, data_dir, keep=("week",), docs=docs.select("post_id", "week", "body")).where("kept")
    sums = tokens.join(inputs.weights(spark, data_dir), "word").groupBy("week", "word").agg(F.sum("score").alias("score"))
    own = sums.join(F.broadcast(weeks), "week").withColumn("value", F.col("score") / F.col("n"))
    zero = F.lit(0.0)
    sides = F.array(
        F.struct(F.when(~F.col("first"), F.col("week")).alias("week"), F.col("value").alias("contribution"), zero.alias("previous")),
        F.struct(F.col("following").alias("week"), zero.alias("contribution"), F.col("value").alias("previous")))
    return (own.select("word", F.explode(sides).alias("s")).select("word", "s.*").where(F.col("week").isNotNull())
            .groupBy("week", "word").agg(F.sum("contribution").alias("contribution"), F.sum("previous").alias("previous"))
            .withColumn("change", F.col("contribution") - F.col("previous")))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sentiment of the current posts that mention each handle and hashtag.

    Counts are taken per author first, so a name that a third of all posts mention is added up by many tasks.
    """
    docs = inputs.posts(spark, data_dir, ["post_id", "author_id", "body"])
    tokens = inputs.flagged_tokens(spark, data_dir, keep=("author_id", "names"), docs=docs.withColumn("names", _names(F.col("body"))))
    scored = weighted_scores(tokens.withColumn("post", F.struct("post_id", "author_id", "names")), inputs.weights(spark, data_dir), "post")
    found = scored.select("post.author_id", "score", "predicted", F.explode("post.names").alias("name"))
    classes = [F.count_if(F.col("predicted") == c).alias(f"n_{c}") for c in ("positive", "neutral", "negative")]
    by_author = found.groupBy("name", "author_id").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("score").alias("total"), *classes)
    sums = ["n_posts", "n_positive", "n_neutral", "n_negative", "total"]
    return (by_author.groupBy("name").agg(F.count(F.lit(1)).alias("n_authors"), *[F.sum(c).alias(c) for c in sums])
            .select("name.kind", "name.name", "n_posts", "n_authors", "n_positive", "n_neutral", "n_negative",
                    (F.col("total") / F.col("n_posts")).alias("mean_score")))


def _names(body: Column) -> Column:
    """The distinct handles and hashtags of a text, as (kind, name) in lower case."""
    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), F.lower(x).alias("name")))

    handles = F.regexp_extract_all(body, F.lit(HANDLE_PATTERN), 2)
    tags = F.filter(F.regexp_extract_all(body, F.lit(HASHTAG_PATTERN), 1), lambda x: x.rlike(r"\p{L}"))
    return F.array_distinct(F.concat(named("handle", handles), named("hashtag", tags)))


def negated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon words that stand right after a negation, and the points they add the wrong way.

    Each post's words are marked inside its own row, so no task sorts the words of all its posts.
    """
    words = inputs.posts(spark, data_dir, inputs.TEXT).select(token_array("body").alias("words"))
    before = F.concat(F.array(F.lit(None).cast("string")), "words")
    uses = words.select(F.sort_array(F.zip_with("words", before, lambda word, last: F.struct(
        word.alias("word"), (~F.coalesce(last.rlike(NEGATOR_PATTERN), F.lit(False))).alias("plain")))).alias("uses"))
    # Sorted, a word's negated uses come first, so the first use tells whether the post has any.
    last = F.concat(F.array(F.lit(None).cast("struct<word:string,plain:boolean>")), "uses")
    marked = uses.select(F.explode_outer(F.zip_with("uses", last, lambda use, last: F.struct(
        use["word"].alias("word"), (~use["plain"]).alias("negated"), (~use["word"].eqNullSafe(last["word"])).alias("first")))).alias("use"))
    kept = tok.flag_stopwords(marked.select("use.*"), inputs.stop(spark, data_dir)).where("kept")
    return (kept.join(inputs.weights(spark, data_dir), "word").groupBy("word", "score")
            .agg(F.count(F.lit(1)).alias("n_uses"), F.count_if("negated").alias("n_negated"),
                 F.count_if(F.col("negated") & F.col("first")).alias("n_posts"))
            .where("n_negated > 0").withColumn("misread", F.col("score") * F.col("n_negated")))


def topic_sentiment(spark: SparkSession, data_dir: str, n_topics: int = 8) -> DataFrame:
    """Size and weighted sentiment of each topic that the current posts talk about, with its leading words.

    Topics are learned from the posts' words without stop words, links and handles, and numbered from the largest.  Every post
    counts for its most probable topic; posts without a word that the topics know have a null topic.
    """
    tokens = inputs.flagged_tokens(spark, data_dir)
    plain = inputs.posts(spark, data_dir, inputs.TEXT).withColumn("body", strip_urls(strip_handles(F.col("body"))))
    model = fit_text_topics(tok.kept_words(plain, inputs.stop(spark, data_dir), "post_id", "body"), "post_id", n_topics)
    known = tokens.join(inputs.weights(spark, data_dir), "word", "left").join(F.broadcast(model.word_scores(tokens)), "word", "left")
    posts = known.groupBy("post_id").agg(
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("score"))), F.lit(0)).alias("score"),
        model.topic(F.when(F.col("kept"), F.col("topic_scores"))).alias("topic")).withColumn("predicted", three_way(F.col("score")))
    leading = F.array(*[F.array(*map(F.lit, words)).cast("array<string>") for words in model.top_words()])
    return posts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("mean_score"),
        *[F.count_if(F.col("predicted") == c).alias(f"n_{c}") for c in SENTIMENT_CLASSES],
    ).select("topic", F.get(leading, F.col("topic")).alias("words"), "n_posts", "n_positive", "n_neutral", "n_negative", "mean_score")
