"""Token tables: one row per token occurrence.

Documents are exploded where they already sit.  Current posts come out of a
hash aggregate on ``post_id``, so every per-post step after the explode (stop
word flags, lexicon lookups, per-post sums) runs without another shuffle; word
lists are joined by checked broadcast, which keeps the stream side's
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import token_array
from lexiscope.operators.joins import checked_broadcast

PLACEHOLDER = "the"


def stop_words(stop_list: DataFrame) -> DataFrame:
    """Distinct stop words; a word listed under several sources appears once."""
    return checked_broadcast(stop_list.select("word").where(F.col("word").isNotNull()).distinct())


def tokenize(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, pos, word): tokens of the lower-cased text, ``pos`` counting from 1."""
    return docs.select(
        id_col, *keep, F.posexplode(token_array(text_col)).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def tokenize_outer(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """As ``tokenize``, but a document without tokens keeps one row with null pos and word."""
    return docs.select(
        id_col, *keep, F.posexplode_outer(token_array(text_col)).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def count_words(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, word, n): how often each distinct word stands in each text; a text without tokens keeps a null row."""
    words = docs.select(id_col, *keep, F.sort_array(token_array(text_col)).alias("_words"))
    return _counted(words).select(id_col, *keep, F.explode_outer("_counts").alias("_count")).select(id_col, *keep, "_count.word", "_count.n")


def count_kept_words(docs: DataFrame, stop: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = (),
                     placeholder: str | None = None) -> DataFrame:
    """(id, *keep, word, n, total): as ``count_words`` without stop words; ``total`` is the number of words the text keeps.

    A text that keeps none has no row, or one of the ``placeholder`` if there is one.
    Stop words are taken out inside the text's own row, so its total needs no grouping of the counts.
    """
    own = kept_words(docs, stop, id_col, text_col, keep).withColumnRenamed("words", "_words")
    if placeholder is not None:
        own = own.withColumn("_words", F.when(F.size("_words") == 0, F.array(F.lit(placeholder))).otherwise(F.col("_words")))
    return (
        _counted(own)
        .select(id_col, *keep, F.size("_words").cast("long").alias("total"), F.explode_outer("_counts").alias("_count"))
        .where(F.col("_count").isNotNull())  # a plain explode would have Spark test each list beforehand, counting it twice
        .select(id_col, *keep, "_count.word", "_count.n", "total")
    )


def kept_words(docs: DataFrame, stop: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, words): the sorted words of each text without stop words, each as often as it stands there."""
    listed = stop.agg(F.collect_set("word").alias("_stop"))
    words = docs.select(id_col, *keep, token_array(text_col).alias("_words")).crossJoin(F.broadcast(listed))
    own = words.select(id_col, *keep, "_words", F.array_intersect("_words", "_stop").alias("_own"))
    left = F.when(F.size("_own") > 0, F.filter("_words", lambda w: ~F.array_contains("_own", w))).otherwise(F.col("_words"))
    return own.select(id_col, *keep, F.sort_array(left).alias("words"))


def _counted(words: DataFrame) -> DataFrame:
    """Adds ``_counts``, the distinct ``_words`` (sorted) of each text with their counts; null for a text without any.

    A text is counted inside its own row: a word's count is the distance from its first place to that of the
    next word.  So no task holds a table of all words of all its texts.
    """
    place = F.transform(
        F.zip_with("_words", F.concat(F.array(F.lit(None).cast("string")), "_words"), lambda w, before: F.when(~w.eqNullSafe(before), w)),
        lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    ends = F.concat(F.transform(F.slice("_first", 2, F.size("_first")), lambda x: x["at"]), F.array(F.size("_words")))
    counts = F.zip_with("_first", ends, lambda x, end: F.struct(x["word"].alias("word"), (end - x["at"]).cast("long").alias("n")))
    return (words.withColumn("_first", F.filter(place, lambda x: x["word"].isNotNull()))
            .withColumn("_counts", F.when(F.size("_words") > 0, counts)))


def flag_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Adds ``kept``: true for a token that is not a stop word, false for a stop word, null for no token."""
    flags = stop.select("word", F.lit(True).alias("_stop"))
    return (
        tokens.join(flags, "word", "left")
        .withColumn("kept", F.when(F.col("word").isNotNull(), F.col("_stop").isNull()))
        .drop("_stop")
    )


def remove_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Tokens whose word is not a stop word (exact comparison); order and repeats kept."""
    return tokens.join(stop, "word", "left_anti")


def with_placeholder(flagged: DataFrame, id_col: str) -> DataFrame:
    """Kept tokens, plus one placeholder token for each document that keeps none.

    ``flagged`` must come from ``flag_stopwords`` over ``tokenize_outer`` and be
    clustered on ``id_col`` (documents repartitioned by id before the explode),
    so the per-document window needs no shuffle.
    """
    w = Window.partitionBy(id_col)
    marked = flagged.withColumn("_n_kept", F.count_if(F.col("kept")).over(w)).withColumn(
        "_first", F.min(F.coalesce(F.col("pos"), F.lit(0))).over(w)
    )
    keep_row = F.coalesce(F.col("kept"), F.lit(False)) | (
        (F.col("_n_kept") == 0) & (F.coalesce(F.col("pos"), F.lit(0)) == F.col("_first"))
    )
    return (
        marked.where(keep_row)
        .withColumn("word", F.when(F.col("_n_kept") == 0, F.lit(PLACEHOLDER)).otherwise(F.col("word")))
        .drop("_n_kept", "_first", "kept")
    )


def match_lexicon(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token rows that have an entry, with the entry's other columns (fans out on repeated words)."""
    return tokens.join(lexicon, "word", "inner")


def term_counts(tokens: DataFrame, keys: tuple[str, ...], word: str = "word") -> DataFrame:
    """Occurrences ``n`` per key and word."""
    return tokens.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("n"))


def word_totals(doc_counts: DataFrame, doc_col: str) -> DataFrame:
    """Per word: total occurrences and the number of documents holding it.

    ``doc_counts`` has one row per document and word, so ``df`` is a plain
    count; the aggregate combines map-side, so a very common word is not sent
    to one task as a mass of document ids.
    """
    return doc_counts.groupBy("word").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("df"))
