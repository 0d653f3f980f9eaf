"""Quality rules: which documents read like trusted text rather than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  Two multinomials over the
buckets are counted: one over the trusted documents, one over all of them.  A document's
score is the mean, over its n-grams, of log(trusted probability / raw probability), after
importance resampling for language models (Xie et al., 2023), but every document is judged
by the same fixed threshold instead of being drawn at random.

Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = -0.08
PRIOR_COUNT = 20.0

WHITESPACE = r"[\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE), lambda w: w != "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(hashes: Column) -> Column:
    """The hash of every two neighbours: word pairs from words, windows of three words from pairs."""
    n = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))


def _bucket(hashed: Column, buckets: int) -> Column:
    """The bucket of a word or word pair; ``buckets`` is a power of two."""
    return hashed.bitwiseAND(F.lit(buckets - 1)).cast("int")


def _repeated_words(keyed: Column) -> Column:
    """How many word positions lie in a three-word window whose text occurs more than once.

    ``keyed`` is the sorted array of (hash, position) of the windows, so equal windows stand side by
    side.  The positions of those with an equal neighbour, sorted again, each cover up to three
    words that the window before did not.
    """
    n = F.size(keyed)
    beside = F.arrays_zip(keyed.alias("x"), F.concat(F.array(F.lit(None)), F.slice(keyed, 1, F.greatest(n - 1, F.lit(0)))).alias("a"),
                          F.slice(keyed, 2, n).alias("b"))
    repeated = F.filter(beside, lambda y: F.coalesce(y["x"]["h"] == y["a"]["h"], F.lit(False))
                        | F.coalesce(y["x"]["h"] == y["b"]["h"], F.lit(False)))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda y: y["x"]["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def bucket_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(P(bucket | trusted) / P(bucket | all documents)) for each bucket.

    Both are counted whole.  ``trusted`` holds the doc_id of the trusted documents; their number grows
    with the corpus, so they are joined by shuffle at every size.  Each bucket's ratio is shrunk
    towards 1 by ``PRIOR_COUNT`` occurrences, so buckets that a small trusted set has barely used say
    little, and buckets that it never uses get a finite score.  Only one pair of counts per bucket
    reaches the driver.
    """
    chosen = trusted.select("doc_id", F.lit(1).alias("is_trusted")).distinct()
    marked = docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), "doc_id", "left")
    hashed = marked.select("is_trusted", _word_hashes(text_words(F.col("text"))).alias("h"))
    ngrams = F.transform(F.concat("h", _joined(F.col("h"))), lambda h: _bucket(h, buckets))
    counts = (hashed.select("is_trusted", F.explode(ngrams).alias("b"))
              .groupBy("b").agg(F.count(F.lit(1)).alias("raw"), F.count("is_trusted").alias("good")).collect())
    n_raw = sum(r["raw"] for r in counts)
    n_good = sum(r["good"] for r in counts)
    ratios = [0.0] * buckets
    for r in counts if n_good else []:
        expected = n_good * r["raw"] / n_raw
        ratios[r["b"]] = math.log((r["good"] + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ratios


def quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE,
                  buckets: int = BUCKETS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the measures, ``score`` and the verdict ``kept`` of each row.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed (fewer than 50 words, or over half of them in repeated three-word windows),
    score (mean log-likelihood ratio; null without words) and kept.  Columns of ``docs`` with
    these names are replaced.  A null or blank text has no words and fails.  Without trusted
    documents every score is 0 and only the base rules decide.  Copies get equal verdicts.
    """
    # One constant array: the text is split once, when the plan is optimised.
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in bucket_log_ratios(docs, trusted, buckets))), ","
                     ).cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        *[c for c in docs.columns if c not in MEASURES],
        text_words(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.length(text).cast("long").alias("_chars"),
        F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")).cast("long").alias("_plain"),
    )
    hashed = split.withColumn("_hashes", _word_hashes(F.col("_words"))).withColumn("_pairs", _joined(F.col("_hashes")))

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.get(ratios, _bucket(h, buckets)))

    scored = hashed.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        _joined(F.col("_pairs")).alias("_windows"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        (F.col("_chars") - F.col("_plain")).alias("n_symbols"),
        (total("_hashes") + total("_pairs")).alias("_total"),
    )
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    keyed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    measured = scored.withColumn("_keyed", F.when(has_repeats, keyed)).withColumn(
        "n_repeat_words", F.when(F.col("_keyed").isNotNull(), _repeated_words(F.col("_keyed"))).otherwise(F.lit(0).cast("long")),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
                 ).withColumn("score", F.when(F.col("n_words") > 0, F.col("_total") / (2 * F.col("n_words") - 1))
                 ).withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= min_score))
    # The measures leave as one generated row, so that a filter on them later doesn't work them out again.
    return measured.select(*[c for c in docs.columns if c not in MEASURES], F.inline(F.array(F.struct(*MEASURES))))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
