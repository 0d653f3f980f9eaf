"""Relational results do not depend on how the input is partitioned."""

import random

import pytest

from lexiscope.operators.posts import current_posts
from lexiscope.operators.sentiment import weighted_scores, weights_lexicon
from lexiscope.operators.terms import tfidf
from lexiscope.operators.tokens import flag_stopwords, stop_words, term_counts, tokenize_outer
from lexiscope.sources.tables import POSTS

WORDS = ["good", "bad", "the", "meh", "café", "don't", "x", "y", "z"]


def feed(seed):
    rng = random.Random(seed)
    rows = []
    for pid in range(1, 60):
        for v in range(1, rng.randint(1, 3) + 1):
            body = " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 8))) if rng.random() > 0.1 else None
            rows.append((pid, v, pid % 4, None, None, None, "en", "web", rng.random() < 0.1, body))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_and_tfidf_ignore_partitioning(spark, seed):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [r[:3] + (t0, None, t0) + r[6:] for r in feed(seed)]
    stop = stop_words(spark.createDataFrame([("the", "core")], "word string, source string"))
    lex = weights_lexicon(spark.createDataFrame([("good", 3), ("bad", -2), ("meh", 0)], "word string, score int"))

    def run(df):
        cur = current_posts(df, ["post_id", "body"])
        flagged = flag_stopwords(tokenize_outer(cur, "post_id", "body"), stop)
        scores = weighted_scores(flagged, lex)
        counts = term_counts(flagged.where("kept").select("post_id", "word"), ("post_id",))
        return scores, tfidf(counts, ("post_id",), materialize=False)

    base = spark.createDataFrame(rows, POSTS)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, POSTS).repartition(7)
    for a, b in zip(run(base), run(other)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
