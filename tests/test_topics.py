"""Topics of made-up posts whose words are drawn from four planted topics."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexiscope.models.topics import fit_text_topics, fit_topics
from lexiscope.plans import insights
from lexiscope.sources.tables import POSTS
from tests.test_insights import post, write

TOPICS = {t: [f"{t}{chr(97 + k)}" for k in range(20)] for t in ("sea", "war", "art", "tax")}
COMMON = [f"common{chr(97 + k)}" for k in range(10)]


def planted(n: int = 800) -> list[tuple[int, str, list[str]]]:
    draw = random.Random(5)
    names = list(TOPICS)
    return [(k, names[k % 4], draw.choices(TOPICS[names[k % 4]], k=7) + draw.choices(COMMON, k=3)) for k in range(n)]


def test_planted_topics_are_found_whatever_the_layout(spark):
    rows = spark.createDataFrame(planted(), "post_id long, planted string, words array<string>")
    tokens = rows.select("post_id", "planted", F.explode("words").alias("word"))
    model = fit_topics(tokens, "post_id", 4)
    leading = [{w[:3] for w in words} for words in model.top_words()]
    assert sorted(leading, key=str) == sorted([{t} for t in TOPICS], key=str)
    found = (tokens.join(model.word_scores(tokens), "word").groupBy("post_id", "planted")
             .agg(model.topic(F.col("topic_scores")).alias("topic")))
    agreeing = {(next(iter(leading[r.topic])), r.planted): r["count"] for r in found.groupBy("topic", "planted").count().collect()}
    assert sum(n for (a, b), n in agreeing.items() if a == b) >= 0.98 * 800
    again = fit_topics(tokens.repartition(13, "word"), "post_id", 4)
    assert again.words == model.words and (again.given_topic == model.given_topic).all()


def test_topics_of_whole_texts_equal_those_of_their_words(spark):
    """Made-up texts, with repeated words and one text without any."""
    texts = spark.createDataFrame([*planted(), (900, "none", [])], "post_id long, planted string, words array<string>")
    whole = fit_text_topics(texts, "post_id", 4)
    single = fit_topics(texts.select("post_id", F.explode("words").alias("word")), "post_id", 4)
    assert whole.words == single.words and (whole.given_topic == single.given_topic).all()


def test_topic_sentiment_counts_every_post(spark, tmp_path):
    posts = [post(k, 1, " ".join(words) + (" good" if t == "sea" else ""), 1) for k, t, words in planted()]
    write(spark, tmp_path, "posts", [*posts, post(900, 1, None, 1), post(901, 1, "the", 1)], POSTS)
    write(spark, tmp_path, "stop_list", [("the", "core")], "word string, source string")
    write(spark, tmp_path, "word_weights", [("good", 3), ("taxa", -1)], "word string, score int")
    got = insights.topic_sentiment(spark, str(tmp_path), 4).collect()
    assert sum(r.n_posts for r in got) == 802
    unknown = next(r for r in got if r.topic is None)
    assert (unknown.n_posts, unknown.mean_score, unknown.words) == (2, 0.0, None)
    sea = next(r for r in got if r.words and any(w.startswith("sea") for w in r.words))
    assert sea.mean_score > 2.5 and sea.n_positive >= 195


def test_tables_without_words_give_one_row_or_none(spark, tmp_path):
    write(spark, tmp_path, "stop_list", [("the", "core")], "word string, source string")
    write(spark, tmp_path, "word_weights", [("good", 3)], "word string, score int")
    write(spark, tmp_path, "posts", [post(1, 1, "the", 1)], POSTS)
    assert [(r.topic, r.n_posts) for r in insights.topic_sentiment(spark, str(tmp_path)).collect()] == [(None, 1)]
