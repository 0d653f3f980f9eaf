"""Mentions and seen labels on hand-made rows."""

from __future__ import annotations

import datetime

from lexiscope.plans import insights
from lexiscope.sources.tables import POSTS


def at(hour: int) -> datetime.datetime:
    return datetime.datetime(2026, 3, 2, hour, tzinfo=datetime.timezone.utc)


def post(post_id, version, body, hour, deleted=False, author=1):
    return {"post_id": post_id, "version": version, "author_id": author, "created_at": at(1), "edited_at": at(hour) if version > 1 else None,
            "ingested_at": at(hour), "lang": "en", "source_app": "web", "is_deleted": deleted, "body": None if deleted else body}


def write(spark, folder, name, rows, schema):
    columns = schema.names if hasattr(schema, "names") else [c.split()[0] for c in schema.split(", ")]
    spark.createDataFrame([tuple(r[c] for c in columns) if isinstance(r, dict) else r for r in rows], schema).write.parquet(
        f"{folder}/{name}.parquet")


def test_labels_go_with_the_text_that_was_live(spark, tmp_path):
    posts = [post(1, 1, "same", 1), post(1, 1, "same", 1), post(2, 1, "old", 1), post(2, 2, "new", 5), post(3, 1, "gone", 1),
             post(3, 2, None, 6, deleted=True), post(4, 1, "late", 1)]
    labels = [(k, "sentiment", " Positive", "ann", at(3)) for k in (1, 2, 3, 9)] + [(4, "sentiment", "neutral", "ann", at(0)),
                                                                                 (1, "moderation", "unsure", "ann", at(3))]
    write(spark, tmp_path, "posts", posts, POSTS)
    write(spark, tmp_path, "post_labels", labels, "post_id long, task string, label string, annotator string, labeled_at timestamp")
    got = {r.post_id: (r.version, r.body, r.status) for r in insights.labels_as_seen(spark, str(tmp_path)).collect()}
    assert got == {1: (1, "same", "same"), 2: (1, "old", "edited"), 3: (1, "gone", "deleted"), 4: (None, None, "unknown"),
                   9: (None, None, "unknown")}


def test_mentions_of_odd_names(spark, tmp_path):
    posts = [post(1, 1, "@Ann and @ann say good #Été #été", 1), post(2, 1, "mail x@ann.org #123 a#no #a_1", 1, author=2),
             post(3, 1, "#Été\t#good-bad .@ann", 1, author=2), post(4, 1, "@abcdefghijklmnop", 1)]
    write(spark, tmp_path, "posts", posts, POSTS)
    write(spark, tmp_path, "stop_list", [("and", "core")], "word string, source string")
    write(spark, tmp_path, "word_weights", [("good", 3), ("bad", -5)], "word string, score int")
    got = {(r.kind, r.name): tuple(r[2:]) for r in insights.mention_sentiment(spark, str(tmp_path)).collect()}
    assert got == {
        ("handle", "ann"): (2, 2, 1, 0, 1, 0.5), ("hashtag", "été"): (2, 2, 1, 0, 1, 0.5),
        ("hashtag", "a_1"): (1, 1, 0, 1, 0, 0.0), ("hashtag", "good"): (1, 1, 0, 0, 1, -2.0)}


def test_negated_words_are_marked_inside_the_post(spark, tmp_path):
    posts = [post(1, 1, "not good. good, don't GOOD bad", 1), post(2, 1, "never the bad", 1), post(3, 1, None, 1), post(4, 1, "No bad good", 1)]
    write(spark, tmp_path, "posts", posts, POSTS)
    write(spark, tmp_path, "stop_list", [("the", "core"), ("not", "core")], "word string, source string")
    write(spark, tmp_path, "word_weights", [("good", 3), ("bad", -5)], "word string, score int")
    got = insights.negated_words(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {("good", 3, 4, 2, 1, 6), ("bad", -5, 3, 1, 1, -5)}
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
