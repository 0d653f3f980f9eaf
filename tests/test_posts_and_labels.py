"""Current posts, gold labels and the daily merge on small hand-made feeds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lexiscope.operators.labels import current_labels, label_conflicts
from lexiscope.operators.posts import current_posts, quarantine
from lexiscope.sources.tables import POSTS, POST_LABELS
from lexiscope.streaming.merge import merge_daily

T0 = dt.datetime(2026, 1, 1, 12, 0)


def version(pid, v, deleted=False, body="text", ingest_days=0, author=7):
    made = T0 + dt.timedelta(hours=v)
    return (pid, v, author, T0, None if v == 1 else made, made + dt.timedelta(days=ingest_days), "en", "web",
            deleted, None if deleted else (f"{body} v{v}" if body else body))


FEED = [
    version(1, 1), version(1, 2), version(1, 2),          # edited, with a re-delivered copy
    version(2, 1), version(2, 2, deleted=True),           # deleted
    version(3, 2, ingest_days=0), version(3, 1, ingest_days=5),   # older version arrives later
    version(4, 1, body=""),                               # empty body is still current
    version(5, 3), version(5, 4, deleted=True, ingest_days=9), version(5, 2, ingest_days=20),
    (None, 1, 1, T0, None, T0, "en", "web", False, "no id"),      # made-up malformed row
]


def test_current_posts_rules(spark):
    df = spark.createDataFrame(FEED, POSTS)
    rows = {r.post_id: r for r in current_posts(df).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1].version == 2 and rows[1].body == "text v2"
    assert rows[3].version == 2
    assert rows[4].body == ""
    assert quarantine(df).count() == 1


def test_current_posts_ignores_arrival_order(spark):
    shuffled = FEED[:]
    random.Random(3).shuffle(shuffled)
    a = current_posts(spark.createDataFrame(FEED, POSTS))
    b = current_posts(spark.createDataFrame(shuffled, POSTS).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_equal_version_on_a_later_day_changes_nothing(spark, scratch):
    feed = [version(1, 1, body="first"), version(1, 1, body="second", ingest_days=2)]
    assert [r.body for r in merge_daily(spark, spark.createDataFrame(feed, POSTS), f"{scratch}/t").collect()] == ["first v1"]


def test_rows_late_for_the_newest_applied_day_are_merged(spark, scratch):
    early, late = spark.createDataFrame([version(1, 1)], POSTS), spark.createDataFrame([version(9, 1)], POSTS)
    merge_daily(spark, early, f"{scratch}/t")
    assert {r.post_id for r in merge_daily(spark, early.union(late), f"{scratch}/t").collect()} == {1, 9}


def test_daily_merge_equals_current_posts_and_resumes(spark, scratch):
    df = spark.createDataFrame(FEED, POSTS)
    expected = current_posts(df)
    first = merge_daily(spark, df.where(F.col("ingested_at") < F.lit(T0 + dt.timedelta(days=6))), f"{scratch}/t")
    assert first.count() > 0
    final = merge_daily(spark, df, f"{scratch}/t")
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    days = spark.read.parquet(f"{scratch}/t/posts").select("batch").distinct().count()
    assert days == df.select(F.to_date("ingested_at")).distinct().count()


LABELS = [
    (1, "sentiment", " Positive", "ann_1", T0),
    (1, "sentiment", "negative ", "ann_2", T0 + dt.timedelta(hours=1)),
    (1, "sentiment", "negative ", "ann_2", T0 + dt.timedelta(hours=1)),   # exact copy
    (2, "sentiment", "neutral", "ann_1", T0),
    (2, "sentiment", "positive", "ann_3", T0),                            # same time: greatest label wins
    (3, "sentiment", "unsure", "ann_1", T0),
    (4, "moderation", "HATEFUL", "ann_4", T0),
    (4, "moderation", None, "ann_5", T0),
    (5, "moderation", "positive", "ann_1", T0),                           # valid only for the other task
]


def test_current_labels(spark):
    df = spark.createDataFrame(LABELS, POST_LABELS)
    rows = {(r.post_id, r.task): r for r in current_labels(df).collect()}
    assert rows[(1, "sentiment")].label == "negative" and rows[(1, "sentiment")].n_annotations == 2
    assert rows[(2, "sentiment")].label == "positive"
    assert rows[(3, "sentiment")].label is None
    assert rows[(4, "moderation")].label == "hateful"
    assert rows[(5, "moderation")].label is None


def test_label_conflicts(spark):
    df = spark.createDataFrame(LABELS, POST_LABELS)
    rows = {(r.post_id, r.task): r for r in label_conflicts(df).collect()}
    assert sorted(rows) == [(1, "sentiment"), (2, "sentiment")]
    assert rows[(1, "sentiment")].labels == ["negative", "positive"]
    assert rows[(2, "sentiment")].chosen == "positive"
