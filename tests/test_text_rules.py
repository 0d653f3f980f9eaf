"""Cleaning rules and the tokenizer on hand-made strings, including odd ones."""

import pytest
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators.tokens import tokenize


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_strip_handles_takes_the_character_before(spark):
    got = apply(spark, T.strip_handles, ["@a @b ok", "hi @bob!", "mail me@example.com", "x@@y", None, "",
                                         "@abcdefghijklmnop long"])
    assert got == [" ok", "hi!", "mail me@example.com", "x@@y", None, "", "@abcdefghijklmnop long"]


def test_strip_handles_boundary_is_ascii(spark):
    # A handle followed by a non-ASCII letter still ends at the last ASCII word character.
    assert apply(spark, T.strip_handles, [" @josé x"]) == ["é x"]


def test_strip_urls(spark):
    got = apply(spark, T.strip_urls, ["see https://a.io/x now", "ftp://files.net/a.b", "go http://localhost/x end",
                                      "Nohttp://x", "HTTP://caps.com stays", "a http://nodot more. text"])
    # A link needs a period, slash or bar after "://", so "Nohttp://x" stays.
    assert got == ["see now", "", "go end", "Nohttp://x", "HTTP://caps.com stays", "a text"]


def test_strip_digits_and_punctuation(spark):
    assert apply(spark, T.strip_digits, ["gr8 2day 1,000 ٣"]) == ["gr day , ٣"]
    got = apply(spark, T.strip_punctuation, ["well-known! don't ’ (x) \U0001F600 a_b"])
    assert got == ["wellknown don't ’ x \U0001F600 ab"]


def test_clean_text_applies_rules_in_order(spark):
    # The URL rule runs after the handle rule and before punctuation, so the link goes whole.
    got = apply(spark, T.clean_text, ["RT @user: great day!! https://t.co/ab12 #win 4ever"])
    assert got == ["RT great day win ever"]


def test_tokenizer_keeps_joined_words(spark):
    df = spark.createDataFrame(
        [(1, "Don't STOP it’s t.co end. 'quoted' café x_y 12ab"), (2, None), (3, ""), (4, "... !!")],
        "post_id long, body string",
    )
    rows = tokenize(df, "post_id", "body").orderBy("post_id", "pos").collect()
    assert [(r.post_id, r.pos, r.word) for r in rows] == [
        (1, 1, "don't"), (1, 2, "stop"), (1, 3, "it’s"), (1, 4, "t.co"), (1, 5, "end"),
        (1, 6, "quoted"), (1, 7, "café"), (1, 8, "x_y"), (1, 9, "12ab"),
    ]


@pytest.mark.parametrize("body", ["A b A", "x y z w", "solo"])
def test_tokens_survive_repetition(spark, body):
    df = spark.createDataFrame([(1, body), (2, body + " " + body)], "post_id long, body string")
    rows = tokenize(df, "post_id", "body").groupBy("post_id").count().orderBy("post_id").collect()
    assert rows[1]["count"] == 2 * rows[0]["count"]
