"""Cleaning and tokenising expressions against Python's regex module on generated strings."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiscope.functions import text as T

# Pieces that exercise every rule: handles, links, digits, punctuation, apostrophes, accents, emoji.
PIECES = ["@bob", "@a_1", "x@y.com", "http://a.io/p", "https://t.co/x", "ftp://h/x", " ", "\t", "don't",
          "it’s", "t.co", "gr8", "2day", "café", "naïve", "!!", "...", "-", "'", "’",
          "#tag", "&amp;", "\U0001F600", "Word", "WORD", "_", "a.b.", "x'", "'y"]

text_strategy = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)

HANDLE = regex.compile(r"(^|[^@\w])@(\w{1,15})\b", regex.ASCII)
URL = regex.compile(r"\s?(f|ht)tps?://[^.]*[.|/]\S*")
DIGITS = regex.compile(r"[0-9]+")
PUNCT = regex.compile(r"[!-&(-/:-@\[-`{-~]")
TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")


def python_clean(s):
    for pattern in (HANDLE, URL, DIGITS, PUNCT):
        s = pattern.sub("", s)
    return s


def spark_values(spark, texts, expr):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    return [r["out"] for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text_strategy, min_size=40, max_size=40))
def test_clean_text_matches_python(spark, texts):
    assert spark_values(spark, texts, T.clean_text) == [python_clean(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text_strategy, min_size=40, max_size=40))
def test_tokens_match_python(spark, texts):
    assert spark_values(spark, texts, T.token_array) == [TOKEN.findall(t.lower()) for t in texts]
