"""Word counts of posts: against brute force, and without a table of all posts' words in a task."""

import re
from collections import Counter

import pytest

from lexiscope.operators.tokens import count_kept_words, count_words
from lexiscope.plans import sentiment, terms, text
from lexiscope.sources.tables import SCHEMAS
from lexiscope.storage import stored

COUNTED_IN_THE_ROW = [
    terms.dominant_term,
    terms.document_term_counts,
    sentiment.lexicon_coverage,
    terms.corpus_probability,
    terms.tfidf_by_document,
    terms.top_tfidf_terms,
    terms.word_totals,
    terms.document_entropy,
    terms.document_totals,
    text.unmatched_tokens,
    terms.distinctive_terms,
]


def test_count_words(spark):
    texts = {1: "b a b c b", 2: "a", 3: "", 4: None, 5: "Zé zé it's it's " * 300, 6: "!!"}
    docs = spark.createDataFrame(list(texts.items()), "id long, body string")
    got = [tuple(r) for r in count_words(docs, "id", "body").collect()]
    want = [(k, w, n) for k, t in texts.items() for w, n in (Counter((t or "").lower().replace("!", "").split()) or {None: None}).items()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("placeholder", [None, "the"])
def test_count_kept_words(spark, placeholder):
    texts = {1: "b a the b c b The", 2: "the of", 3: "", 4: None, 5: "of a"}
    docs = spark.createDataFrame(list(texts.items()), "id long, body string")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    kept = {k: [w for w in (t or "").lower().split() if w not in ("the", "of")] or [placeholder] * bool(placeholder) for k, t in texts.items()}
    got = [tuple(r) for r in count_kept_words(docs, stop, "id", "body", placeholder=placeholder).collect()]
    assert sorted(got) == sorted((k, w, n, len(words)) for k, words in kept.items() for w, n in Counter(words).items())


@pytest.mark.parametrize("query, shuffles", [(terms.tfidf_by_document, 0), (terms.top_tfidf_terms, 1)], ids=lambda q: getattr(q, "__name__", q))
def test_stored_counts_are_not_shuffled_for_totals(spark, scratch, query, shuffles):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    plan = query(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\((post_id|word)#", plan)) == shuffles


@pytest.mark.parametrize("query", COUNTED_IN_THE_ROW, ids=lambda q: q.__name__)
def test_no_aggregate_by_post_and_word(spark, scratch, monkeypatch, query):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    # Plans end where rows are stored, so these steps pass them on.
    monkeypatch.setattr(terms, "tfidf", lambda counts, *_: counts.selectExpr("*", "n / 2 AS tf", "n / 3 AS idf", "n / 4 AS tf_idf"))
    monkeypatch.setattr(sentiment, "stored", lambda rows, _: rows, raising=False)
    plan = query(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[post_id#\w+, (label#\w+, )?word#", plan)


def test_stored_rows_are_grouped_without_a_shuffle(spark):
    rows = stored(spark.range(100).selectExpr("id % 7 AS id", "id AS x"), "rows", by="id")
    sums = rows.groupBy("id").sum("x")
    assert "Exchange" not in sums._jdf.queryExecution().sparkPlan().toString() + sums._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in sums.collect()} == {(k, sum(range(k, 100, 7))) for k in range(7)}
