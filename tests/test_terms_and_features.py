"""TF-IDF, entropy and per-document features against brute-force Python on tiny corpora."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiscope.operators import features as feat
from lexiscope.operators.terms import tfidf, top_k
from lexiscope.operators.tokens import term_counts

DOCS = {1: "a b b c", 2: "a a a", 3: "b d", 4: "c c d e"}
LABELS = {1: "x", 2: "x", 3: "y", 4: "y"}


def token_rows(spark, docs=DOCS):
    rows = [(d, LABELS.get(d), w) for d, text in docs.items() for w in text.split()]
    return spark.createDataFrame(rows, "doc_id long, label string, word string")


def brute_tfidf(docs):
    counts = {d: Counter(t.split()) for d, t in docs.items()}
    n_docs = len(docs)
    df = Counter(w for c in counts.values() for w in c)
    return {(d, w): (n / sum(c.values())) * math.log(n_docs / df[w]) for d, c in counts.items() for w, n in c.items()}


def test_tfidf_by_document(spark):
    out = tfidf(term_counts(token_rows(spark), ("doc_id",)), ("doc_id",)).collect()
    want = brute_tfidf(DOCS)
    assert {(r.doc_id, r.word): pytest.approx(r.tf_idf) for r in out} == {k: pytest.approx(v) for k, v in want.items()}
    per_doc = Counter()
    for r in out:
        per_doc[r.doc_id] += r.tf
    assert all(v == pytest.approx(1.0) for v in per_doc.values())


def test_tfidf_within_groups(spark):
    out = tfidf(term_counts(token_rows(spark), ("doc_id", "label")), ("doc_id",), ("label",)).collect()
    for label in ("x", "y"):
        want = brute_tfidf({d: t for d, t in DOCS.items() if LABELS[d] == label})
        got = {(r.doc_id, r.word): r.tf_idf for r in out if r.label == label}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_top_k_breaks_ties_by_word(spark):
    df = spark.createDataFrame([("g", "b", 2), ("g", "a", 2), ("g", "c", 5), ("h", "z", 1)], "g string, word string, n long")
    rows = top_k(df, ("g",), [F.col("n").desc(), F.col("word")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.word) for r in rows] == [("g", "c"), ("g", "a"), ("h", "z")]


def test_entropy_laws(spark):
    docs = {1: "a", 2: "a b", 3: "a a b b c c d d", 4: "a b b b"}
    counts = term_counts(token_rows(spark, docs), ("doc_id",))
    got = {r.doc_id: r.e for r in counts.groupBy("doc_id").agg(feat.entropy_expr(F.col("n")).alias("e")).collect()}
    assert got[1] == 0.0 and got[2] == pytest.approx(1.0) and got[3] == pytest.approx(2.0)
    assert got[4] == pytest.approx(-(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75)))


def test_document_features_and_positional_sums(spark):
    docs = {1: "good bad meh good", 2: "bad bad", 3: "fine good", 4: "x"}
    weights = spark.createDataFrame([("good", 3), ("bad", -2), ("fine", 1), ("meh", 0)], "word string, score int")
    tokens = token_rows(spark, docs)
    scored = feat.scored_word_counts(tokens, weights, "doc_id")
    rows = {r.doc_id: r for r in feat.document_features(scored, "doc_id").collect()}
    assert (rows[1].polarity, rows[1].positive, rows[1].negative) == ("positive", 3, -2)
    assert (rows[2].polarity, rows[2].positive, rows[2].negative) == ("negative", 0, -2)
    # Doc 3: both words once; ties go to the smallest (polarity, score, word): positive, 1, fine.
    assert (rows[3].polarity, rows[3].positive) == ("positive", 4)

    # Literal rule, by hand: ranks of document 1 are good(2), bad(1), meh(1) by n desc then polarity, score, word:
    # good (n 2) first, then bad (negative < positive), then meh; P = {1}, M = {2}.
    pos = {r.doc_id: r for r in feat.positional_sums(scored, "doc_id").collect()}
    assert (pos[1].positive, pos[1].negative) == (3, -2)
    assert (pos[2].positive, pos[2].negative) == (-2, 0)     # one word: rank 2 is past its end, so 0
    assert (pos[3].positive, pos[3].negative) == (1, 3)      # ranks by score: fine (1), then good (3)
    assert (pos[4].positive, pos[4].negative) == (0, 0)
