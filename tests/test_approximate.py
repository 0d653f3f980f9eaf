"""Approximate aggregates stay within their stated error of the exact answers."""

import math
import os
from collections import defaultdict

import pytest

from lexiscope.plans import inputs, sentiment, terms


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_quantiles_are_close_in_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    gold = {r.post_id: r.label for r in inputs.gold(spark, d).collect() if r.label is not None}
    scores = defaultdict(list)
    for r in sentiment.weighted_sentiment(spark, d).collect():
        if r.post_id in gold:
            scores[gold[r.post_id]].append(r.score)
    got = {r.label: r for r in sentiment.approx_score_quantiles(spark, d).collect()}
    assert set(got) == set(scores)
    for label, values in scores.items():
        values.sort()
        n = len(values)
        assert got[label].n == n
        for q, value in ((0.5, got[label].p50), (0.9, got[label].p90)):
            target = math.ceil(q * n)
            # Ranks (1-based) that hold this value; one must lie within 1% of n of the exact rank.
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_words_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    words = defaultdict(set)
    for r in terms.class_term_counts(spark, d).collect():
        words[r.label].add(r.word)
    exact = {label: len(ws) for label, ws in words.items()}
    got = {r.label: r.distinct_words for r in terms.approx_distinct_words_by_class(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
