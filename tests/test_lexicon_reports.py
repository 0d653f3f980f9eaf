"""Lexicon evaluation reports recomputed in Python from the per-method results they summarise."""

import os
from collections import Counter, defaultdict

import pytest

from lexiscope.plans import inputs, sentiment, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_method_agreement(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    gold = {r.post_id: r.label for r in inputs.gold(spark, d).collect() if r.label is not None}
    preds = {m: {r.post_id: r.predicted for r in getattr(sentiment, f"{m}_sentiment")(spark, d).collect()}
             for m in ("weighted", "polarity", "emotion")}
    want = defaultdict(Counter)
    for pid, label in gold.items():
        if pid not in preds["weighted"]:
            continue
        p = {m: preds[m][pid] for m in preds}
        c = want[label]
        c["n_posts"] += 1
        c["n_all_agree"] += len(set(p.values())) == 1
        c["n_all_correct"] += all(v == label for v in p.values())
        c["n_none_correct"] += all(v != label for v in p.values())
        for m, v in p.items():
            c[f"n_{m}_correct"] += v == label
    got = {r.label: r.asDict() for r in sentiment.method_agreement(spark, d).collect()}
    assert set(got) == set(want)
    for label, c in want.items():
        assert all(got[label][k] == v for k, v in c.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lexicon_word_impact(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    gold = {r.post_id: r.label for r in inputs.gold(spark, d).collect() if r.label is not None}
    posts_of, occ, score = defaultdict(set), Counter(), {}
    for r in text.match_lexicon(spark, d).collect():
        if r.post_id in gold:
            posts_of[r.word].add(r.post_id)
            occ[r.word] += 1
            score[r.word] = r.score
    got = {r.word: r for r in sentiment.lexicon_word_impact(spark, d).collect()}
    assert set(got) == set(posts_of)
    for w, pids in posts_of.items():
        s = score[w]
        agree = sum(1 for p in pids if (s > 0 and gold[p] == "positive") or (s < 0 and gold[p] == "negative"))
        disagree = sum(1 for p in pids if (s > 0 and gold[p] == "negative") or (s < 0 and gold[p] == "positive"))
        r = got[w]
        assert (r.score, r.occurrences, r.n_posts, r.n_agree, r.n_disagree) == (s, occ[w], len(pids), agree, disagree)
        assert r.agreement == (pytest.approx(agree / (agree + disagree)) if agree + disagree else None)
