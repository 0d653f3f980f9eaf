"""Evaluation reports against brute-force Python over random (predicted, actual) pairs."""

import math
import random
from itertools import product

import pytest

from lexiscope.operators import evaluation as ev

CLASSES = ("negative", "neutral", "positive")


def pairs(seed, n, never=None):
    rng = random.Random(seed)
    preds = [c for c in CLASSES if c != never]
    return [(rng.choice(preds), rng.choices(CLASSES, weights=[2, 5, 3])[0]) for _ in range(n)]


def cells_of(spark, rows):
    df = spark.createDataFrame(rows or [], "predicted string, actual string")
    return ev.confusion_cells(df, CLASSES)


@pytest.mark.parametrize("seed,never", [(1, None), (2, "positive"), (3, "neutral")])
def test_class_metrics_match_brute_force(spark, seed, never):
    rows = pairs(seed, 300, never)
    got = {r.label: r for r in ev.class_metrics(cells_of(spark, rows), CLASSES).collect()}
    for c in CLASSES:
        tp = sum(1 for p, a in rows if p == c and a == c)
        n_pred = sum(1 for p, _ in rows if p == c)
        n_act = sum(1 for _, a in rows if a == c)
        prec = tp / n_pred if n_pred else None
        rec = tp / n_act if n_act else None
        f1 = None if prec is None or rec is None else (0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec))
        r = got[c]
        assert (r.tp, r.n_predicted, r.n_actual) == (tp, n_pred, n_act)
        assert r.precision == pytest.approx(prec) if prec is not None else r.precision is None
        assert r.f1 == pytest.approx(f1) if f1 is not None else r.f1 is None


def test_confusion_has_full_grid_even_when_empty(spark):
    rows = ev.confusion_long(cells_of(spark, []), CLASSES).collect()
    assert len(rows) == 9 and all(r.n == 0 for r in rows)


def test_marginal_confusion_pairs_positions(spark):
    rows = pairs(4, 200)
    order = {"positive": 0, "neutral": 1, "negative": 2}
    p_sorted = sorted((p for p, _ in rows), key=order.get)
    a_sorted = sorted((a for _, a in rows), key=order.get)
    want = {(p, a): 0 for p, a in product(CLASSES, CLASSES)}
    for p, a in zip(p_sorted, a_sorted):
        want[(p, a)] += 1
    got = {(r.predicted, r.actual): r.n for r in ev.marginal_confusion(cells_of(spark, rows), CLASSES).collect()}
    assert got == want


def test_overall_and_class_report(spark):
    rows = pairs(5, 250)
    n = len(rows)
    acc = sum(p == a for p, a in rows) / n
    pe = sum(sum(p == c for p, _ in rows) * sum(a == c for _, a in rows) for c in CLASSES) / n / n
    r = ev.overall_report(cells_of(spark, rows), CLASSES).first()
    assert r.n == n and r.accuracy == pytest.approx(acc)
    assert r.nir == pytest.approx(max(sum(a == c for _, a in rows) for c in CLASSES) / n)
    assert r.kappa == pytest.approx((acc - pe) / (1 - pe))
    rep = {x.label: x for x in ev.class_report(cells_of(spark, rows), CLASSES).collect()}
    for c in CLASSES:
        tp = sum(p == c and a == c for p, a in rows)
        fp = sum(p == c and a != c for p, a in rows)
        fn = sum(p != c and a == c for p, a in rows)
        tn = n - tp - fp - fn
        assert rep[c].sensitivity == pytest.approx(tp / (tp + fn))
        assert rep[c].specificity == pytest.approx(tn / (tn + fp))
        assert rep[c].balanced_accuracy == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)


def binom_tail(n, k, p):
    """P(X >= k) for X ~ Binomial(n, p), summed exactly."""
    return sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1))


def bisect(f, lo=0.0, hi=1.0, steps=80):
    for _ in range(steps):
        mid = (lo + hi) / 2
        if f(mid):
            hi = mid
        else:
            lo = mid
    return (lo + hi) / 2


def test_significance_report_matches_exact_binomial(spark):
    rows = pairs(6, 120)
    n = len(rows)
    k = sum(p == a for p, a in rows)
    nir = max(sum(a == c for _, a in rows) for c in CLASSES) / n
    # Clopper-Pearson: P(X >= k | lower) = 0.025 and P(X <= k | upper) = 0.025.
    lower = bisect(lambda p: binom_tail(n, k, p) >= 0.025)
    upper = bisect(lambda p: 1 - binom_tail(n, k + 1, p) <= 0.025)
    stat, dof = 0.0, 0
    for i, j in [(0, 1), (0, 2), (1, 2)]:
        a = sum(p == CLASSES[i] and t == CLASSES[j] for p, t in rows)
        b = sum(p == CLASSES[j] and t == CLASSES[i] for p, t in rows)
        if a + b:
            stat += (a - b) ** 2 / (a + b)
            dof += 1
    r = ev.significance_report(cells_of(spark, rows), CLASSES).first()
    assert r.lower == pytest.approx(lower, abs=1e-6)
    assert r.upper == pytest.approx(upper, abs=1e-6)
    assert r.p_accuracy == pytest.approx(binom_tail(n, k, nir), rel=1e-6)
    assert r.mcnemar_stat == pytest.approx(stat)
    if dof == 3:
        # Upper chi-square tail with 3 degrees of freedom, in closed form.
        x = stat
        tail = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
        assert r.mcnemar_p == pytest.approx(tail, rel=1e-6)
