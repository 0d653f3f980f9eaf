"""The filter audit against a plain count over every order, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from lexiscope.llm.filter_audit import audit_filters, failed_filters

RANDOM = random.Random(7)
WORDS = ["alpha", "Beta", "gamma", "äöü", "naïve", "x" * 70, "x" * 69 + "y", "12345678", "123456789", "a" * 200]


def text(n: int, vocabulary: int) -> str:
    return RANDOM.choice([" ", "\n", "\t "]).join(RANDOM.choice(WORDS) + str(RANDOM.randrange(vocabulary)) for _ in range(n))


TEXTS = [text(RANDOM.choice([10, 49, 50, 80, 400]), RANDOM.choice([2, 20, 1000])) + RANDOM.choice(["", "", " #", " ABCDEFGHI" * 9])
         for _ in range(150)]
TEXTS += [None, "", "   ", "|", " no break space", "one", "ONE"] + TEXTS[:20] + TEXTS[:5] + ["x" * 100_000, "y z " * 30_000]
ROWS = [(3 * k % 1000, t, RANDOM.choice(["web", "books", None, ""]), k) for k, t in enumerate(TEXTS)]
LABELS = [(r[0], RANDOM.choice([0, 1, None]), RANDOM.choice([0, 1])) for r in ROWS[::2]]


def failures(text: str | None, earlier: bool) -> str:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(f for f, bad in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", bool(re.search(r"[#$%&*|]", text))), ("E", earlier)) if bad)


@pytest.fixture(scope="module")
def failed(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, digest int").repartition(5)
    return failed_filters(docs)


def expected_failures():
    least = defaultdict(lambda: 10**9)
    for doc_id, t, *_ in ROWS:
        least[t or ""] = min(least[t or ""], doc_id)
    return {doc_id: failures(t, doc_id > least[t or ""]) for doc_id, t, *_ in ROWS}


def test_failed_filters(failed):
    got = {r.doc_id: "".join(f for k, f in enumerate("ABCDE") if r.failed >> k & 1) for r in failed.collect()}
    assert got == expected_failures()


def test_every_order_agrees_with_a_plain_count(spark, failed):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    fails, quality = expected_failures(), {d: q for d, q, _ in LABELS}
    toxic = {d: t for d, _, t in LABELS}
    expected = {}
    for part in {r[2] or "" for r in ROWS}:
        ids = [r[0] for r in ROWS if (r[2] or "") == part]
        share = defaultdict(int)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in fails[d]]
                left = [d for d in left if f not in fails[d]]
                share[f] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(f in fails[d] for d in ids) - len(out), sum(fails[d] == f for d in ids),
                    sum(quality.get(d) == 1 for d in out), sum(toxic.get(d) == 1 for d in out)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(share[order[step - 1]])
    got = {tuple(r[:3]): list(r[3:]) for r in audit_filters(failed, labels).collect()}
    assert got == expected


def test_empty_tables(spark, failed):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failed.filter("doc_id < 0"), labels).count() == 0
    assert audit_filters(failed, labels).filter("good_lost > 0").count() == 0
