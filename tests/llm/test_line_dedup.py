"""Line deduplication against a plain count of lines, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from lexiscope.llm import line_dedup
from lexiscope.llm.line_dedup import LineIndex, dedup_lines

RANDOM = random.Random(11)
SPACE = " \t\n\v\f\r"
LINES = [f"this line number {k} is shared by some" for k in range(60)] + ["short", "", "exactly twenty chars", "nineteen characters",
                                                                        "ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ ÄÖÜ", "äöü äöü äöü äöü äöü äöü"]


def line() -> str:
    if RANDOM.random() < 0.3:
        return f"a line of its own {RANDOM.random()}"
    x = RANDOM.choice(LINES)
    return RANDOM.choice([x, x, x.upper() if x.isascii() else x, f" {x}\t", f"{x}\r", f" {x}"])


TEXTS = ["\n".join(line() for _ in range(RANDOM.randrange(12))) for _ in range(120)]
TEXTS += [None, "", "\n", "\n\n"] + ["a very common line of text\n" * 3] * 40 + ["z" * 100_000] * 3


def expected(rows):
    def key(x):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for x in (text or "").split("\n"):
            holders[key(x)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_agrees_with_a_plain_count(spark, monkeypatch, small):
    if small:  # many shards, each with several copies of its arrays
        monkeypatch.setattr(line_dedup, "SHARD_LINES", 7)
        monkeypatch.setattr(line_dedup, "TASK_PROBES", 20)
    rows = [(7 * k % 1009, t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_lines int").repartition(4)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()} == expected(rows)


def test_no_documents(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_is_minimal_and_perfect():
    high, low = np.random.default_rng(3).integers(-2**63, 2**63 - 1, (2, 50_000))
    low[:100] = low[0]
    high[100:200] = high[100]
    index = LineIndex.over(high, low)
    assert sorted(index.slots(high, low)) == list(range(50_000))
    assert len(index.bits) < 4 * 50_000
