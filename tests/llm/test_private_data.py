"""Personal data against a plain Python search, and words that give shared parts of addresses away.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from lexiscope.llm.private_data import find_private_data, span_digests

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_digest(text: str) -> str:
    order = list(PATTERNS)
    spans = sorted((m.start(), order.index(kind), m.end()) for kind, pattern in PATTERNS.items()
                   for m in re.finditer(pattern, text) if passes(kind, m.group()))
    return hashlib.sha256(",".join(f"{order[k]}:{s}:{e}" for s, k, e in spans).encode()).hexdigest()


def test_patterns_equal_a_plain_search(spark):
    draw = random.Random(11)
    parts = ["a", "é", "😀", "@", ".", "-", " ", "+", "(", ")", "7", "10", "255", "256", "ab@c.de", "1.2.3.4", "4111 1111 1111 1111",
             "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "+49 (30) 1234-567", "\n", "_"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.base_sha256 for r in span_digests(find_private_data(docs)).collect()}
    assert [k for k, t in enumerate(texts) if got[k] != plain_digest(t)] == []


def test_names_beside_addresses_of_one_domain_are_found(spark):
    rows = [(k, f"Project Zorbex: ask person{k}@zorbex-labs.example") for k in range(8)]
    rows += [(100 + k, f"ask user{k}@common.example about {'quint' if k < 3 else 'other'} things") for k in range(100)]
    rows += [(300 + k, "Project news about other things") for k in range(100)]
    found = find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: {s.value for s in r.spans if s.kind == "term"} for r in found}
    assert all("Zorbex" in terms[k] and "Project" not in terms[k] for k in range(8))
    # Half of all documents hold the common domain, so three with a rare word prove nothing.
    assert all("quint" not in terms[k] and "other" not in terms[k] for k in terms)
