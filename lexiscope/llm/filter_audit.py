"""Filter interaction audit: what each text filter removes, in every order the filters can be applied.

One pass of a table-driven transducer over the UTF-8 bytes of a text counts its words, capitals, code
points and symbols, and inserts the span of every word into a hash table that compares the bytes of
words with equal hashes.  From these counts each document gets the set of filters that it fails.
Whatever the order, a filter removes the documents that fail it and none of the filters before it,
so the counts per set of failed filters answer all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.words import text_chunks

FILTERS = "ABCDE"  # short, repetitive wording, capitals, symbols, copy of an earlier document
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

SPACE, CAPITAL, SYMBOL, CONTINUATION, OTHER = range(5)
BYTE_CLASS = np.full(256, OTHER, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
BYTE_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASS[list(SYMBOLS)] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

# The transducer has two states, between words (0) and inside a word (1).  NEXT is the state after a byte
# class, EMIT[state, byte class] the events of that step.
NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
IS_CODE_POINT, IS_CAPITAL, IS_SYMBOL, WORD_START, WORD_END = 1, 2, 4, 8, 16
EMIT = np.array([[IS_CODE_POINT, IS_CODE_POINT | IS_CAPITAL, IS_CODE_POINT | IS_SYMBOL, 0, IS_CODE_POINT]] * 2, np.uint8)
EMIT[0, 1:] |= WORD_START
EMIT[1, SPACE] |= WORD_END

LANES = 8  # words of up to this many 8-byte lanes are hashed and compared by lane, longer ones as bytes
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordSpans:
    """The words of several texts as byte spans, with a hash table over (text, word)."""

    def __init__(self, data: bytes, text: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.text, self.start, self.size = data, text, start, end - start
        padded = np.frombuffer(data + bytes(8), np.uint8)
        self.lanes = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))  # the eight bytes from every position

    def lane(self, word: np.ndarray, k: int) -> np.ndarray:
        """Bytes 8k to 8k+7 of words that have more than 8k bytes, with zeros after their end."""
        cut = np.maximum(0, 8 * (k + 1) - self.size[word]).astype(np.uint64) * np.uint64(8)
        return self.lanes[self.start[word] + 8 * k] << cut >> cut

    def content(self, word: int) -> bytes:
        return self.data[self.start[word]:self.start[word] + self.size[word]]

    def hashes(self) -> np.ndarray:
        hashed = (self.text.astype(np.uint64) << np.uint64(32)) + self.size.astype(np.uint64)
        for k in range(LANES):
            word = np.flatnonzero((self.size > 8 * k) & (self.size <= 8 * LANES))
            mixed = (hashed[word] ^ self.lane(word, k)) * _MIX
            hashed[word] = mixed ^ (mixed >> np.uint64(29))
        for word in np.flatnonzero(self.size > 8 * LANES):
            hashed[word] = xxhash.xxh3_64_intdigest(self.content(word), int(self.text[word]))
        return hashed * _MIX

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` are the same bytes in the same text."""
        same = (self.text[a] == self.text[b]) & (self.size[a] == self.size[b])
        for k in range(LANES):
            at = np.flatnonzero(same & (self.size[a] > 8 * k) & (self.size[a] <= 8 * LANES))
            if not len(at):
                break
            same[at] = self.lane(a[at], k) == self.lane(b[at], k)
        for at in np.flatnonzero(same & (self.size[a] > 8 * LANES) & (a != b)):
            same[at] = self.content(a[at]) == self.content(b[at])
        return same

    def first_seen(self) -> np.ndarray:
        """One word of every distinct (text, word), found by inserting all words with linear probing."""
        n = len(self.start)
        bits = max(4, int(2 * n).bit_length())
        table = np.full(1 << bits, -1)
        slot = (self.hashes() >> np.uint64(64 - bits)).astype(np.int64)
        word = np.arange(n)
        while len(word):
            free = table[slot] < 0
            table[slot[free]] = word[free]
            other = ~self.equal(table[slot], word)
            word, slot = word[other], (slot[other] + 1) & (len(table) - 1)
        return table[table >= 0]


def text_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Per text: words, distinct words, capitals A-Z, code points and symbols."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2].to_pybytes()[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else b""
    offsets = offsets - offsets[0]
    kinds = BYTE_CLASS[np.frombuffer(data, np.uint8)]
    state = NEXT[kinds]
    before = np.concatenate([[0], state]).astype(np.uint8)
    before[offsets] = 0  # every text starts between words
    events = EMIT[before[:-1], kinds]

    def count(event: int) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum((events & event) > 0)])[offsets])

    start = np.flatnonzero(events & WORD_START)
    text = np.searchsorted(offsets, start, side="right") - 1
    closing = np.concatenate([np.flatnonzero(events & WORD_END), offsets[1:][(np.diff(offsets) > 0)]])
    closing.sort()
    end = closing[np.searchsorted(closing, start, side="right")] if len(start) else start
    distinct = WordSpans(data, text, start, end).first_seen()
    return {"words": np.bincount(text, minlength=len(texts)), "distinct": np.bincount(text[distinct], minlength=len(texts)),
            "capitals": count(IS_CAPITAL), "code_points": count(IS_CODE_POINT), "symbols": count(IS_SYMBOL)}


def failed_filters(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, part, failed.

    ``part`` is the source, with null as an empty string.  ``failed`` has one bit per filter, the first of
    ``FILTERS`` lowest: fewer than 50 words; distinct words below 65 % of all; capitals above 5 % of the code
    points; one of ``#$%&*|``; text equal to that of a smaller doc_id.  Words are runs without ASCII white
    space, compared by case.  A null text counts as empty, and rows of one doc_id are no copies of each
    other.  Extra columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            n = text_counts(chunk.column("text"))
            failed = ((n["words"] < MIN_WORDS) + 2 * (100 * n["distinct"] < MIN_DISTINCT_PERCENT * n["words"])
                      + 4 * (100 * n["capitals"] > MAX_CAPITAL_PERCENT * n["code_points"]) + 8 * (n["symbols"] > 0))
            digests = [xxhash.xxh3_128_digest(t.as_buffer() or b"") for t in chunk.column("text")]
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "part": chunk.column("part"),
                                   "failed": failed.astype(np.int32), "digest": pa.array(digests, pa.binary())})

    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        judge, "doc_id long, part string, failed int, digest binary")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copy = F.when(F.col("doc_id") > F.col("first"), F.lit(16)).otherwise(F.lit(0))
    return judged.join(first, "digest").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what that step keeps and removes.

    ``failed`` comes from ``failed_filters``; ``labels`` has doc_id, quality and toxic.  Within its part,
    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that fail its filter
    but were removed earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed ones with quality = 1 and toxic = 1.  ``shapley`` adds up the filter's
    removals over all orders.  A document labelled more than once has a label if any row says so.
    """
    every = (1 << len(FILTERS)) - 1
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    counts = (failed.join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count(F.lit(1)).alias("all"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic")))

    def passing(column: str) -> Column:
        """For every set of filters, how many documents pass all of them."""
        return F.array(*[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(s) == 0, F.col(column))), F.lit(0))
                         for s in range(every + 1)]).alias(column)

    orders = ["".join(o) for o in permutations(FILTERS)]
    # A document is removed by each filter that it fails in an equal share of the orders.
    shares = F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(1 << k) > 0, F.col("all") * len(orders) / F.bit_count("failed"))
                             .otherwise(0)).cast("long") for k in range(len(FILTERS))]).alias("shares")
    steps = [(o, k + 1, sum(1 << FILTERS.index(f) for f in o[:k]), FILTERS.index(o[k])) for o in orders for k in range(len(o))]
    table = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, number int")
    parts = (counts.groupBy("part").agg(passing("all"), passing("good"), passing("toxic"), shares)
             .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(every)))))
    own = F.expr("shiftleft(1, number)")
    after = F.col("before") + own

    def at(column: str, filters: Column) -> Column:
        return F.get(F.col(column), filters)

    removed = at("all", F.col("before")) - at("all", after)
    return parts.join(F.broadcast(table), "before").select(
        "part", "filter_order", "step",
        at("all", after).alias("kept"),
        removed.alias("removed"),
        (at("all", F.lit(0)) - at("all", own) - removed).alias("redundant"),
        (at("all", F.lit(every) - own) - at("all", F.lit(every))).alias("unique_fails"),
        (at("good", F.col("before")) - at("good", after)).alias("good_lost"),
        (at("toxic", F.col("before")) - at("toxic", after)).alias("toxic_lost"),
        at("shares", F.col("number")).alias("shapley"),
    )
