"""Packing documents into fixed-length token sequences with little padding.

A document is cut into full windows and one remainder.  The remainders are planned by length
alone: shallow combinations of two to four lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each one so that together they use up the
histogram of lengths.  What rounding leaves over is packed greedily, longest first.  The plan has
the size of the window, however many documents there are; Spark then deals the pieces to it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiscope.llm.storage import stored
from lexiscope.llm.words import UnitEncoder, numbered, text_chunks

WINDOW = 1024
END_TOKEN = 0
STEP = 64  # distance between the second lengths that are tried in a combination of three
ROUNDS = 400
RANKED_TOGETHER = 4096
LONGEST_FAST = 50_000  # characters; tiktoken gives up on very long runs of white space

# How byte-level BPE cuts text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> UnitEncoder:
    """An encoder for a tokenizer file, kept by the worker process for its next tasks.

    A plain byte-level vocabulary whose ids follow the order of its merges gives the same ids in tiktoken,
    which is several times faster; any other file, and every very long unit, is left to tokenizers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    cutting = content.get("pre_tokenizer") or {}
    plain = (content.get("normalizer") is None and cutting.get("type") == "ByteLevel"
             and not cutting.get("add_prefix_space") and cutting.get("use_regex", True))
    bpe = Tokenizer.from_file(tokenizer)
    if not plain or [vocabulary.get(m) for m in joined] != list(range(256, 256 + len(joined))):
        return UnitEncoder(lambda units: (e.ids for e in bpe.encode_batch(units, add_special_tokens=False)))
    as_bytes = _byte_characters()
    ranks = {bytes(as_bytes[c] for c in t): k for t, k in vocabulary.items() if t not in special}
    fast = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return UnitEncoder(lambda units: (
        fast.encode(u, allowed_special="all") if len(u) <= LONGEST_FAST else bpe.encode(u, add_special_tokens=False).ids
        for u in units))


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """The pieces of every document: doc_id, start, length, ids_crc32, doc_tokens.

    Ids are those of the tokenizer file, followed by ``END_TOKEN``.  Byte-level BPE never joins a
    space to the word before it, so a text is encoded word by word and each distinct word once;
    a text with a space between other white space, where that doesn't hold, is encoded whole.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for chunk in text_chunks(batches):
            texts = chunk.column("text")
            whole = pc.match_substring_regex(texts, f"{SPACE} (?:{SPACE}|$)")
            # A character that marks where to cut is put before each space; texts that hold it stay whole.
            whole = pc.or_(whole, pc.match_substring(texts, "\x00"))
            marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", "\x00 "))
            units = pc.if_else(whole, pa.array([None] * len(texts), pa.list_(texts.type)), pc.split_pattern(marked, "\x00"))
            units = pa.array([[t] if u is None else u for t, u in zip(texts.to_pylist(), units.to_pylist())],
                             pa.list_(pa.string())) if pc.any(whole).as_py() else units
            ids, offsets = encoder.join(*numbered(units))
            rows = []
            for doc_id, at, to in zip(chunk.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[at:to], END_TOKEN).astype("<u4")
                rows += [(doc_id, k, len(own[k:k + window]), zlib.crc32(own[k:k + window].tobytes()), len(own))
                         for k in range(0, len(own), window)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def combinations(window: int = WINDOW) -> np.ndarray:
    """Lengths that fill a window together, four to a row, padded with zeros."""
    found = {(a, window - a, 0, 0) for a in range(1, window // 2 + 1)}
    for a in range(1, window // 3 + 1):
        found |= {(a, b, window - a - b, 0) for b in range(a, (window - a) // 2 + 1, STEP)}
        found |= {(a, a, b, window - 2 * a - b) for b in range(a, (window - 2 * a) // 2 + 1, STEP)}
    return np.array(sorted(found))


def repeat_counts(counts: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """x >= 0 that brings the lengths used by ``x`` repeats of ``sets`` closest to ``counts``.

    Projected gradient descent with momentum; ``counts[n]`` is the number of pieces of length n.
    """
    filled = sets > 0
    steepest = 4.0 * np.bincount(sets[filled], minlength=len(counts)).max()
    x = ahead = np.zeros(len(sets))
    pace = 1.0
    for _ in range(ROUNDS):
        used = np.bincount(sets.ravel(), np.repeat(ahead, sets.shape[1]), len(counts))
        gap = used - counts
        gap[0] = 0
        then = np.maximum(0, ahead - gap[sets].sum(1) / steepest)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        x, ahead, pace = then, then + (pace - 1) / faster * (then - x), faster
    return x


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, ranks, first sequence, offset).

    ``counts[n]`` pieces have length n.  The k-th piece of a length (from 0) belongs to the row whose
    ranks hold k, at ``offset`` of sequence ``first sequence + k - first rank``.
    """
    left, given, plan, sequences = counts.copy(), np.zeros_like(counts), [], 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n in lengths:
            plan.append((n, int(given[n]), times, sequences, offset))
            given[n] += times
            left[n] -= times
            offset += n
        sequences += times

    def possible(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in lengths)

    if left[window]:
        use([window], int(left[window]))
    sets = combinations(window)
    wanted = repeat_counts(left.astype(float), sets)
    for k in np.argsort(-wanted, kind="stable"):
        lengths = [int(n) for n in sets[k] if n]
        if times := min(round(wanted[k]), possible(lengths)):
            use(lengths, times)
    while left.any():
        lengths, room, spare = [], window, left.copy()
        while (fits := np.flatnonzero(spare[:room + 1])).size:
            lengths.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= int(fits[-1])
        use(lengths, possible(lengths))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every token of every document of ``docs`` (doc_id, text) lies in exactly one piece, and the
    pieces of a sequence follow each other without gaps from offset 0.  A null or empty text is the
    end token alone.  Copies are packed like other documents.  An empty table gives an empty
    result; extra columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, window), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan_windows(counts, window), "n long, first long, ranks long, base long, offset long")
    groups = spark.createDataFrame([(n, -(-int(c) // RANKED_TOGETHER)) for n, c in enumerate(counts) if c], "length long, groups long")
    # Pieces of one length are numbered in groups, so a length that many documents share isn't ranked in one task.
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start"), F.col("groups"))).drop("groups")
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1)
    placed = ranked.join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    return placed.join(F.broadcast(plan), (F.col("length") == F.col("n")) & (F.col("rank") >= F.col("first"))
                       & (F.col("rank") < F.col("first") + F.col("ranks"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("base") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
