"""Near-duplicate texts: every pair whose word n-grams have a Jaccard similarity of at least a threshold.

The chosen-path join (Christiani and Pagh, 2017; Christiani, Pagh and Sivertsen, 2018): each text
is the set of its five-word shingles, and in every run picks a few of them by a hash that all
texts share, so similar texts pick common ones.  Texts with the same pick form a bucket.  A bucket
that is too large is split again by further picks.  In the others, short sketches tell which sets
may be similar, and only these are sent there and compared exactly, set against set.  Enough runs are made for the target recall at the threshold itself, even for pairs whose
common buckets are all split as often as possible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lexiscope.llm.components import connected_components, local_components
from lexiscope.llm.storage import stored
from lexiscope.llm.words import numbered, text_chunks

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.9995
LARGEST_BUCKET = 4096
MOST_SPLITS = 6
SPLIT_PICKS = 1.5  # expected common picks of a pair at the threshold when a bucket is split
BLOCK = 512
COLUMNS = 4096
SKETCH_BITS = 512
SKETCH_SLACK = 6.0  # standard deviations below the equal bits that a pair at the threshold has on average
MARKS = 1 << 20

_SEEDS = np.random.default_rng(1).integers(0, 2**32, SKETCH_BITS, np.uint32) | np.uint32(1)

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _shingles(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of five words; one for all words of a shorter text."""
    offsets, codes, distinct = numbered(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) if w else 0 for w in distinct] or [0], np.uint64)
    words = hashes[codes]
    for start, end in zip(offsets[:-1], offsets[1:]):
        own = words[start:end]
        own = own[own != 0]  # leading and trailing white space gives empty words
        if len(own) == 0:
            yield own
            continue
        n = max(1, len(own) - SHINGLE_WORDS + 1)
        own = np.concatenate([own, np.zeros(max(0, SHINGLE_WORDS - len(own)), np.uint64)])
        yield np.unique(_mix(reduce(np.add, (own[k:k + n] * _ODD[k] for k in range(SHINGLE_WORDS)))))


def _picks(tokens: np.ndarray, path: int, expected: float, threshold: float) -> np.ndarray:
    """The next paths from ``path``: one for every token that the path's own hash selects."""
    keys = _mix(tokens ^ _mix(np.array([path], np.uint64)))
    share = expected / (threshold * len(tokens))
    return keys if share >= 1 else keys[keys < np.uint64(int(share * 2.0**64))]


def _sketch(tokens: np.ndarray) -> bytes:
    """One bit of the smallest token under each of ``SKETCH_BITS`` hashes; a share of (1 + similarity) / 2 is equal."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), BLOCK):
        np.minimum(least, (short[at:at + BLOCK, None] * _SEEDS).min(0), out=least)
    return np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).tobytes()


def runs_for(target_recall: float) -> int:
    """How many runs find a pair at the threshold with the target recall when all its buckets are split.

    Such a pair has one common first pick a run on average, and ``SPLIT_PICKS`` more from it at every
    split.  It is lost in a run if none of these chains of common picks lasts through ``MOST_SPLITS`` splits.
    """
    lost = 0.0
    for _ in range(MOST_SPLITS):
        lost = math.exp(-SPLIT_PICKS * (1 - lost))
    return math.ceil(-math.log(1 - target_recall) / (1 - lost))


def shingle_sets(docs: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Per document with a word: doc_id, the digest, size and sketch of its shingle set and its first paths."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = []
            for doc_id, tokens in zip(chunk.column("doc_id").to_pylist(), _shingles(chunk.column("text"))):
                if len(tokens):
                    paths = np.concatenate([_picks(tokens, run, 1.0, threshold) for run in range(runs)])
                    rows.append((doc_id, xxhash.xxh3_128_digest(tokens.tobytes()), paths.view(np.int64), len(tokens),
                                 _sketch(tokens)))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                  ["doc_id", "digest", "paths", "n_tokens", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sets, "doc_id long, digest binary, paths array<long>, n_tokens long, sketch binary")


def with_tokens(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (one row per rep) with ``tokens``, the packed 32-bit hashes of the shingles of that document.

    Only few texts are read this way, so their sets needn't be kept for all.  Most of the others are left
    out by a hash of the id, of which there are at most ``MARKS`` values, before the texts are shuffled.
    """
    names = wanted.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens = [np.unique((t >> np.uint64(32)).astype(np.uint32)).tobytes() for t in _shingles(chunk.column("text"))]
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in names), pa.array(tokens, pa.binary())],
                                             [*names, "tokens"])

    def mark(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS)).alias("mark")

    texts = (docs.select("doc_id", "text", mark("doc_id"))
             .join(F.broadcast(wanted.select(mark("rep")).distinct()), "mark", "left_semi")
             .join(wanted.hint("merge"), F.col("doc_id") == F.col("rep")))
    return texts.select(*names, "text").mapInArrow(add, StructType([*wanted.schema, StructField("tokens", BinaryType())]))


def buckets(docs: DataFrame, first: DataFrame, threshold: float) -> DataFrame:
    """Rows (rep, path, size) of the buckets to compare: those of two sets or more, split until small.

    ``first`` has the rep and first path of every set.  Buckets that stay large after ``MOST_SPLITS``
    splits hold texts that are mostly alike; they are compared too, in blocks.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reps, then = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for rep, paths, tokens in zip(*(batch.column(c).to_pylist() for c in ("rep", "paths", "tokens"))):
                own = np.frombuffer(tokens, np.uint32).astype(np.uint64)
                for path in paths:
                    then.append(_picks(own, path % 2**64, SPLIT_PICKS, threshold).view(np.int64))
                    reps.append(np.full(len(then[-1]), rep))
            yield pa.record_batch({"rep": np.concatenate(reps), "path": np.concatenate(then)})

    members, found = first, []
    for depth in range(MOST_SPLITS + 1):
        sizes = stored(members.groupBy("path").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "sizes")
        shared = stored(members.join(sizes, "path"), "buckets")
        large = shared.filter(F.col("size") > LARGEST_BUCKET)
        if depth == MOST_SPLITS or large.isEmpty():
            found.append(shared)
            break
        found.append(shared.filter(F.col("size") <= LARGEST_BUCKET))
        again = stored(large.groupBy("rep").agg(F.collect_list("path").alias("paths")), "large")
        members = stored(with_tokens(docs, again).mapInArrow(split, "rep long, path long").distinct(), "splits")
    return reduce(DataFrame.union, [f.select("rep", "path", "size") for f in found])


def _shared(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """(row, column) of every value that several rows hold, and the number of such values."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    _, column, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    again = counts > 1
    keep = again[column]
    return row[keep], (np.cumsum(again) - 1)[column[keep]], int(again.sum())


def _overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of rows has in common, added up over blocks of the shared values."""
    row, column, n = _shared(rows)
    common = np.zeros((len(rows), len(rows)), np.float32)
    for at in range(0, n, COLUMNS):
        held = np.zeros((len(rows), min(COLUMNS, n - at)), np.float32)
        inside = (column >= at) & (column < at + COLUMNS)
        held[row[inside], column[inside] - at] = 1
        common += held @ held.T
    return common


def _likely(rows: pa.Table, between: bool, threshold: float) -> np.ndarray:
    """Which rows of one bucket have a partner to compare here that their sketches and sizes don't rule out.

    A pair of texts can meet in several buckets; it is compared in that of the smallest common path.
    """
    n, part = rows.column("n_tokens").to_numpy(), rows.column("part").to_numpy()
    bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(n), -1)
    share = (1 + threshold) / 2
    least = SKETCH_BITS * share - SKETCH_SLACK * math.sqrt(SKETCH_BITS * share * (1 - share))
    different = np.zeros((len(n), len(n)), np.uint16)
    for lane in bits.T:
        different += np.bitwise_count(lane[:, None] ^ lane[None, :])
    near = (SKETCH_BITS - different >= least) & (np.minimum.outer(n, n) >= threshold * np.maximum.outer(n, n) - 1)
    np.fill_diagonal(near, False)
    if between:
        near &= part[:, None] != part[None, :]
    if near.any():
        near &= _overlaps([np.asarray(p) for p in rows.column("earlier").to_pylist()]) == 0
    return near.any(0)


def _compare(between: bool, rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rep, smallest rep it is joined to, links) of the rows of one bucket that have links."""
    rep, copies, part = (rows.column(c).to_numpy() for c in ("rep", "copies", "part"))
    tokens = [np.frombuffer(t, np.uint32) for t in rows.column("tokens").to_pylist()]
    earlier = [np.asarray(p) for p in rows.column("earlier").to_pylist()]
    pairs = np.triu(np.ones((len(rep), len(rep)), bool), 1) & (_overlaps(earlier) == 0)
    if between:
        pairs &= part[:, None] != part[None, :]
    if not pairs.any():
        return rep[:0], rep[:0], copies[:0]
    n = np.array([len(t) for t in tokens])
    common = _overlaps(tokens)
    left, right = np.nonzero(pairs & (common >= threshold * (n[:, None] + n[None, :] - common) - 1e-3))
    links = np.bincount(left, copies[right], len(rep)) + np.bincount(right, copies[left], len(rep))
    root = local_components(len(rep), left, right)
    least = np.full(len(rep), np.iinfo(np.int64).max)
    np.minimum.at(least, root, rep)
    some = links > 0
    return rep[some], least[root][some], links[some].astype(np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The groups of equal keys in rows that arrive sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        held = np.stack([table.column(k).to_numpy() for k in keys])
        starts = np.concatenate([[0], np.flatnonzero((held[:, 1:] != held[:, :-1]).any(0)) + 1])
        for at, to in zip(starts[:-1], starts[1:]):
            yield tuple(held[:, at].tolist()), table.slice(at, to - at)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield tuple(rest.column(k)[0].as_py() for k in keys), rest


def link_texts(docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_links, component_id, kept.

    ``n_links`` counts the other documents whose five-word shingles have a Jaccard similarity of at
    least ``threshold``; ``component_id`` is the smallest doc_id reachable by such links, and
    ``kept`` marks the one document to keep of each component.  Words are runs of non-space
    characters in lower case.  Texts of fewer than five words are one shingle.  Equal sets are
    compared once and counted as often as they occur.  Null and blank texts link with nothing.
    An empty table gives an empty result; extra columns are ignored.
    """
    all_sets = stored(shingle_sets(docs, runs_for(target_recall), threshold), "sets")
    classes = stored(all_sets.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "classes")
    sets = all_sets.drop("digest").join(classes.select("rep", "copies"), F.col("doc_id") == F.col("rep"))
    shared = buckets(docs, sets.select("rep", F.explode(F.array_distinct("paths")).alias("path")), threshold)
    met = shared.groupBy("rep").agg(F.sort_array(F.collect_set(F.struct("path", "size"))).alias("met"))
    parts = F.ceil(F.col("m.size") / BLOCK).cast("int")
    keys = ["path", "low", "high"]
    dealt = (
        met.join(sets.select("rep", "copies", "n_tokens", "sketch"), "rep")
        .select("*", F.posexplode("met").alias("at", "m"))
        .withColumn("part", F.pmod(F.xxhash64("rep"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("rep", "copies", "n_tokens", "sketch", "part", F.slice("met.path", F.lit(1), F.col("at")).alias("earlier"),
                F.col("m.path").alias("path"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in _whole_groups(batches, keys):
            rows = rows.filter(pa.array(_likely(rows, low != high, threshold)))
            yield from rows.select(["rep", "copies", "part", "earlier", *keys]).to_batches()

    likely = stored(
        dealt.repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(sift, "rep long, copies long, part int, earlier array<long>, path long, low int, high int")
        .groupBy("rep", "copies").agg(F.collect_list(F.struct("part", "earlier", *keys)).alias("cells")), "likely")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in _whole_groups(batches, keys):
            node, other, links = _compare(low != high, rows, threshold)
            if len(node):
                yield pa.record_batch({"node": node, "other": other, "links": links})

    found = stored(with_tokens(docs, likely).select("rep", "copies", "tokens", F.explode("cells").alias("cell"))
                   .select("rep", "copies", "tokens", "cell.*").repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(compare, "node long, other long, links long"), "found")
    components = connected_components(found)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = components.join(counts, "node").withColumnRenamed("node", "rep")
    by_class = classes.join(linked, "rep", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    by_doc = all_sets.select("doc_id", "digest").join(by_class, "digest").drop("digest")
    return (docs.select("doc_id").join(by_doc, "doc_id", "left")
            .select("doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
