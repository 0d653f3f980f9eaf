"""Line deduplication: lines that several documents share stay in one of them only.

The lines found in two documents or more are indexed by minimal perfect hashes, one for each shard of
the hash space (layers of collision-free bits, after Limasset et al., 2017).  A line's slot in its shard
leads to a fingerprint, its number of documents and the document that keeps it.  Documents send the
hashes of their lines, never the lines, past the arrays of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lexiscope.llm.storage import stored
from lexiscope.llm.words import text_chunks

MIN_DOCS = 3
MIN_CHARS = 20
SHARD_LINES = 1 << 15  # indexed lines a shard
TASK_PROBES = 1 << 17  # lines looked up by one copy of a shard's arrays
WHITE_SPACE = " \t\n\v\f\r"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INDEX = StructType([StructField("layers", ArrayType(IntegerType())),
                     *(StructField(c, BinaryType()) for c in ("bits", "prints", "counts", "keepers"))])


def line_keys(texts: pa.StringArray, min_chars: int) -> tuple[np.ndarray, pa.StringArray, np.ndarray, np.ndarray]:
    """(offsets of every text in the lines, all lines, numbers of the lines long enough, their 128-bit hashes).

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    keys = pc.ascii_lower(pc.utf8_trim(lines, characters=WHITE_SPACE))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.take(pa.array(long)).to_pylist())
    offsets = split.offsets.to_numpy()
    return offsets - offsets[0], lines, long, np.frombuffer(digests, np.int64).reshape(-1, 2)


class LineIndex:
    """A minimal perfect hash over 128-bit line hashes (``high``, ``low``) with arrays in the order of its slots."""

    def __init__(self, layers: np.ndarray, bits: np.ndarray):
        self.layers, self.bits = layers, bits
        self.rank = np.cumsum(bits) - 1
        self.starts = np.concatenate([[0], np.cumsum(layers)[:-1]]).astype(np.int64)

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, layer: int, size: int) -> np.ndarray:
        x = (high.view(np.uint64) ^ np.uint64(layer * 0xD6E8FEB86659FD93 % 2**64)) * _ODD + low.view(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * _ODD
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, high: np.ndarray, low: np.ndarray) -> LineIndex:
        """The index of distinct hashes: each takes a bit that no other one wants, or tries the next layer."""
        layers, bits = [], []
        while len(high):
            layers.append(2 * len(high) + 1)
            place = cls._place(high, low, len(layers) - 1, layers[-1])
            alone = np.bincount(place, minlength=layers[-1]) == 1
            bits.append(alone)
            high, low = high[~alone[place]], low[~alone[place]]
        return cls(np.array(layers, np.int32), np.concatenate(bits))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of every hash, from 0; -1 or any slot for a hash that isn't indexed."""
        found, rest = np.full(len(high), -1), np.arange(len(high))
        for layer, (start, size) in enumerate(zip(self.starts, self.layers)):
            at = start + self._place(high[rest], low[rest], layer, int(size))
            here = self.bits[at]
            found[rest[here]] = self.rank[at[here]]
            rest = rest[~here]
        return found


def _build(shard: pa.Table) -> pa.Table:
    """The one index row of a shard from its lines (shard, high, low, n_docs, keeper)."""
    high, low, n_docs, keeper = (shard.column(c).to_numpy() for c in ("high", "low", "n_docs", "keeper"))
    index = LineIndex.over(high, low)
    order = np.argsort(index.slots(high, low))
    return pa.table({
        "shard": pa.array([shard.column("shard")[0].as_py()], pa.int64()),
        "layers": pa.array([index.layers], pa.list_(pa.int32())), "bits": [np.packbits(index.bits).tobytes()],
        "prints": [low[order].tobytes()], "counts": [np.minimum(n_docs[order], 2**32 - 1).astype(np.uint32).tobytes()],
        "keepers": [keeper[order].tobytes()],
    })


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows (doc_id, low) of ``lines`` (doc_id, high, low) that another document keeps.

    Shards and the copies of their arrays grow in number with the lines, so a line that a third of all
    documents hold is looked up by many tasks.
    """
    repeated = stored(lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
                      .filter("n_docs > 1"), "repeated_lines")
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    copies = max(1, -(-lines.count() // (shards * TASK_PROBES)))
    shard, copy = F.pmod("high", F.lit(shards)), F.pmod(F.xxhash64("doc_id"), F.lit(copies))
    index = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_build, StructType([StructField("shard", LongType()), *_INDEX]))
    names = _INDEX.names
    cells = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda c: F.col("shard") * copies + c)
    dealt = index.select(F.explode(cells).alias("cell"),
                         *(F.lit(None).cast("long").alias(c) for c in ("doc_id", "high", "low")), *names)
    probes = lines.select((shard * copies + copy).alias("cell"), "doc_id", "high", "low",
                          *(F.lit(None).cast(f.dataType).alias(f.name) for f in _INDEX))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), batch.num_rows] if len(cells) else []
            for at, to in zip(edges[:-1], edges[1:]):
                rows = batch.slice(at, to - at)
                if rows.column("layers")[0].is_valid:  # the arrays come first in every cell
                    first = {c: rows.column(c)[0] for c in names}
                    sizes = np.array(first["layers"].as_py(), np.int32)
                    bits = np.unpackbits(np.frombuffer(first["bits"].as_py(), np.uint8), count=int(sizes.sum())).astype(bool)
                    prints, keepers = (np.frombuffer(first[c].as_py(), np.int64) for c in ("prints", "keepers"))
                    loaded = (cells[at], LineIndex(sizes, bits), prints, np.frombuffer(first["counts"].as_py(), np.uint32), keepers)
                    rows = rows.slice(1)
                if not rows.num_rows or loaded is None or loaded[0] != cells[at]:
                    continue
                _, index, prints, counts, keepers = loaded
                doc_id, high, low = (rows.column(c).to_numpy() for c in ("doc_id", "high", "low"))
                slot = index.slots(high, low)
                drop = (slot >= 0) & (prints[slot] == low) & (counts[slot] >= min_docs) & (keepers[slot] != doc_id)
                if drop.any():
                    yield pa.record_batch({"doc_id": doc_id[drop], "low": low[drop]})

    return (dealt.union(probes).repartition("cell").sortWithinPartitions("cell", F.col("doc_id").asc_nulls_first())
            .mapInArrow(probe, "doc_id long, low long"))


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text, n_lines, n_dropped.

    A line of ``min_chars`` code points or more that ``min_docs`` documents hold stays in the one with the
    largest doc_id, as often as it stands there, and goes from all others.  Lines are compared without
    ASCII white space at their ends and regardless of the case of A-Z.  All other lines stay as they are.
    ``n_lines`` counts the lines before.  A null text is one empty line.  Rows that repeat a doc_id count
    as further documents and are treated alike.  Extra columns are ignored.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            offsets, _, long, hashes = line_keys(chunk.column("text"), min_chars)
            text = np.searchsorted(offsets, long, side="right") - 1
            order = np.lexsort((hashes[:, 1], hashes[:, 0], text))
            held = np.column_stack([text, hashes])[order]
            held = held[np.concatenate([[True], (held[1:] != held[:-1]).any(1)])[:len(held)]]
            yield pa.record_batch({"doc_id": chunk.column("doc_id").take(pa.array(held[:, 0])),
                                   "high": held[:, 1], "low": held[:, 2]})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            offsets, lines, long, hashes = line_keys(chunk.column("text"), min_chars)
            texts, dropped = chunk.column("text").to_pylist(), np.zeros(chunk.num_rows, np.int64)
            for k, gone in enumerate(chunk.column("gone").to_pylist()):
                if gone:
                    at, to = np.searchsorted(long, offsets[k:k + 2])
                    out = set(long[at:to][np.isin(hashes[at:to, 1], gone)].tolist())
                    own = lines.slice(offsets[k], offsets[k + 1] - offsets[k]).to_pylist()
                    texts[k] = "\n".join(line for n, line in enumerate(own, int(offsets[k])) if n not in out)
                    dropped[k] = len(out)
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "n_lines": np.diff(offsets).astype(np.int64), "n_dropped": dropped})

    texts = docs.select("doc_id", "text")
    lines = stored(texts.mapInArrow(keys, "doc_id long, high long, low long"), "lines")
    gone = stored(shared_lines(lines, min_docs).groupBy("doc_id").agg(F.collect_set("low").alias("gone")), "dropped_lines")
    # The lists of dropped lines grow with the documents, so they are never broadcast.
    return texts.join(gone.hint("merge"), "doc_id", "left").mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long")
