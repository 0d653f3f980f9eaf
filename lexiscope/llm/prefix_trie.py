"""Prefix trie of conversations: which openings are shared, and how much text sharing them saves.

Conversations are put in trie order and cut into shards of equal size, so a very common opening spans
many shards.  In each shard a vertical index maps (position, turn) to the bitset of the conversations
that have this turn there.  Going down from the root, the bitset of a node and an index entry give the
bitset of a child.  Only nodes that reach over the edge of a shard, at most one path at either end, are
then added up between shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored

SHARD = 4096  # conversations whose bitsets are intersected together

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "node binary, parent binary, depth long, conv_id long, " + ", ".join(f"{c} long" for c in _SUMS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: conv_id, the digests of its turns in order as ``path``, their code points as ``chars``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.chars").alias("chars")))


def in_trie_order(paths: DataFrame) -> DataFrame:
    """``paths`` with ``place``, the number from 0 of each conversation in the order of paths, then conv_id."""
    row = F.monotonically_increasing_id()
    ordered = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                     .select("*", F.shiftright(row, 33).alias("part"), row.bitwiseAND((1 << 33) - 1).alias("row")), "paths")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return ordered.join(starts, "part").select("conv_id", "path", "chars", (F.col("start") + F.col("row")).alias("place"))


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two paths have in common from the start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _joined(ids: Iterator[int]) -> str:
    return ",".join(map(str, ids))


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


class _Shard:
    """The part of the trie that the conversations of one shard make up."""

    def __init__(self, rows: list[dict], before: list[bytes] | None, after: list[bytes] | None):
        """``rows`` in trie order; ``before`` and ``after`` are the neighbouring paths in other shards, if any."""
        paths = [r["path"] for r in rows]
        common = [_shared(a, b) for a, b in zip(paths, paths[1:])]
        # Bits go by conv_id, so the lowest bit of a set is its smallest conversation.
        order = sorted(range(len(rows)), key=lambda k: rows[k]["conv_id"])
        self.rows = [rows[k] for k in order]
        bit = {k: 1 << at for at, k in enumerate(order)}
        self.first, self.last = bit[0], bit[len(rows) - 1]
        self.seen = -1 if before is None else _shared(before, paths[0])
        self.goes_on = -1 if after is None else _shared(paths[-1], after)
        self.index: dict[tuple[int, bytes], int] = defaultdict(int)
        self.ended: dict[int, int] = defaultdict(int)
        for k, path in enumerate(paths):
            self.ended[len(path)] |= bit[k]
            # Past what it shares with a neighbour a conversation is alone, and needs no entries.
            for position in range(max(common[max(0, k - 1):k + 1], default=0)):
                self.index[position, path[position]] |= bit[k]

    def nodes(self) -> Iterator[dict]:
        found: list[dict] = []
        todo = [(None, b"", (1 << len(self.rows)) - 1, 0)]
        while todo:
            above, node, members, depth = todo.pop()
            seen = depth <= self.seen and bool(members & self.first)
            goes_on = depth <= self.goes_on and bool(members & self.last)
            one = self.rows[(members & -members).bit_length() - 1]
            size, chars = members.bit_count(), one["chars"][depth - 1] if depth else 0
            ends = _joined(self.rows[b]["conv_id"] for b in _bits(members & self.ended.get(depth, 0)))
            rest = members & ~self.ended.get(depth, 0)
            own = {"above": above, "node": node, "depth": depth, "conv_id": one["conv_id"], "n_convs": size, "n_children": 0,
                   "n_leaves": int(not rest and not goes_on), "saved_tokens": (size - (not seen)) * chars,
                   "seen": seen, "open": seen or goes_on, "ends": ends}
            found.append(own)
            while rest:
                low = rest & -rest
                turn = self.rows[low.bit_length() - 1]["path"][depth]
                child = members & self.index.get((depth, turn), 0) | low
                todo.append((own, xxhash.xxh3_128_digest(node + turn), child, depth + 1))
                rest &= ~child
        for own in reversed(found):  # children come after their parents
            if (above := own["above"]) is not None:
                above["n_children"] += not own["seen"]
                above["n_leaves"] += own["n_leaves"]
                above["saved_tokens"] += own["saved_tokens"]
        return iter(found)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each node, sorted by node and shard, as one row.  Lists of ends are hashed as they pass."""
    now, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if now is None or row["node"] != now["node"]:
                if now is not None:
                    out.append(now | {"ends_sha256": digest.hexdigest()})
                now, digest, some = {k: v for k, v in row.items() if k not in ("shard", "ends")}, hashlib.sha256(), False
            else:
                now["conv_id"] = min(now["conv_id"], row["conv_id"])
                for c in _SUMS:
                    now[c] += row[c]
            if row["ends"]:
                digest.update(("," * some + row["ends"]).encode())
                some = True
        if out:
            yield pa.RecordBatch.from_pylist(out, _arrow(["ends_sha256"]))
    if now is not None:
        yield pa.RecordBatch.from_pylist([now | {"ends_sha256": digest.hexdigest()}], _arrow(["ends_sha256"]))


def _arrow(texts: list[str]) -> pa.Schema:
    return pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "conv_id", *_SUMS)),
                      *((c, pa.string()) for c in texts)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns, compared by role and text; its members are the
    conversations that begin so.  Columns: conv_id (smallest member), depth, parent_conv_id (null for the
    root, depth 0), n_convs, n_children, n_leaves (in its subtree), saved_tokens (over its subtree: the
    code points of a node's last text for every member but one), ends_sha256 (of the ids of the members
    with no further turn, in order, joined by commas).

    Turns are ordered by turn, nulls first; equal ones by a digest of role and text, and repeated rows
    stay.  A null role or text counts as empty.  ``conversations`` (conv_id) may name more conversations,
    which then have no turns.  Without any conversation there is no node, not even the root.  Extra
    columns are ignored.
    """
    place, shard = F.col("place"), F.floor(F.col("place") / shard_size)
    # The last conversation of a shard is also sent to the next one, the first to the one before.
    shards = F.array_compact(F.array(
        shard, F.when(place % shard_size == shard_size - 1, shard + 1), F.when((place % shard_size == 0) & (place > 0), shard - 1)))
    dealt = in_trie_order(conversation_paths(turns, conversations)).withColumn("shard", F.explode(shards))

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").to_pylist()
        number = rows[0]["shard"]
        own = [r for r in rows if r["place"] // shard_size == number]
        if not own:
            return pa.table({f.name: pa.array([], f.type) for f in part_schema}, part_schema)
        before, after = rows[0], rows[-1]
        nodes = list(_Shard(own, before["path"] if before is not own[0] else None,
                            after["path"] if after is not own[-1] else None).nodes())
        for n in nodes:
            above = n["above"] or {"node": None, "conv_id": None, "open": False}
            n |= {"shard": number, "parent": above["node"], "parent_conv_id": above["conv_id"], "parent_open": above["open"]}
            n["ends_sha256"] = None if n["open"] else hashlib.sha256(n["ends"].encode()).hexdigest()
            n["ends"] = n["ends"] if n["open"] else None
        return pa.Table.from_pylist(nodes, part_schema)

    part_schema = pa.schema([*_arrow(["ends_sha256", "ends"]), ("shard", pa.int64()), ("parent_conv_id", pa.int64()),
                             ("open", pa.bool_()), ("parent_open", pa.bool_())])
    parts = stored(dealt.groupBy("shard").applyInArrow(
        grow, f"{_NODE}, ends_sha256 string, ends string, shard long, parent_conv_id long, open boolean, parent_open boolean"),
        "trie_parts")
    keys = [c.split()[0] for c in _NODE.split(", ")]
    whole = stored(parts.filter("open").select(*keys, "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
                   .mapInArrow(_add_up, f"{_NODE}, ends_sha256 string"), "trie_joins")
    inside = parts.filter(~F.col("open"))
    result = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inside.filter("parent_open").select(*keys, "ends_sha256").union(whole).join(parents, "parent", "left")
    return inside.filter("NOT parent_open").select(result).union(below.select(result))
