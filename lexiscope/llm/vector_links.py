"""Near-duplicate vectors: every pair with a cosine of at least a threshold, by epsilon grid order.

For unit vectors a cosine of c is a Euclidean distance of sqrt(2 - 2c), the epsilon of the
join.  The leading principal axes are cut into a grid of that width and the vectors are sorted
by cell (Boehm et al., 2001).  The sorted sequence is cut into intervals of equal length; only
pairs of intervals whose bounding boxes lie within epsilon are joined, each pair in a task of its
own.  There the intervals are halved again and again, leaving out halves that are too far
apart, down to blocks that are compared exactly in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.components import connected_components, local_components
from lexiscope.llm.storage import stored

AXES = 8
GRID_AXES = 3
INTERVAL = 2048
BLOCK = 256
SLACK = 1e-6  # single-precision error of the projections


def _matrix(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    column = batch.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of tiny or huge values finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row (rep, copies, vector) per distinct usable vector of ``vectors`` (vec_id, embedding).

    Usable vectors have finite components, not all zero.
    """
    good = vectors.select("vec_id", F.col("embedding").alias("vector")).filter(
        F.col("vector").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN sorts above infinity
        & F.exists("vector", lambda x: x != 0))
    return good.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))


def principal_axes(distinct: DataFrame, axes: int = AXES) -> np.ndarray:
    """The leading eigenvectors (columns) of the second moments of all unit vectors.

    Each partition adds up one matrix of the vectors' length squared; only the sum reaches the driver.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                units = _units(_matrix(batch, "vector"))
                part = units.T @ units
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    sums = (distinct.select("vector").mapInArrow(moments, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy())
    n = math.isqrt(len(sums))
    return np.linalg.eigh(sums.reshape(n, n))[1][:, ::-1][:, :axes] if n else np.zeros((0, 0))


def grid_order(distinct: DataFrame, epsilon: float, interval: int = INTERVAL) -> DataFrame:
    """``distinct`` with ``place`` (coordinates on the principal axes) and its ``interval`` in grid order."""
    axes = principal_axes(distinct)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = (_units(_matrix(batch, "vector")) @ axes).astype(np.float32)
                column = pa.array(list(place), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "place"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("rep", "copies", "vector").mapInArrow(
        project, f"rep long, copies long, vector {kind}, place array<float>")
    cells = [F.floor(F.coalesce(F.get("place", F.lit(k)), F.lit(0.0)) / epsilon) for k in range(GRID_AXES)]
    # Row numbers within the sorted partitions, kept by writing them down, plus the sizes of the partitions before.
    in_order = stored(placed.repartitionByRange(*cells, "rep").sortWithinPartitions(*cells, "rep")
                      .withColumn("at", F.monotonically_increasing_id()), "order")
    part = F.shiftright("at", 33)
    sizes = {r["part"]: r["count"] for r in in_order.groupBy(part.alias("part")).count().collect()}
    before, starts = 0, {}
    for k in sorted(sizes):
        starts[k], before = before, before + sizes[k]
    offsets = in_order.sparkSession.createDataFrame(list(starts.items()), "part long, start long")
    return (in_order.join(F.broadcast(offsets), part == F.col("part"))
            .withColumn("interval", F.floor((F.col("start") + F.col("at") - F.shiftleft("part", 33)) / interval))
            .drop("part", "start", "at"))


def near_intervals(ordered: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (low, high) of intervals whose bounding boxes are at most ``epsilon`` apart, an interval with itself included.

    Boxes meet in the grid columns of the first axis that they cover, widened by one epsilon on one side.
    """
    axes = range(AXES)
    boxes = stored(ordered.groupBy("interval").agg(
        *[F.min(F.coalesce(F.get("place", F.lit(k)), F.lit(0.0))).alias(f"least{k}") for k in axes],
        *[F.max(F.coalesce(F.get("place", F.lit(k)), F.lit(0.0))).alias(f"most{k}") for k in axes]), "boxes")
    low = boxes.withColumn("column", F.explode(F.sequence(F.floor(F.col("least0") / epsilon), F.floor(F.col("most0") / epsilon))))
    high = boxes.withColumn("column", F.explode(F.sequence(
        F.floor(F.col("least0") / epsilon) - 1, F.floor(F.col("most0") / epsilon) + 1)))
    gaps = [F.greatest(F.lit(0.0), F.col(f"a.least{k}") - F.col(f"b.most{k}"), F.col(f"b.least{k}") - F.col(f"a.most{k}"))
            for k in axes]
    return (low.alias("a").join(high.alias("b"), (F.col("a.column") == F.col("b.column"))
                                & (F.col("a.interval") <= F.col("b.interval")))
            .filter(sum(g * g for g in gaps) <= epsilon * epsilon + SLACK)
            .select(F.col("a.interval").alias("low"), F.col("b.interval").alias("high")).distinct())


def _join_intervals(a: np.ndarray, b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray,
                    epsilon: float, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in a, in b) of the linked pairs, by halving both sequences while their boxes are near."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        pa_, pb_ = place_a[a0:a1], place_b[b0:b1]
        gap = np.maximum(0, np.maximum(pa_.min(0) - pb_.max(0), pb_.min(0) - pa_.max(0)))
        if gap @ gap > epsilon * epsilon + SLACK:
            continue
        if max(a1 - a0, b1 - b0) > BLOCK:
            halves_a = [(a0, a1)] if a1 - a0 <= BLOCK else [(a0, (a0 + a1) // 2), ((a0 + a1) // 2, a1)]
            halves_b = [(b0, b1)] if b1 - b0 <= BLOCK else [(b0, (b0 + b1) // 2), ((b0 + b1) // 2, b1)]
            todo += [(*x, *y) for x in halves_a for y in halves_b]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= threshold)
        yield i + a0, j + b0


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, other, links) of the linked vectors among ``distinct`` ones of one length."""
    epsilon = math.sqrt(2 - 2 * threshold)
    ordered = stored(grid_order(distinct, epsilon), "intervals")
    pairs = near_intervals(ordered, epsilon)
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("interval"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rep, copies = (rows.column(c).to_numpy() for c in ("rep", "copies"))
        units, place, own = _units(_matrix(rows, "vector")), _matrix(rows, "place"), rows.column("interval").to_numpy()
        at = [np.flatnonzero(own == k.as_py()) for k in key]
        order = np.argsort(own, kind="stable")
        at = [x[np.lexsort((rep[x], *np.floor(place[x, :GRID_AXES] / epsilon).T[::-1]))] for x in at]
        found = list(_join_intervals(units[at[0]], units[at[1]], place[at[0]], place[at[1]], epsilon, threshold))
        left = at[0][np.concatenate([i for i, _ in found] or [order[:0]])]
        right = at[1][np.concatenate([j for _, j in found] or [order[:0]])]
        other = left != right
        left, right = left[other], right[other]
        links = np.bincount(left, copies[right], len(rep))
        if key[0] != key[1]:
            links += np.bincount(right, copies[left], len(rep))
        root = local_components(len(rep), left, right)
        least = np.full(len(rep), np.iinfo(np.int64).max)
        np.minimum.at(least, root, rep)
        some = links > 0
        return pa.table({"node": rep[some], "other": least[root][some], "links": links[some].astype(np.int64)})

    return stored(ordered.join(sides, "interval").groupBy("low", "high").applyInArrow(
        compare, "node long, other long, links long"), "found")


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``; ``component_id`` is
    the smallest vec_id reachable by such links, and ``kept`` marks the one row to keep of each
    component.  Equal vectors are compared once and counted as often as they occur.  Vectors of
    different lengths never link, so each length is joined by itself.  A vector that is null, empty,
    zero, or holds null or non-finite components links with nothing.  An empty table gives an empty
    result; extra columns are ignored.
    """
    distinct = stored(usable_vectors(vectors), "vectors")
    sizes = distinct.groupBy(F.size("vector").alias("n")).count().filter("count > 1").orderBy("n").collect()
    links = reduce(DataFrame.union, [_links(distinct.filter(F.size("vector") == row["n"]), threshold) for row in sizes],
                   vectors.sparkSession.createDataFrame([], "node long, other long, links long"))
    components = connected_components(links)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, distinct["rep"] == counts["node"], "left").drop("node")
               .join(components, distinct["rep"] == components["node"], "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    return (vectors.select("vec_id", F.col("embedding").alias("vector")).join(classes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
