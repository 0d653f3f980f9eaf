"""Connected components: over a distributed edge table, and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``edges`` (node, other); the component is its smallest node.

    Every node starts as its own label and repeatedly takes the smallest label among its
    neighbours, its label's own label, and the nodes that carry it as their label, so long
    chains shorten by jumps.  A round is one join and one aggregate that combines map-side; a
    hub with many neighbours is split by the skew handling of the join.  Nothing is collected
    but one checksum per round.  An empty edge table gives an empty result.
    """
    pairs = edges.select(F.col("node").cast("long"), F.col("other").cast("long")).filter("node != other")
    both = stored(pairs.union(pairs.select("other", "node")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), "labels")
    before = None
    while (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        asked = (both.union(labels.select("node", F.col("node").alias("other")))
                 .union(labels.select("node", F.col("component").alias("other")))
                 .union(labels.select(F.col("component").alias("node"), F.col("node").alias("other"))))
        found = asked.join(labels.withColumnRenamed("node", "other"), "other")
        labels = stored(found.groupBy("node").agg(F.min("component").alias("component")), "labels")
    return labels


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the pairs (left, right): the smallest node of each one's component."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
    return label
