"""TF-IDF at any grain, and ranked term lists.

``tf = n / (occurrences in the document)``, ``idf = ln(N / df)`` with ``N`` the
documents present in the count table and ``df`` the documents holding the
word, both taken inside each group when group columns are given.  There is no
smoothing, unlike ``pyspark.ml.feature.IDF``.

All three statistics are aggregates joined back on their keys rather than
windows: a window partitioned by word or by class would send a very common
word, or a whole class, to a single task.  The per-word table is stored, so its
size is known: a small one is broadcast and the counts stay where they are;
otherwise both sides are shuffled, with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.operators.joins import checked_broadcast
from lexiscope.storage import stored


def tfidf(
    counts: DataFrame,
    doc_cols: tuple[str, ...],
    group_cols: tuple[str, ...] = (),
    total: str | None = None,
    word: str = "word",
    n: str = "n",
    materialize: bool = True,
) -> DataFrame:
    """Adds ``tf``, ``idf`` and ``tf_idf`` to a table of per-document term counts.

    ``total`` names a column with the occurrences in the whole document, if the counts have one; then they
    needn't be grouped by document.

    The counts feed three aggregates and the final rows, so by default they
    are computed once and stored below the shared checkpoint folder;
    otherwise every consumer would tokenise the corpus again.
    """
    if materialize:
        counts = stored(counts, "term_counts")
    doc_keys = [*group_cols, *doc_cols]
    if total is None:
        totals = counts.groupBy(*doc_keys).agg(F.sum(n).alias("_total"))
        n_docs = totals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_N"))
        totalled = counts.join(totals, doc_keys)
    else:
        # Documents of the same total t hold t occurrences each, so their sum tells how many they are.
        same = counts.groupBy(*group_cols, total).agg(F.sum(n).alias("_sum"))
        n_docs = same.groupBy(*group_cols).agg(F.sum((F.col("_sum") / F.col(total)).cast("long")).alias("_N"))
        totalled = counts.withColumnRenamed(total, "_total")
    doc_freq = counts.groupBy(*group_cols, word).agg(F.count(F.lit(1)).alias("_df"))
    if materialize:
        doc_freq = checked_broadcast(stored(doc_freq, "document_frequencies"))
    joined = totalled.join(doc_freq, [*group_cols, word])
    joined = _attach_global(joined, n_docs, group_cols)
    tf = F.col(n) / F.col("_total")
    idf = F.log(F.col("_N") / F.col("_df"))
    return (
        joined.withColumn("tf", tf)
        .withColumn("idf", idf)
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
        .drop("_total", "_N", "_df")
    )


def _attach_global(joined: DataFrame, n_docs: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """Join the per-group document count; with no groups it is one row, joined on a constant key."""
    if group_cols:
        return joined.join(F.broadcast(n_docs), list(group_cols))
    one = n_docs.withColumn("_k", F.lit(0))
    return joined.withColumn("_k", F.lit(0)).join(F.broadcast(one), "_k").drop("_k")


def top_k(df: DataFrame, group_cols: tuple[str, ...], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order``.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    per-group limit before the shuffle, so a large group sends only its top k
    rows from each map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
