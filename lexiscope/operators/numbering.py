"""Dense row numbers 1..n in a stated order, computed without a global sort.

Rows are cut into blocks of at most ``block_size`` consecutive positions of
the last order column inside each value of the leading columns (for an
export: a file and a range of its line numbers).  Counting rows per block is a
small aggregate; a running sum over the block table (one row per block, so it
stays small) gives each block's offset; a row's number is its block offset
plus its rank inside the block.  No task ever holds more than one block, so a
single huge file is split like any other, and the numbers do not depend on how
the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    lead_cols: tuple[str, ...],
    position_col: str,
    id_col: str = "row_id",
    block_size: int = 65_536,
) -> DataFrame:
    """Adds ``id_col`` numbering rows 1, 2, ... by ``(*lead_cols, position_col)``."""
    block = F.floor(F.col(position_col) / F.lit(block_size)).alias("_block")
    keys = [*lead_cols, "_block"]
    blocked = df.withColumn("_block", block)
    sizes = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).drop("_size")
    inside = Window.partitionBy(*keys).orderBy(position_col)
    return (
        blocked.withColumn("_rank", F.row_number().over(inside))
        .join(offsets, keys)
        .withColumn(id_col, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_block", "_rank", "_offset")
    )
