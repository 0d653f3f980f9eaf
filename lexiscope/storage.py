"""Intermediate tables that cut lineage and survive the loss of an executor."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from lexiscope.session import scratch_dir

_written: list[tuple[SparkSession, str]] = []
_tables: list[tuple[SparkSession, str]] = []


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder, and read back.

    Reading a written table gives the planner its true size, so joins with it are
    broadcast only when that size is below Spark's own threshold.  The folders stay
    until the Python process ends, because returned results still read them.

    With ``by`` the rows are written in buckets of that column, so grouping the result by
    it, however often, needs no shuffle.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    _written.append((spark, path))
    if by is not None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table = path.rsplit("/", 1)[-1].replace("-", "_")
        df.repartition(buckets, by).write.bucketBy(buckets, by).option("path", path).saveAsTable(table)
        _tables.append((spark, table))
        return spark.table(table)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def remove_stored() -> None:
    """Deletes the folders that ``stored`` wrote in this process, where the session still runs."""
    while _tables:
        spark, table = _tables.pop()
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    while _written:
        spark, path = _written.pop()
        if spark.sparkContext._jsc is not None:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
