"""Headed CSV scan for exported corpora.

Exports quote fields with double quotes, double a quote inside a field, may
break a field across lines, pad fields with spaces and write ``NA`` for a
missing value.  A multi-line CSV file cannot be split, so callers repartition
the result before heavy per-row work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA",
                    trim: bool = False) -> DataFrame:
    """Read headed CSV files at ``path`` with ``schema``.

    An unquoted field equal to ``null_value`` (or empty) is null; a quoted
    empty field is an empty string.  ``trim`` strips white space around
    unquoted fields, as spreadsheet-style readers do; it is off by default so
    texts keep their leading and trailing white space.  Partition folders
    (``name=value``) add their columns.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_headed_csv(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` as headed CSV that ``read_headed_csv(..., null_value="")`` reads back unchanged.

    Quotes inside a field are doubled, fields with line breaks are quoted,
    white space is kept, nulls are empty and empty strings are ``""``.
    """
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.csv(path)
