"""Explicit schemas for the input tables and a reader that applies them.

Tables are Parquet files or folders named ``<table>.parquet`` inside a data
folder.  Reading with a declared schema keeps column types stable whatever the
writer inferred, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source_app", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("body", T.StringType()),
    ]
)

POST_LABELS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

SPEECH_EXPORT = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("speech", T.StringType()),
    ]
)

STOP_LIST = T.StructType([T.StructField("word", T.StringType()), T.StructField("source", T.StringType())])

WORD_WEIGHTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("score", T.IntegerType())])

WORD_CATEGORIES = T.StructType([T.StructField("word", T.StringType()), T.StructField("category", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS,
    "post_labels": POST_LABELS,
    "speech_export": SPEECH_EXPORT,
    "stop_list": STOP_LIST,
    "word_weights": WORD_WEIGHTS,
    "word_polarity": WORD_CATEGORIES,
    "word_emotions": WORD_CATEGORIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
