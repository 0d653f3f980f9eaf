"""Jobs over the moderation export: numbering, cleaning, tokens, document features, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.labels import MODERATION_CLASSES, valid_for
from lexiscope.functions.text import clean_text
from lexiscope.operators import features as feat
from lexiscope.operators import tokens as tok
from lexiscope.operators.numbering import number_rows
from lexiscope.operators.terms import tfidf
from lexiscope.plans import inputs
from lexiscope.session import checkpoint_root
from lexiscope.sources.csv import read_headed_csv
from lexiscope.sources.tables import read_table
from pyspark.sql import types as T


def number_export(export: DataFrame) -> DataFrame:
    """Export rows numbered 1..n by (export_file, line_no), with the normalised label."""
    numbered = number_rows(export, ("export_file",), "line_no", id_col="doc_id")
    return numbered.select(
        "doc_id",
        valid_for(F.col("speech"), MODERATION_CLASSES).alias("label"),
        F.col("tweet_text").alias("text"),
    )


def load_speech_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as a document table: (doc_id, label, text), numbered by file position."""
    return number_export(read_table(spark, data_dir, "speech_export"))


EXPORT_CSV = T.StructType([T.StructField("tweet_text", T.StringType()), T.StructField("speech", T.StringType())])


def read_export_csv(spark: SparkSession, csv_path: str, null_value: str = "NA") -> DataFrame:
    """Export rows from headed CSV files: (export_file, line_no, tweet_text, speech).

    ``export_file`` is the ``export_file=`` folder a file sits in when the
    files are laid out that way, else the file's own name.  ``line_no`` is the
    record's 1-based position in its export, after the header, taking the
    export's files in name order.  A multi-line CSV
    file cannot be split, so one task reads each file in order, and the
    position comes from the read order (``monotonically_increasing_id`` rises
    within a task); the numbering itself needs no global sort.
    """
    rows = read_headed_csv(spark, csv_path, EXPORT_CSV, null_value=null_value)
    if "export_file" in rows.columns:
        # Declared as text, or Spark reads folder names such as 09 as numbers.
        named = T.StructType([*EXPORT_CSV, T.StructField("export_file", T.StringType())])
        rows = read_headed_csv(spark, csv_path, named, null_value=null_value)
    else:
        rows = rows.withColumn("export_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    rows = rows.withColumn("_source", F.input_file_name()).withColumn("_mono", F.monotonically_increasing_id())
    numbered = number_rows(rows, ("export_file", "_source"), "_mono", id_col="_pos")
    first = numbered.groupBy("export_file").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "export_file").select(
        "export_file",
        (F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "tweet_text",
        "speech",
    )


def load_speech_export_csv(spark: SparkSession, csv_path: str, null_value: str = "NA") -> DataFrame:
    """The numbered document table (doc_id, label, text) from headed export CSV files."""
    return number_export(read_export_csv(spark, csv_path, null_value))


def load_speech_export_job(spark: SparkSession, csv_path: str, out_dir: str, null_value: str = "NA") -> None:
    """Read headed export CSV files and write the numbered document table to ``out_dir/documents``."""
    load_speech_export_csv(spark, csv_path, null_value).write.mode("overwrite").parquet(f"{out_dir}/documents")


def clean_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, word): cleaned, stop-word-free tokens; a document left with none gets ``the``.

    Documents are spread by id before their words are exploded, so the stop list is joined and the
    placeholder found without another shuffle.
    """
    docs = load_speech_export(spark, data_dir).withColumn("text", clean_text(F.col("text")))
    tokens = tok.tokenize_outer(docs.repartition("doc_id"), "doc_id", "text", ("label",))
    flagged = tok.flag_stopwords(tokens, tok.stop_words(read_table(spark, data_dir, "stop_list")))
    return tok.with_placeholder(flagged, "doc_id").select("doc_id", "label", "word")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.scored_word_counts(
        clean_and_tokenize(spark, data_dir), inputs.weights(spark, data_dir), "doc_id", ("label",)
    )


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: dominant-word polarity, word entropy and positive / negative score sums."""
    return feat.document_features(_scored(spark, data_dir), "doc_id", ("label",)).select(
        "doc_id", "label", "polarity", "entropy", "positive", "negative"
    )


def document_features_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity sums that take score positions from the first document.

    The scored word counts feed three branches (the first document, its
    ranks and every document's sums), so they are checkpointed once.
    """
    checkpoint_root(spark)
    return feat.positional_sums(_scored(spark, data_dir).checkpoint(eager=True), "doc_id")


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per document and word with all its parts, each document its own unit (placeholder included)."""
    return tfidf(tok.term_counts(clean_and_tokenize(spark, data_dir), ("doc_id", "label")), ("doc_id",))


def term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled TF-IDF per document and word."""
    return term_weights(spark, data_dir).select("doc_id", "label", "word", "tf_idf")


def moderation_class_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with each moderation label as one document."""
    tokens = clean_and_tokenize(spark, data_dir).where(F.col("label").isNotNull())
    counts = tok.term_counts(tokens, ("label",))
    return tfidf(counts, ("label",)).select("label", "word", "n", "tf_idf")


def duplicate_export_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts found on two or more export rows: first doc_id, rows and distinct labels.

    Two map-side-combined aggregates (by text and label, then by text) keep a
    text repeated on a third of all rows from landing in one task as raw rows.
    """
    docs = load_speech_export(spark, data_dir).where(F.col("text").isNotNull())
    per_label = docs.groupBy("text", "label").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    per_text = per_label.groupBy("text").agg(
        F.min("first").alias("first_doc_id"),
        F.sum("n").alias("n_rows"),
        F.count("label").alias("n_labels"),
    )
    return per_text.where(F.col("n_rows") >= 2).select("first_doc_id", F.col("n_rows").cast("long"), "n_labels")
