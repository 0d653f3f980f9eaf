"""The operators of this package applied to the tables of a folder (``documents``, ``pages``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm import (filter_audit, language, licences, line_dedup, packing, page_text, pieces, private_data, quality,
                           text_links, vector_links)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; those labelled good and not toxic are the trusted text."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1 AND NOT toxic <=> 1")
    judged = quality.quality_rules(read_table(spark, data_dir, "documents"), trusted)
    return judged.select("doc_id", *quality.MEASURES)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, or words that give some away."""
    return private_data.span_digests(private_data.find_private_data(read_table(spark, data_dir, "documents")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors with a cosine of 0.9 or more."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all documents whose five-word shingles are at least 0.8 alike."""
    return text_links.link_texts(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut into token pieces and packed into sequences of 1,024 tokens.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), path)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by a checksum of the id, is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identify_language(
        docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out)).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text, and its length in characters."""
    texts = page_text.extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the digest of the text that they decode to.

    ``model`` is a model file; by default ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), content)
    decoded = pieces.decode_pieces(encoded, content)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                          F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, step by step, in each order of applying them."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents"))
    return filter_audit.audit_filters(failed, read_table(spark, data_dir, "labels"))


def lines_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to others that share them, and the digest of the text that stays."""
    texts = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
