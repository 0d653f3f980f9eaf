"""From raw documents to packed training sequences, in stages that each write a table.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` runs all stages over ``DATA_DIR/documents.parquet``.
Every stage takes what the one before it kept and returns the columns of ``documents``; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.language import UNKNOWN, identify_language
from lexiscope.llm.packing import pack_documents
from lexiscope.llm.private_data import find_private_data, mask_private_data
from lexiscope.llm.quality import quality_rules
from lexiscope.llm.queries import read_table
from lexiscope.llm.storage import stored
from lexiscope.llm.text_links import link_texts

MIN_LANGUAGE_SCORE = 0.5


def set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but doc_id and text under names that no operator uses, and the columns as they were."""
    names = {c: c if c in ("doc_id", "text") else f"own_{k}_{c}" for k, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(own).alias(c) for c, own in names.items()]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are short, repetitive or unlike those labelled good and not toxic."""
    trusted = read_table(spark, sf_dir, "labels").filter("quality = 1 AND NOT toxic <=> 1")
    apart, columns = set_apart(docs)
    return quality_rules(apart, trusted).filter("kept").select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; keeps all where no document names its language to learn from."""
    if docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).isEmpty():
        return docs
    apart, columns = set_apart(docs)
    found = identify_language(apart, docs)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    copies = stored(link_texts(docs).filter("NOT kept").select("doc_id"), "copies")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti")  # they grow with the documents, so no broadcast


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that give it away, by their kind."""
    apart, columns = set_apart(docs)
    masked = mask_private_data(find_private_data(apart)).select(columns)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into token pieces and packs them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
