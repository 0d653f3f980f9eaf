"""Inputs that once failed or gave partial results: odd pages, vector lengths, white space, and the corpus pipeline."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexiscope.llm import packing, quality
from lexiscope.llm.page_text import main_text
from lexiscope.llm.text_links import _likely, _shingles, _sketch
from lexiscope.llm.vector_links import link_vectors

TEXT = "<p>This is the article, which is short but real.</p><p>It has two paragraphs.</p>"
PLAIN = "This is the article, which is short but real.\nIt has two paragraphs."


@pytest.mark.parametrize("page, text", [
    (f"<div class=story>{TEXT}</div><div class='cookie-notice'>We use cookies to make this site better. Accept them.</div>"
     "<form><label>Mail</label><input>Subscribe to our news now</form>", PLAIN),
    (f"<div class=story>{TEXT}</div><div class='sidebar'><p>{'Words all around here. ' * 9}</p></div>", PLAIN),
    (f"<div class='layout has-sidebar'><h1>Title</h1>{TEXT}<div class=sidebar>others</div></div>", f"Title\n{PLAIN}"),
    (f"<div>Welcome</div><form>{TEXT}</form>", PLAIN),
    (f"{TEXT}<!-- a comment that never ends {TEXT}", PLAIN),
    (f"{TEXT}<!-- nor does this", PLAIN),
])
def test_pages_are_cut_by_structure(page, text):
    assert main_text(f"<html><body>{page}") == text


@pytest.mark.parametrize("page", ["<a" * 200_000, "<b" * 200_000 + ">", "x<b>" * 100_000, "<!--" * 100_000])
def test_broken_markup_takes_linear_time(page):
    start = time.monotonic()
    main_text(page)
    assert time.monotonic() - start < 20


def test_vectors_of_two_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.01]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [0.0, 1.0, 0.01]), (6, [1.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_very_long_white_space_is_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "some words" + "\n" * 1_200_000 + "more"
    pieces = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    assert pieces.first().doc_tokens == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1


def test_verdict_comes_before_further_columns():
    assert quality.MEASURES.index("kept") == quality.MEASURES.index("base_failed") + 1


def test_sketches_keep_pairs_at_the_threshold():
    import pyarrow as pa

    draw = random.Random(3)
    for n in (20, 300, 3000):
        words = [f"w{draw.random()}" for _ in range(n)]
        # Changing the last ninth leaves a similarity of 0.8 between the sets of shingles.
        other = words[: round(n * 8 / 9)] + [f"v{draw.random()}" for _ in range(n - round(n * 8 / 9))]
        sets = list(_shingles(pa.array([" ".join(words), " ".join(other), " ".join(f"u{k}" for k in range(n))])))
        rows = pa.table({"n_tokens": [len(s) for s in sets], "part": [0, 0, 0], "earlier": [[], [], []], "sketch": [_sketch(s) for s in sets]})
        common = len(set(sets[0]) & set(sets[1])) / len(set(sets[0]) | set(sets[1]))
        assert _likely(rows, False, common).tolist() == [True, True, False]


def documents(n: int) -> list[tuple]:
    draw = random.Random(9)
    vocabulary = {"en": ["the", "house", "water", "with", "night"], "de": ["der", "haus", "wasser", "mit", "nacht"]}
    rows = []
    for k in range(n):
        lang = draw.choice(["en", "de"])
        text = " ".join(draw.choice(vocabulary[lang]) + draw.choice(["", "s", "er", "ing", "en"]) for _ in range(120))
        rows.append((k, text, lang, "web", len(text), 0.5))
    return rows + [(n, rows[0][1], rows[0][2], "web", 1, 0.5), (n + 1, "too short", "en", "web", 9, 0.5), (n + 2, None, None, None, None, None)]


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.mark.parametrize("languages", [True, False])
def test_pipeline_keeps_clean_documents(spark, tmp_path, languages):
    rows = documents(60)
    docs = spark.createDataFrame(rows if languages else [(*r[:2], None, *r[3:]) for r in rows], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    at = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns
    kept = {r.doc_id: r.score for r in at.collect()}
    assert kept == {k: 0.5 for k in range(60)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_trusted_document_is_counted(spark):
    """Where all documents are trusted, no bucket is more frequent in the trusted ones, however many there are."""
    docs = spark.range(20_100).selectExpr("id AS doc_id", "concat('word', id % 50, ' end') AS text")
    assert set(quality.bucket_log_ratios(docs, docs.select("doc_id"))) == {0.0}
