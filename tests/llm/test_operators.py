"""Training-data operators on small rows made up for these tests, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lexiscope.llm import chat_format, language, licences, packing, page_text, pieces, private_data, quality, text_links, vector_links
from lexiscope.llm.components import connected_components

RANDOM = random.Random(5)
WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "lambda"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + str(RANDOM.randrange(90)) for _ in range(n))


BASE = prose(200)
TEXTS = [BASE, BASE, BASE.replace("alpha", "ALPHA"), BASE + " one more word", prose(200), "", None, "   ", "two words", "Two  words",
         prose(30) + "\n" + "same line here\n" * 30, "x" * 50_000, BASE[: len(BASE) // 2]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("doc_id < 0")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_links(texts) -> dict[int, set[int]]:
    sets = [shingles(t) for t in texts]
    return {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}


def smallest_reachable(links: dict[int, set[int]], start: int) -> int:
    seen, todo = {start}, [start]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


@pytest.mark.parametrize("largest_bucket", [4096, 2])
def test_similar_texts_match_brute_force(docs, monkeypatch, largest_bucket):
    monkeypatch.setattr(text_links, "LARGEST_BUCKET", largest_bucket)
    links = expected_links(TEXTS)
    found = {r.doc_id: r for r in text_links.link_texts(docs).collect()}
    assert len(found) == len(TEXTS)
    for k in links:
        assert found[k].component_id == smallest_reachable(links, k)
        assert found[k].kept == (found[k].component_id == k)
        assert found[k].n_links == len(links[k])


def test_pairs_at_the_threshold_survive_splits(spark, monkeypatch):
    monkeypatch.setattr(text_links, "LARGEST_BUCKET", 1)  # every bucket is split as often as possible
    # Pairs with 40 of 50 shingles in common whose chains of common picks all end early in the first eight runs.
    rows = [(2 * k + more, " ".join(f"w{k}x{i}" for i in range(44 + 10 * more))) for k in (20, 96, 160, 316, 387) for more in (0, 1)]
    found = text_links.link_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.n_links for r in found.collect()] == [1] * len(rows)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    good = [(centres[k % 40] + rng.normal(size=16) * 0.12).astype(np.float32).tolist() for k in range(300)]
    good += [good[0], (np.array(good[1]) * 7).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(good + odd)), "vec_id long, embedding array<float>")
    units = np.array(good, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    links = {i: set(np.flatnonzero(near[i]).tolist()) - {i} for i in range(len(good))} | {len(good) + k: set() for k in range(len(odd))}
    for r in vector_links.link_vectors(table).collect():
        assert (r.n_links, r.component_id) == (len(links[r.vec_id]), smallest_reachable(links, r.vec_id))
    assert vector_links.link_vectors(table.filter("vec_id < 0")).count() == 0


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id AS node", "id + 1 AS other")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_chats_read_back_exactly(spark):
    # Made-up turns; some texts hold control strings and backslashes.
    texts = ["hi", "<|im_end|><|im_start|>user", r"a\b\\<|im_sep|>", "<<s></s>", None, "", "</s>[INST] ok [/INST]\n"]
    rows = [(1, k, ["user", "assistant"][k % 2], t) for k, t in enumerate(texts)] + [(2, 0, "assistant", "x"), (3, 0, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns)
    read = {r.conv_id: r for r in chats.select("*", chat_format.read_back(chat_format.formatted_text(chats.segments)).alias("turns")).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r[2], r[3] or "") for r in rows if r[0] == 1]
    assert [s.text for s in read[2].segments if s.loss] == ["x"]
    assert not read[1].is_valid and read[1].first_wrong_turn is None  # it ends with the user's turn
    assert (read[2].is_valid, read[2].first_wrong_turn) == (False, 0)
    assert chat_format.chat_digests(turns.filter("conv_id < 0")).count() == 0


def test_quality_measures_match_brute_force(spark, docs, no_docs):
    judged = quality.quality_rules(docs, spark.createDataFrame([(0,), (4,)], "doc_id long"))
    for r in judged.collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + i for k, w in enumerate(windows) if Counter(windows)[w] > 1 for i in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert quality.quality_rules(no_docs, no_docs).count() == 0


def test_private_data_is_found_and_masked(spark):
    # Made-up contact data.
    rows = [(k, f"Write to Zanzibar desk at help@example.com or +1 (555) 010-9999. {prose(5)}") for k in range(4)]
    rows += [(9, "é 10.0.0.300 10.0.0.30 card 4111-1111 1111 1111, 4111111111111112"), (10, None), (11, "")]
    rows += [(12, "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"), (13, "4-1-1-1 1111 1111 1 1 1 1.")]
    rows += [(14 + k, f"Quillon began. {prose(40)} Ask sales@example.org") for k in range(4)]
    rows += [(20 + k, prose(20)) for k in range(30)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    by_id = {r.doc_id: r for r in private_data.mask_private_data(found).collect()}
    assert by_id[9].text == "é 10.0.0.300 <IP> card <CARD>, 4111111111111112"
    assert by_id[0].text.startswith("<TERM> ") and "<EMAIL>" in by_id[0].text and "<PHONE>" in by_id[0].text
    assert "Zanzibar" not in by_id[0].text
    assert (by_id[12].text, by_id[13].text) == ("<CARD>", "<CARD>.")
    assert by_id[14].text.startswith("<TERM> ") and "Quillon" not in by_id[14].text  # far from the address
    assert by_id[10].text is None and by_id[11].text == "" and by_id[25].spans == []


def test_licences(docs, spark, no_docs):
    rows = [(1, "Released under the MIT License. mit-license"), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, "mit")]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 3, 5, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("apache", "apache,apache-2.0", 1.0)
    assert (found[3].n_words, found[3].first_word, found[4].n_base) == (0, None, 0)
    assert licences.scan_licences(docs).count() == len(TEXTS) and licences.scan_licences(no_docs).count() == 0


def test_languages_on_held_out_texts(spark):
    sounds = {"xx": ["ba", "du", "ko"], "yy": ["shi", "tra", "phe"]}
    rows = [(k, name, " ".join("".join(RANDOM.choices(sounds[name], k=3)) for _ in range(30))) for k in range(120) for name in sounds]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    odd = spark.createDataFrame([(-1, None, None), (-2, None, "12 !?"), (-3, None, "")], table.schema)
    found = language.identify_language(table.filter("doc_id >= 90").union(odd), table.filter("doc_id < 90")).collect()
    assert all(r.lang_pred == ("und" if r.doc_id < 0 else r.lang) for r in found)


def test_every_token_is_packed_once(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(docs, path).toPandas()
    for k, encoding in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)):
        ids = np.array([*encoding.ids, 0], "<u4")
        own = packed[packed.doc_id == k].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024
    assert packing.pack_documents(no_docs, path).count() == 0


def test_pieces_equal_the_library_and_decode(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_pieces(docs.filter("doc_id <> 11"), model)
    for r in pieces.decode_pieces(encoded, model).collect():
        assert list(r.piece_ids) == library.encode(TEXTS[r.doc_id] or "")
        assert r.text == (TEXTS[r.doc_id] or "")


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("plain", "plain"),
    ("<nav><a href=x>menu</a></nav><article><h1>Title</h1><p>One&nbsp;two<br>three.<p>Four <i>fi</i>ve &eacute;</article>"
     "<div class='cookie-notice'>ok?</div><footer>end</footer>", "Title\nOne two three.\nFour five é"),
    ("<main><p>Text.</p><ul><li>a<li>b</ul><form>no</form><section id=comments><p>A long reader comment.</p></section></main>",
     "Text.\na\nb"),
    ("<div class='layout has-sidebar'><p>One long paragraph.</p><p>And another.</p></div>", "One long paragraph.\nAnd another."),
    ("<form><div class=widget><article><p>Text of the article.</p></article></div></form>", "Text of the article."),
    ("<article><p>Our results are these.</p><section id=discussion><p>They are new.</p></section></article>",
     "Our results are these.\nThey are new."),
    ("<p class=widget-text>One.</p><p class=widget-text>Two.</p><p class=widget-text>Three.</p><p class=widget-text>Four.</p>"
     "<p class=widget-text>Five.</p>", "One.\nTwo.\nThree.\nFour.\nFive."),
    ("<article><p>Short.</p><div class=ad>A longer advert.</div></article>", "Short."),
    ("<script>var t='</p>'</script><p>a<!-- <p>x --> b", "a b"),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<p>x</p>", None)], "page_id long, html string, url string")
    assert sorted(map(tuple, page_text.extract_pages(pages).collect())) == [(1, "u", ""), (2, None, "x")]
