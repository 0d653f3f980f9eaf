"""Licence scans: which licence texts and notices a document holds, and where.

Every template has a key phrase that must be present word for word.  The index holds, for each
key phrase, its word of the highest inverse document frequency over the corpus and that word's
position.  A document is looked up by its words that occur in the index; each hit gives a place
where the template would start, the phrase's next rarest word must stand at its own relative
position there, and only then is the whole phrase verified and the rest of the template compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.words import numbered, text_chunks

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_COVERAGE = 0.6


@dataclass(frozen=True)
class Template:
    """``text`` is a licence passage in lower case; ``key`` is the part of it that must be present."""

    label: str
    text: str
    key: str


# Phrases whose every place is reported.
PHRASES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)

# Notices and opening passages of common licences.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license, version 2.0", "apache license, version 2.0"),
    Template("gpl-2.0", "licensed under the gnu general public license, version 2", "gnu general public license, version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license, version 3", "gnu general public license, version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mit-text", "permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files", "permission is hereby granted, free of charge"),
    Template("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
             "permission to use, copy, modify, and/or distribute this software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license, v. 2.0", "mozilla public license, v. 2.0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc-by-4.0", "licensed under cc by 4.0", "cc by 4.0"),
    Template("cc-by-sa-4.0", "licensed under cc by-sa 4.0", "cc by-sa 4.0"),
    Template("cc-by-nc-4.0", "licensed under cc by-nc 4.0", "cc by-nc 4.0"),
    Template("cc-by-nd-4.0", "licensed under cc by-nd 4.0", "cc by-nd 4.0"),
)


def _words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text) if w]


def _numbered_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of texts, A-Z in lower case, as by ``numbered``; without empty ones."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), NOT_WORD, " ")
    offsets, codes, distinct = numbered(pc.split_pattern(pc.ascii_trim(plain, " "), " "))
    full = np.array([w != "" for w in distinct] or [True])[codes]
    return np.concatenate([[0], np.cumsum(full)])[offsets], codes[full], distinct


def document_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs; the template vocabulary bounds the result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for chunk in text_chunks(batches):
            offsets, codes, distinct = _numbered_words(chunk.column("text"))
            known = np.array([w in words for w in distinct] or [False])[codes]
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[known]
            pairs = np.unique(np.stack([doc, codes[known]]), axis=1)[1]
            found.update({distinct[k]: int(n) for k, n in zip(*np.unique(pairs, return_counts=True))})
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def scan_licences(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licences found in the whole text.

    n_words; n_base, first_word and last_word: how many places of ``phrases`` there are and the
    smallest and largest word number (from 0) where one starts, else null; base_labels and labels:
    distinct labels, sorted and joined by commas, of ``phrases`` and of all templates; score: the
    largest share of a matched template's words that stand where the template has them, 0 if none
    matches.  ``notices`` need ``least_coverage``.  A null or blank text has no words.  Copies get
    equal results.  Extra columns are ignored.
    """
    templates = [(t, _words(t.text), _words(t.key)) for t in (*phrases, *notices)]
    rarity = document_frequencies(docs, {w for _, _, key in templates for w in key})
    index: dict[str, list[tuple[int, list[int]]]] = {}
    for number, (_, _, key) in enumerate(templates):
        rarest = sorted(range(len(key)), key=lambda k: (rarity.get(key[k], 0), k))
        index.setdefault(key[rarest[0]], []).append((number, rarest))
    before = [next(k for k in range(len(text)) if text[k:k + len(key)] == key) for _, text, key in templates]

    def matches(words: list[str], at: int) -> Iterator[tuple[int, int, float]]:
        """(template, start of its key phrase, coverage) of the templates that the word at ``at`` points to."""
        for number, rarest in index[words[at]]:
            _, text, key = templates[number]
            start = at - rarest[0]
            if start < 0 or start + len(key) > len(words):
                continue
            if all(words[start + k] == key[k] for k in rarest[1:]):
                first = start - before[number]
                same = sum(0 <= first + k < len(words) and words[first + k] == w for k, w in enumerate(text))
                yield number, start, same / len(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            offsets, codes, distinct = _numbered_words(chunk.column("text"))
            hits = np.flatnonzero(np.array([w in index for w in distinct] or [False])[codes])
            bounds = np.searchsorted(hits, offsets)
            rows = []
            for k, doc_id in enumerate(chunk.column("doc_id").to_pylist()):
                own = hits[bounds[k]:bounds[k + 1]] - offsets[k]
                words = [distinct[c] for c in codes[offsets[k]:offsets[k + 1]]] if len(own) else []
                found = [m for at in own.tolist() for m in matches(words, at) if m[0] < len(phrases) or m[2] >= least_coverage]
                base = [m for m in found if m[0] < len(phrases)]
                starts = [m[1] for m in base]
                rows.append((doc_id, int(offsets[k + 1] - offsets[k]), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({templates[m[0]][0].label for m in base})),
                             ",".join(sorted({templates[m[0]][0].label for m in found})), max((m[2] for m in found), default=0.0)))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
