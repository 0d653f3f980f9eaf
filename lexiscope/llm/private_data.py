"""Finding and masking personal data: fixed patterns, and words that give a protected value away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Masking those
alone leaves the words that point to them: a name or project that occurs only together with
one address still reveals it.  Following the information-theoretic view of sanitisation (Sanchez
and Batet, 2016), a word's disclosure of a protected value is their pointwise mutual information
over the corpus, as a share of the value's own information content:

    log(p(word, value) / (p(word) p(value))) / -log p(value)

It is 1 when every document with the word also has the value.  Words at or above the threshold
are generalised wherever they occur.

Most values occur once, but addresses of one organisation share a mail domain or a network.  These shared
parts count as protected values of their own: a name that occurs only beside its staff's addresses gives
the organisation away.

Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.storage import stored
from lexiscope.operators.joins import checked_broadcast

KINDS = ("email", "ip", "card", "phone")
MIN_DOCUMENTS = 3
MIN_DISCLOSURE = 0.9
# Largest probability that all documents with a word hold one shared part by chance.
MAX_CHANCE = 1e-6
WORD_GAP = r"[^\p{L}]+"
MIN_WORD_CHARS = 3

# The local part and the first number of an address are matched once per run of their characters,
# never again from inside it, so long runs take linear time.  \G admits a match that starts where
# the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Single separators between digits are first turned into SEPARATOR, so that a card is one plain run.
SEPARATOR = "\x01"
CARD = r"(?:\G|(?<![0-9\x01]))[0-9][0-9\x01]{11,}+"


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")


def _spans(text: Column, pattern: str, kind: str, passes) -> Column:
    """array of (start, kind, end, value) of the matches of ``pattern`` that pass a test, in code points.

    Splitting at the pattern gives the gaps between the matches, so the running length of gaps
    and matches is each match's position.
    """
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"), F.split(text, pattern).alias("g"))
    rank = (*KINDS, "term").index(kind)
    return F.aggregate(
        F.filter(found, lambda x: x["m"].isNotNull()),
        F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
            F.when(passes(x["m"]), F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(x["g"])).alias("start"), F.lit(rank).alias("rank"),
                (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("end"), F.lit(kind).alias("kind"),
                x["m"].alias("value"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"],
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def pattern_spans(text: Column) -> Column:
    """Spans of all four kinds, sorted by start and then by kind in the order of ``KINDS``."""
    joined = F.regexp_replace(F.translate(text, SEPARATOR, "_"), "(?<=[0-9])[\\x20-](?=[0-9])", SEPARATOR)

    def where(needle: Column, spans: Column) -> Column:
        return F.when(needle, spans).otherwise(_no_spans())

    return F.sort_array(F.concat(
        where(F.contains(text, F.lit("@")), _spans(text, EMAIL, "email", lambda m: F.lit(True))),
        where(text.rlike(r"[0-9]\.[0-9]"), _spans(text, IP, "ip", lambda m: F.forall(
            F.split(m, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)"), F.lit(256)) <= 255))),
        where(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), _spans(joined, CARD, "card", lambda m: F.length(_digits(m)).between(12, 19)
                                                     & F.call_function("luhn_check", _digits(m)))),
        where(F.contains(text, F.lit("+")), _spans(text, PHONE, "phone", lambda m: F.length(_digits(m)).between(9, 15))),
    ))


def text_terms(text: Column) -> Column:
    """Lower-case words of letters, of three characters or more."""
    return F.filter(F.split(F.lower(text), WORD_GAP), lambda w: F.length(w) >= MIN_WORD_CHARS)


def _protected_values(span: Column) -> Column:
    """Hashes of a span's value and, for addresses, of the mail domain or network that it shares with others."""
    part = (F.when(span["kind"] == "email", F.lower(F.substring_index(span["value"], "@", -1)))
            .when(span["kind"] == "ip", F.substring_index(span["value"], ".", 3)))
    own = F.struct(F.xxhash64(span["kind"], span["value"]).alias("value"), F.lit(False).alias("shared"))
    return F.when(part.isNull(), F.array(own)).otherwise(F.array(own, F.struct(
        F.xxhash64(span["kind"], F.lit("part"), part).alias("value"), F.lit(True).alias("shared"))))


def revealing_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_disclosure: float = MIN_DISCLOSURE,
                    max_chance: float = MAX_CHANCE) -> DataFrame:
    """The words (term) whose disclosure of some protected value reaches ``min_disclosure``.

    Every word of a document with a protected value is a candidate, wherever it stands; document
    counts are taken over the whole corpus.  A word and a value need ``min_documents`` documents in
    common, since one shared document proves nothing; so rarer values are passed over.  Mail domains
    and networks can be common, so with them a word needs as many documents as make it unlikely
    (``max_chance``) that all hold the part by chance.  Values that occur in the same documents reveal
    the same words and are looked at once.
    """
    total = float(docs.count())
    information = -F.log(F.col("n_value") / total)
    found = docs.select("doc_id", F.explode(pattern_spans(F.col("text"))).alias("s"))
    mentions = stored(found.select("doc_id", F.explode(_protected_values(F.col("s"))).alias("v"))
                      .select("doc_id", "v.*").distinct(), "mentions")
    same_documents = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"documents{k}") for k in (0, 1)]
    needed = F.when(F.col("shared"), F.greatest(F.lit(min_documents), F.ceil(-math.log(max_chance) / information))).otherwise(min_documents)
    values = stored(mentions.groupBy("value", "shared").agg(F.count(F.lit(1)).alias("n_value"), *same_documents)
                    .filter((F.col("n_value") < total) & (F.col("n_value") >= needed))
                    .groupBy("n_value", "documents0", "documents1").agg(F.min("value").alias("value"), F.min(needed).alias("needed"))
                    .select("value", "n_value", "needed"), "values")
    held = stored(mentions.join(checked_broadcast(values.select("value", "needed")), "value")
                  .groupBy("doc_id").agg(F.collect_set(F.struct("value", "needed")).alias("values")), "held")
    joint = (docs.join(checked_broadcast(held), "doc_id")
             .select("values", F.explode(F.array_distinct(text_terms(F.col("text")))).alias("term"))
             .select("term", F.explode("values").alias("v"))
             .groupBy("term", "v.value", "v.needed").agg(F.count(F.lit(1)).alias("n_joint"))
             .filter(F.col("n_joint") >= F.col("needed")).drop("needed"))
    joint = stored(joint, "joint")
    terms = (docs.select(F.explode(F.array_distinct(text_terms(F.col("text")))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
             .join(checked_broadcast(joint.select("term").distinct()), "term", "left_semi"))
    mutual = F.log(F.col("n_joint") * total / (F.col("n_term") * F.col("n_value")))
    return (joint.join(values, "value").join(terms, "term")
            .filter(mutual >= min_disclosure * information).select("term").distinct())


def find_private_data(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``spans``: array of (start, rank, end, kind, value), sorted.

    Kinds are those of ``KINDS`` and ``term`` for revealing words.  Offsets are code points from 0,
    ends exclusive; spans of different kinds may overlap.  A null text counts as empty.  Equal
    texts get equal spans.  A column named ``spans`` is replaced.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    risky = stored(revealing_terms(texts, min_documents, min_disclosure), "terms")
    hits = stored(texts.select("doc_id", F.explode(F.array_distinct(text_terms(F.col("text")))).alias("term"))
                  .join(checked_broadcast(risky), "term")
                  .groupBy("doc_id").agg(F.collect_set("term").alias("_terms")), "hits")
    text = F.coalesce("text", F.lit(""))
    words = F.when(F.col("_terms").isNotNull(), _spans(
        text, r"\p{L}+", "term", lambda m: F.array_contains("_terms", F.lower(m)))).otherwise(_no_spans())
    return (docs.drop("spans", "_terms").join(checked_broadcast(hits), "doc_id", "left")
            .withColumn("spans", F.sort_array(F.concat(pattern_spans(text), words))).drop("_terms"))


def mask_private_data(found: DataFrame) -> DataFrame:
    """``found`` (text, spans, ...) with each span in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Of overlapping spans the one that starts first gives the label, and everything they cover
    together is replaced.  Texts without spans, null ones included, stay as they are.
    """
    masked = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["at"], F.concat(
                s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]),
                F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise(s["out"]).alias("out"),
            F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))


def span_digests(found: DataFrame) -> DataFrame:
    """Per document: how many spans of each fixed pattern, their digest, and all spans as one string."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
