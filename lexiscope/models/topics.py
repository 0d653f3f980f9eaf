"""Topics of short texts, found through anchor words.

An anchor is a word that nearly always stands for one topic.  How often words occur in the same texts is
counted once over all texts; in that table an anchor's row is a corner, and every other word's row lies
between the corners, as close to each as the word belongs to its topic (Arora et al., 2013).

Spark counts the texts and the pairs of words.  What reaches the driver is the table of ``vocabulary``
words squared, whatever the number of texts.  All counts are whole numbers, so the layout of the input
doesn't change the topics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.storage import stored

VOCABULARY = 1000
ANCHOR_SHARE = 0.002
STEPS = 300
SMOOTHING = 1e-6
SCALE = 1_000_000


@dataclass(frozen=True)
class TopicModel:
    """``given_topic``: probability of each word (row) in each topic (column); ``share``: size of each topic."""

    words: list[str]
    given_topic: np.ndarray
    share: np.ndarray

    def top_words(self, n: int = 10) -> list[list[str]]:
        """The ``n`` words that say most about each topic: probable in it, and more so than in the texts overall."""
        overall = np.maximum(self.given_topic @ self.share, 1e-12)[:, None]
        telling = self.given_topic * np.log(np.maximum(self.given_topic, 1e-12) / overall)
        order = np.argsort(-telling, axis=0, kind="stable")[:n]
        return [[self.words[i] for i in order[:, k] if telling[i, k] > 0] for k in range(len(self.share))]

    def word_scores(self, tokens: DataFrame) -> DataFrame:
        """(word, topic_scores): log-probabilities in millionths, as whole numbers that add up alike in any order."""
        logs = np.rint(np.log(self.given_topic + SMOOTHING / max(len(self.words), 1)) * SCALE).astype(np.int64)
        return tokens.sparkSession.createDataFrame(list(zip(self.words, logs.tolist())), "word string, topic_scores array<bigint>")

    def topic(self, scores: Column) -> Column:
        """The most probable topic (from 0) of a text whose words' ``topic_scores`` are added up in this aggregate.

        Null for a text without a word of the vocabulary.
        """
        prior = np.rint(np.log(self.share + SMOOTHING) * SCALE).astype(np.int64).tolist()
        totals = F.array(*[F.sum(scores[k]) + F.lit(p) for k, p in enumerate(prior)])
        return (F.array_position(totals, F.array_max(totals)) - 1).cast("int")


def fit_topics(tokens: DataFrame, id_col: str, n_topics: int, vocabulary: int = VOCABULARY,
               anchor_share: float = ANCHOR_SHARE) -> TopicModel:
    """As ``fit_text_topics``, from one row for each word of a text: ``tokens`` (``id_col``, word)."""
    texts = tokens.where(F.col("word").isNotNull()).groupBy(id_col).agg(F.collect_set("word").alias("words"))
    return fit_text_topics(texts, id_col, n_topics, vocabulary, anchor_share)


def fit_text_topics(texts: DataFrame, id_col: str, n_topics: int, vocabulary: int = VOCABULARY,
                    anchor_share: float = ANCHOR_SHARE) -> TopicModel:
    """Learn topics from ``texts`` (``id_col``, words), with the ``vocabulary`` words that the most texts hold.

    Anchors stand in at least ``anchor_share`` of the texts, since rare words look like corners by chance.
    There are fewer topics than ``n_topics`` where fewer words qualify.
    Words are compared inside each text's row, so no task holds a table of the words of all its texts.
    """
    known = stored(texts.select(id_col, F.array_distinct("words").alias("words")), "text_words")
    n_texts = known.where(F.size("words") > 0).agg(F.approx_count_distinct(id_col)).first()[0]
    counts = (known.select(F.explode("words").alias("word"))
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(vocabulary).collect())
    words = [r["word"] for r in counts]
    sets = known.select(F.sort_array(F.array_compact(_numbered(words)("words"))).alias("own"))
    pairs = (sets.select("own", F.posexplode_outer("own").alias("at", "a")).where(F.col("a").isNotNull())
             .select("a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("b"))
             .groupBy("a", "b").count().toPandas())
    together = np.zeros((len(words), len(words)))
    together[pairs["a"], pairs["b"]] = pairs["count"]
    together += together.T
    return _topics(words, together, np.array([r["count"] for r in counts]) >= anchor_share * n_texts, n_topics)


def _numbered(words: list[str]):
    """A column function from a list of words to their places in ``words``, null for others."""
    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        at = pc.index_in(texts.flatten(), value_set=pa.array(words, texts.type.value_type))
        return pa.ListArray.from_arrays(pc.subtract(texts.offsets, texts.offsets[0]), at)

    return places


def _topics(words: list[str], together: np.ndarray, frequent: np.ndarray, n_topics: int) -> TopicModel:
    weight = together.sum(axis=1)
    rows = together / np.maximum(weight, 1)[:, None]
    anchors = _corners(rows, frequent & (weight > 0), n_topics)
    if not anchors:
        return TopicModel(words, np.full((len(words), 1), 1 / max(len(words), 1)), np.ones(1))
    belongs = _mixtures(rows, rows[anchors])
    mass = belongs * weight[:, None]
    share = mass.sum(axis=0)
    order = np.argsort(-share, kind="stable")
    return TopicModel(words, (mass / np.maximum(share, 1e-12))[:, order], share[order] / share.sum())


def _corners(rows: np.ndarray, allowed: np.ndarray, n: int) -> list[int]:
    """Rows that lie farthest out: each next one is farthest from the plane through those before it."""
    if not allowed.any():
        return []
    centre = rows[allowed].mean(axis=0)
    found = [int(np.argmax(np.where(allowed, ((rows - centre) ** 2).sum(axis=1), -1)))]
    rest = rows - rows[found[0]]
    while len(found) < n:
        far = np.where(allowed, (rest ** 2).sum(axis=1), -1)
        nxt = int(np.argmax(far))
        if far[nxt] <= 1e-12:
            break
        found.append(nxt)
        axis = rest[nxt] / np.sqrt(far[nxt])
        rest = rest - np.outer(rest @ axis, axis)
    return found


def _mixtures(rows: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """For each row the shares of ``corners``, adding up to 1, whose mixture is nearest (exponentiated gradient)."""
    gram, target = corners @ corners.T, rows @ corners.T
    step = 1 / max(float(np.abs(gram).max()), 1e-12)
    shares = np.full(target.shape, 1 / len(corners))
    for _ in range(STEPS):
        slope = step * (shares @ gram - target)
        shares *= np.exp(slope.min(axis=1, keepdims=True) - slope)
        shares /= shares.sum(axis=1, keepdims=True)
    return shares
