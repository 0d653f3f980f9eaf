"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed number of UTF-8 bytes.  Bytes are embedded, filters of
several widths slide over them, each filter keeps its largest response, and a softmax turns those
into languages.  The network is trained in numpy on a bounded sample of labelled texts and applied
to every window of every text; a document's prediction is the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.words import text_chunks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
TEXTS_PER_LANGUAGE = 500
WINDOWS_PER_TEXT = 3
EPOCHS = 12
BATCH = 64
RATE = 0.01
UNKNOWN = "und"


def _windows(text: bytes) -> np.ndarray:
    """``text`` in rows of ``WINDOW_BYTES`` bytes; the last one is filled up with zeros."""
    rows = -(-len(text) // WINDOW_BYTES)
    padded = np.zeros(rows * WINDOW_BYTES, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(rows, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Weights of the network; the filters share one kernel as wide as the widest, zero where narrower."""

    languages: list[str]
    embedding: np.ndarray
    kernel: np.ndarray
    offset: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of embedded bytes that the kernel sees, and its response at each."""
        width = max(WIDTHS)
        embedded = self.embedding[windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
        return seen, seen @ self.kernel + self.offset

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities per window."""
        return _softmax(np.maximum(self._pooled(windows)[1].max(axis=1), 0) @ self.output + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(windows: list[bytes], languages: list[str], seed: int = 7) -> ByteNetwork:
    """A network fitted to ``windows`` and their ``languages`` with Adam; equal input gives an equal network."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    data = np.stack([np.frombuffer(w, np.uint8) for w in windows])
    target = np.array([names.index(language) for language in languages])
    width, n = max(WIDTHS), len(WIDTHS) * FILTERS
    open_part = np.concatenate([np.repeat(np.arange(width) < w, EMBEDDING)[:, None] * np.ones((1, FILTERS)) for w in WIDTHS], axis=1)
    net = ByteNetwork(
        names, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.2, (width * EMBEDDING, n)) * open_part).astype(np.float32), np.zeros(n, np.float32),
        rng.normal(0, 0.1, (n, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    weights = [net.embedding, net.kernel, net.offset, net.output, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(data))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x, y = data[rows], target[rows]
            seen, response = net._pooled(x)
            where = response.argmax(axis=1)
            pooled = np.maximum(response.max(axis=1), 0)
            error = _softmax(pooled @ net.output + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.output.T) * (pooled > 0)
            best = seen[np.arange(len(y))[:, None], where]  # what each filter saw at its largest response
            to_kernel = np.einsum("bfk,bf->kf", best, back) * open_part
            to_bytes = (back[:, :, None] * net.kernel.T[None]).reshape(len(y), n, width, EMBEDDING)
            to_embedding = np.zeros_like(net.embedding)
            np.add.at(to_embedding, x[np.arange(len(y))[:, None, None], where[:, :, None] + np.arange(width)], to_bytes)
            step += 1
            for w, m, v, g in zip(weights, first, second,
                                  (to_embedding, to_kernel, back.sum(0), pooled.T @ error, error.sum(0))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_windows(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Rows (lang, window) to learn from: of up to ``texts_per_language`` texts of each language, chosen by a hash.

    Only hashes are ranked; then each chosen text gives up to ``WINDOWS_PER_TEXT`` windows of its bytes.
    """
    some = docs.select("lang", "text", F.xxhash64("text").alias("h")).filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    ranked = some.select("lang", "h").distinct().withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    chosen = ranked.filter(F.col("k") <= texts_per_language).select("lang", "h")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, windows = [], []
            for lang, text, h in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "h"))):
                own = _windows(text.encode())
                own = own[np.random.default_rng(h % 2**64).permutation(len(own))[:WINDOWS_PER_TEXT]]
                names += [lang] * len(own)
                windows += [w.tobytes() for w in own]
            yield pa.record_batch({"lang": pa.array(names, pa.string()), "window": pa.array(windows, pa.binary())})

    return some.join(F.broadcast(chosen), ["lang", "h"]).mapInArrow(cut, "lang string, window binary").distinct()


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``lang_pred`` and its probability ``score``, from whole texts alone.

    The network learns from ``labelled`` (text, lang), of which ``labelled_windows`` bounds the rows.
    A text that is null or has no letter gets ``und`` and 0, as does every text when nothing is
    labelled.  Equal texts get equal predictions.  Columns with the names of the new ones are replaced.
    """
    sample = labelled_windows(labelled).toPandas().sort_values(["lang", "window"])
    net = train_network(sample["window"].tolist(), sample["lang"].tolist()) if len(sample) else None
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks([batch.append_column("_text", batch.column("text"))], "_text"):
                texts = chunk.column("_text")
                known = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
                names, scores = [], []
                for text, has_letter in zip(texts.to_pylist(), known):
                    if net is None or not has_letter:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    windows = _windows(text.encode())
                    mean = sum(net.probabilities(windows[k:k + BATCH]).sum(0) for k in range(0, len(windows), BATCH)) / len(windows)
                    names.append(net.languages[int(mean.argmax())])
                    scores.append(min(1.0, float(mean.max())))
                columns = [chunk.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names), pa.array(scores, pa.float64())],
                                                 [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*kept).mapInArrow(predict, schema)
