"""Least-squares support-vector classifiers on random Fourier features.

A least-squares SVM (Suykens and Vandewalle, 1999) swaps the hinge loss for a
squared error on +1/-1 targets.  With explicit features ``z(x)`` (random
Fourier features of a radial kernel, plus a constant 1 for the bias) the
primal solution of one two-class model is the small linear system

    (Z'Z + diag(1/C, ..., 1/C, 0)) [w; b] = Z'y

so training needs only the Gram sums ``Z'Z`` of each class, never the rows.
Those sums are one map-side-combined aggregate: every partition adds the outer
products of its rows with numpy (``mapInPandas``), a grouped ``Summarizer.sum``
combines the partials, and the driver solves ``(m+1) x (m+1)`` systems whose
size does not depend on the data.  Gram sums kept per fold and class serve
every cost of a grid and every cross-validation fold from the same pass.

Three or more classes use one-versus-one models with majority voting, ties to
the lowest class index.  Prediction is plain Spark column expressions (the
feature map and one dot product per pair), so scoring runs inside whole-stage
code generation, works on streaming DataFrames and needs no Python.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscope.models.fourier import FourierMap

BLOCK_ROWS = 1_000


def feature_fn(fmap: FourierMap):
    """A function from an ``(n, d)`` input block to rows of ``[z(x), 1]``.

    The returned closure holds only numpy arrays, so it pickles by value and
    runs on executors that do not have this package installed.
    """
    w, b = fmap.draws()
    scale = float(np.sqrt(2.0 / fmap.n_features))

    def features(x):
        z = scale * np.cos(x @ w.T + b)
        return np.hstack([z, np.ones((x.shape[0], 1))])

    return features


def block_fn(rows: int = BLOCK_ROWS):
    """A function that cuts data frames into blocks of at most ``rows`` rows, so that few features are in memory at once."""

    def blocks(frames):
        for pdf in frames:
            for at in range(0, len(pdf), rows):
                yield pdf.iloc[at:at + rows]

    return blocks


def fourier_matrix(fmap: FourierMap, x: np.ndarray) -> np.ndarray:
    """Rows of ``[z(x), 1]`` for an ``(n, d)`` input block."""
    return feature_fn(fmap)(x)


def class_moments(
    df: DataFrame, fmap: FourierMap, input_cols: list[str], key_cols: list[str]
) -> dict[tuple, np.ndarray]:
    """Gram sums ``sum [z,1][z,1]'`` of the rows of ``df`` per value of ``key_cols``.

    Each partition emits one partial sum per key it holds; a grouped vector
    sum then adds at most (partitions x keys) rows.  The returned matrices are
    ``(m+1) x (m+1)``; entry ``[m, m]`` is the row count.
    """
    dim = fmap.n_features + 1
    key_fields = [df.schema[c] for c in key_cols]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("_gram", T.ArrayType(T.DoubleType()))]
    )
    rows = df.select(*key_cols, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(input_cols)])
    x_cols = [f"_x{i}" for i in range(len(input_cols))]
    features, blocks = feature_fn(fmap), block_fn()

    def partial(batches):
        acc = {}
        for pdf in blocks(batches):
            z = features(pdf[x_cols].to_numpy(dtype=float))
            for key, idx in pdf.groupby(key_cols, dropna=False, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                zk = z[idx]
                g = zk.T @ zk
                acc[key] = acc[key] + g if key in acc else g
        if acc:
            keys = list(acc)
            data = {c: [k[i] for k in keys] for i, c in enumerate(key_cols)}
            data["_gram"] = [acc[k].ravel() for k in keys]
            yield pd.DataFrame(data)

    partials = rows.mapInPandas(partial, out_schema)
    summed = partials.groupBy(*key_cols).agg(Summarizer.sum(array_to_vector("_gram")).alias("_gram"))
    return {
        tuple(r[c] for c in key_cols): r["_gram"].toArray().reshape(dim, dim) for r in summed.collect()
    }


def solve_pair(gram_neg: np.ndarray, gram_pos: np.ndarray, cost: float) -> np.ndarray:
    """``[w; b]`` of the two-class model with target -1 for ``gram_neg`` rows and +1 for ``gram_pos`` rows."""
    a = gram_neg + gram_pos
    rhs = gram_pos[:, -1] - gram_neg[:, -1]
    reg = np.full(a.shape[0], 1.0 / cost)
    reg[-1] = 0.0
    a = a + np.diag(reg)
    try:
        return np.linalg.solve(a, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, rhs, rcond=None)[0]


def fit_pairs(grams: dict[str, np.ndarray], classes: list[str], cost: float) -> list[np.ndarray]:
    """One ``[w; b]`` per class pair ``(i, j)``, ``i < j``, from per-class Gram sums."""
    dim = next(iter(grams.values())).shape[0] if grams else 1
    empty = np.zeros((dim, dim))
    return [
        solve_pair(grams.get(classes[i], empty), grams.get(classes[j], empty), cost)
        for i, j in combinations(range(len(classes)), 2)
    ]


def vote_fn(k: int):
    """A function from ``(n, pairs)`` margins to the winning class index per row, ties to the lowest index."""
    pairs = list(combinations(range(k), 2))

    def vote(margins):
        wins = np.zeros((margins.shape[0], k), dtype=int)
        for p, (i, j) in enumerate(pairs):
            pos = margins[:, p] > 0
            wins[:, j] += pos
            wins[:, i] += ~pos
        return wins.argmax(axis=1)

    return vote


def vote(margins: np.ndarray, k: int) -> np.ndarray:
    """Winning class index per row from ``(n, pairs)`` margins; ties go to the lowest index."""
    return vote_fn(k)(margins)


def dot_column(z: Column, weights: np.ndarray) -> Column:
    """``weights[:-1] . z + weights[-1]`` for an array column ``z``."""
    w = F.array(*[F.lit(float(v)) for v in weights[:-1]])
    return F.aggregate(F.zip_with(z, w, lambda a, c: a * c), F.lit(float(weights[-1])), lambda acc, x: acc + x)


def vote_column(margins: list[Column], classes: list[str]) -> Column:
    """The class with the most one-versus-one wins (margin above 0 votes for the higher index), ties lowest."""
    k = len(classes)
    wins = [F.lit(0) for _ in range(k)]
    for margin, (i, j) in zip(margins, combinations(range(k), 2)):
        wins[j] = wins[j] + F.when(margin > 0, 1).otherwise(0)
        wins[i] = wins[i] + F.when(margin > 0, 0).otherwise(1)
    arr = F.array(*wins)
    best = F.array_position(arr, F.array_max(arr)).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in classes]), best)


@dataclass
class KernelModel:
    """A fitted one-versus-one LS-SVM: feature map, class order and one weight vector per pair."""

    fmap: FourierMap
    inputs: list[str]
    classes: list[str]
    weights: list[np.ndarray]
    params: dict = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, fmap: FourierMap, inputs: list[str], classes: list[str], cost: float,
            label_col: str = "label") -> "KernelModel":
        grams = {k[0]: g for k, g in class_moments(df, fmap, inputs, [label_col]).items()}
        return KernelModel(fmap, list(inputs), list(classes), fit_pairs(grams, classes, cost),
                           {"cost": cost, "gamma": fmap.gamma})

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Adds ``output_col``; every other column is kept.  Pure column expressions."""
        z = self.fmap.array([F.col(c).cast("double") for c in self.inputs])
        return df.withColumn("_rff", z).withColumn(output_col, vote_column(
            [dot_column(F.col("_rff"), w) for w in self.weights], self.classes)).drop("_rff")

    def to_json(self) -> str:
        return json.dumps(
            {
                "fmap": self.fmap.to_dict(),
                "inputs": self.inputs,
                "classes": self.classes,
                "weights": [w.tolist() for w in self.weights],
                "params": self.params,
            }
        )

    @staticmethod
    def from_json(text: str) -> "KernelModel":
        d = json.loads(text)
        return KernelModel(FourierMap(**d["fmap"]), d["inputs"], d["classes"],
                           [np.asarray(w) for w in d["weights"]], d.get("params", {}))

    def save(self, spark: SparkSession, path: str) -> None:
        """One JSON row below ``path``; the model's size does not depend on the data."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KernelModel":
        rows = spark.read.parquet(path).collect()
        if not rows:
            raise FileNotFoundError(f"no model at {path}")
        return KernelModel.from_json(rows[0]["model"])


def cross_validate(
    df: DataFrame,
    fmap: FourierMap,
    inputs: list[str],
    classes: list[str],
    costs: list[float],
    label_col: str = "label",
    fold_col: str = "fold",
) -> tuple[dict[tuple[float, int], tuple[int, int]], dict[str, np.ndarray]]:
    """Held-out errors of every (cost, fold) model for one feature map; see ``cross_validate_grid``."""
    errors, totals = cross_validate_grid(df, [fmap], inputs, classes, costs, label_col, fold_col)
    return errors[0], totals[0]


def cross_validate_grid(
    df: DataFrame,
    fmaps: list[FourierMap],
    inputs: list[str],
    classes: list[str],
    costs: list[float],
    label_col: str = "label",
    fold_col: str = "fold",
) -> tuple[list[dict[tuple[float, int], tuple[int, int]]], list[dict[str, np.ndarray]]]:
    """Held-out errors of every (feature map, cost, fold) model in two passes over ``df``.

    Pass one sums Gram matrices per (feature map, fold, class).  The model
    for fold ``f`` is solved from the class totals minus fold ``f``'s share,
    for every cost, on the driver.  Pass two scores each row with its own
    fold's models under every feature map and cost, and counts wrong votes.
    Returns, per feature map, ``{(cost, fold): (wrong, rows)}`` and the
    per-class Gram sums over all folds, from which a final refit is solved
    without another pass.
    """
    n_maps = len(fmaps)
    features, blocks = [feature_fn(f) for f in fmaps], block_fn()
    dims = [f.n_features + 1 for f in fmaps]
    x_cols = [f"_x{i}" for i in range(len(inputs))]
    rows = df.select(
        F.col(fold_col).cast("int").alias("_fold"),
        F.col(label_col).alias("_label"),
        *[F.col(c).cast("double").alias(x) for c, x in zip(inputs, x_cols)],
    )

    def grams_of(batches):
        acc = {}
        for pdf in blocks(batches):
            x = pdf[x_cols].to_numpy(dtype=float)
            groups = pdf.groupby(["_fold", "_label"], sort=False).indices
            for g in range(n_maps):
                z = features[g](x)
                for (f, lab), idx in groups.items():
                    key = (g, int(f), lab)
                    part = z[idx].T @ z[idx]
                    acc[key] = acc[key] + part if key in acc else part
        for (g, f, lab), gram in acc.items():  # one at a time, or all would be copied at once
            yield pd.DataFrame({"g": [g], "fold": [f], "label": [lab], "gram": [gram.ravel()]})

    partial = rows.mapInPandas(grams_of, "g int, fold int, label string, gram array<double>")
    summed = partial.groupBy("g", "fold", "label").agg(Summarizer.sum(array_to_vector("gram")).alias("gram")).collect()
    grams = {(r["g"], r["fold"], r["label"]): r["gram"].toArray().reshape(dims[r["g"]], dims[r["g"]]) for r in summed}
    folds = sorted({f for _, f, _ in grams})
    totals, weights = [], {}
    for g in range(n_maps):
        zero = np.zeros((dims[g], dims[g]))
        per_class = {c: sum((m for (gg, _, lab), m in grams.items() if gg == g and lab == c), zero.copy())
                     for c in classes}
        totals.append(per_class)
        for cost in costs:
            for f in folds:
                held_in = {c: per_class[c] - grams.get((g, f, c), zero) for c in classes}
                weights[(g, float(cost), f)] = np.stack(fit_pairs(held_in, classes, cost), axis=1)
    index = {c: i for i, c in enumerate(classes)}
    voter = vote_fn(len(classes))
    costs = [float(c) for c in costs]

    def evaluate(batches):
        counts = {}
        for pdf in blocks(batches):
            x = pdf[x_cols].to_numpy(dtype=float)
            y = pdf["_label"].map(index).to_numpy()
            groups = pdf.groupby("_fold", sort=False).indices
            for g in range(n_maps):
                z = features[g](x)
                for f, idx in groups.items():
                    for cost in costs:
                        w = weights.get((g, cost, int(f)))
                        if w is None:
                            continue
                        pred = voter(z[idx] @ w)
                        wrong, n = counts.get((g, cost, int(f)), (0, 0))
                        counts[g, cost, int(f)] = wrong + int((pred != y[idx]).sum()), n + len(idx)
        yield pd.DataFrame([(*key, *both) for key, both in counts.items()], columns=["g", "cost", "fold", "wrong", "n"])

    scored = rows.mapInPandas(evaluate, "g int, cost double, fold int, wrong long, n long")
    counts = scored.groupBy("g", "cost", "fold").agg(F.sum("wrong").alias("wrong"), F.sum("n").alias("n")).collect()
    errors: list[dict] = [{} for _ in range(n_maps)]
    for r in counts:
        errors[r["g"]][(r["cost"], r["fold"])] = (r["wrong"], r["n"])
    return errors, totals
