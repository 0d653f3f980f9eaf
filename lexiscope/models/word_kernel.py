"""Radial-kernel least-squares SVM over rows of a word and numbers, solved exactly per word.

A row is a one-hot word and one or more scaled numbers ``t``.  Two one-hot words are at
squared distance 2 unless equal, so the radial kernel factors as

    k = exp(-g |t - t'|^2) * (exp(-2g) + (1 - exp(-2g)) [w = w'])

and its feature map is ``[a z(t), b onehot(w) (x) z(t)]`` with ``z`` random
Fourier features of ``t``, ``a = sqrt(exp(-2g))`` and ``b = sqrt(1 - exp(-2g))``.

The least-squares SVM normal equations for that map are an arrowhead system:
a shared block (``z`` weights and bias) coupled to one ``m x m`` block per
word, with no coupling between words.  Eliminating the word blocks (Schur
complement) leaves one ``(m+1) x (m+1)`` system:

    (P - sum_w Q_w D_w^-1 Q_w') theta = r - sum_w Q_w D_w^-1 r_w
    theta_w = D_w^-1 (r_w - Q_w' theta)

Every term is a per-word sum, so training is one grouped aggregate by word
(plain SQL sums of feature products, combined map-side, so a very common word
costs no more than a rare one), one pass of batched numpy solves per
partition, and a small solve on the driver.  The model is a word table
(vocabulary x pairs x m weights) plus the shared weights; scoring is a join
on word and array expressions.

Cross-validation needs many models of the same rows.  Where a word has one row a class at most, a pair of
classes has two rows a word, and the word blocks shrink to their 2 x 2 kernel matrices ``K = Z Z'``.  With
``M = (1 + cost b^2 K)^-1`` and ``U = [a Z, 1]`` the shared system is ``(sum_w U' M U + 1/cost) theta = sum_w U' M y``,
so ``held_out_errors`` fits all models in one pass over the words and tests them in another.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscope.models.fourier import FourierMap
from lexiscope.models.lssvm import dot_column, feature_fn, vote_column, vote_fn
from lexiscope.operators.joins import checked_broadcast
from lexiscope.session import checkpoint_root


def _upper(m: int) -> list[tuple[int, int]]:
    return [(q, r) for q in range(m) for r in range(q, m)]


def word_statistics(rows: DataFrame, fmap: FourierMap, classes: list[str], word_col: str = "word",
                    inputs: tuple[str, ...] = ("t",), label_col: str = "label") -> DataFrame:
    """Per word and class: row count, sums of ``z`` and of ``z z'`` (upper triangle), as columns."""
    m = fmap.n_features
    z = fmap.columns([F.col(c).cast("double") for c in inputs])
    zs = rows.select(word_col, label_col, *[c.alias(f"_z{q}") for q, c in enumerate(z)])
    aggs = []
    for ci, c in enumerate(classes):
        hit = F.col(label_col) == F.lit(c)
        aggs.append(F.count_if(hit).cast("double").alias(f"n_{ci}"))
        aggs += [F.sum(F.when(hit, F.col(f"_z{q}")).otherwise(0.0)).alias(f"s_{ci}_{q}") for q in range(m)]
        aggs += [
            F.sum(F.when(hit, F.col(f"_z{q}") * F.col(f"_z{r}")).otherwise(0.0)).alias(f"g_{ci}_{q}_{r}")
            for q, r in _upper(m)
        ]
    return zs.groupBy(word_col).agg(*aggs)


def _block_fn(m: int, k: int, a: float, b: float, cost: float):
    """A numpy function from a batch of per-word statistics to each pair's arrowhead blocks.

    Holds only numbers, so it pickles by value to executors.
    """
    upper = _upper(m)
    pairs = list(combinations(range(k), 2))

    def stats(pdf, ci):
        n = pdf[f"n_{ci}"].to_numpy(dtype=float)
        s = np.stack([pdf[f"s_{ci}_{q}"].to_numpy(dtype=float) for q in range(m)], axis=1)
        g = np.zeros((len(pdf), m, m))
        for q, r in upper:
            v = pdf[f"g_{ci}_{q}_{r}"].to_numpy(dtype=float)
            g[:, q, r] = v
            g[:, r, q] = v
        return n, s, g

    def blocks(pdf):
        per_class = [stats(pdf, ci) for ci in range(k)]
        out = []
        for i, j in pairs:
            ni, si, gi = per_class[i]
            nj, sj, gj = per_class[j]
            n, s, g = ni + nj, si + sj, gi + gj
            d = b * b * g + np.eye(m) / cost
            q_mat = np.concatenate([a * b * g, b * s[:, None, :]], axis=1)
            r_w = b * (sj - si)
            p_mat = np.zeros((len(pdf), m + 1, m + 1))
            p_mat[:, :m, :m] = a * a * g
            p_mat[:, :m, m] = a * s
            p_mat[:, m, :m] = a * s
            p_mat[:, m, m] = n
            r_g = np.concatenate([a * (sj - si), (nj - ni)[:, None]], axis=1)
            out.append((d, q_mat, r_w, p_mat, r_g))
        return out

    return blocks


def _shared_weights(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(lhs, rhs, rcond=None)[0]


@dataclass
class WordKernelModel:
    """Shared weights per pair plus a word table of per-word weights."""

    fmap: FourierMap
    classes: list[str]
    shared: list[np.ndarray]
    words: DataFrame
    cost: float
    inputs: tuple[str, ...] = ("t",)

    @property
    def a(self) -> float:
        return math.sqrt(math.exp(-2 * self.fmap.gamma))

    @property
    def b(self) -> float:
        return math.sqrt(1 - math.exp(-2 * self.fmap.gamma))

    @staticmethod
    def fit(rows: DataFrame, fmap: FourierMap, classes: list[str], cost: float = 1.0,
            inputs: tuple[str, ...] = ("t",)) -> "WordKernelModel":
        """Fit on rows with ``word``, the numbers ``inputs`` and ``label``; the per-word statistics are checkpointed once."""
        m, k = fmap.n_features, len(classes)
        a, b = math.sqrt(math.exp(-2 * fmap.gamma)), math.sqrt(1 - math.exp(-2 * fmap.gamma))
        checkpoint_root(rows.sparkSession)
        stats = word_statistics(rows, fmap, classes, inputs=inputs).checkpoint(eager=True)
        blocks = _block_fn(m, k, a, b, cost)
        n_pairs = len(list(combinations(range(k), 2)))
        dim = m + 1

        def reduce_words(batches):
            acc = [np.zeros(2 * dim * dim + 2 * dim) for _ in range(n_pairs)]
            for pdf in batches:
                if pdf.empty:
                    continue
                for p, (d, q_mat, r_w, p_mat, r_g) in enumerate(blocks(pdf)):
                    rhs = np.concatenate([np.transpose(q_mat, (0, 2, 1)), r_w[:, :, None]], axis=2)
                    sol = np.linalg.solve(d, rhs)
                    corr = np.einsum("bij,bjk->ik", q_mat, sol[:, :, :dim])
                    rcorr = np.einsum("bij,bj->i", q_mat, sol[:, :, dim])
                    acc[p] += np.concatenate([p_mat.sum(0).ravel(), corr.ravel(), r_g.sum(0), rcorr])
            yield pd.DataFrame({"pair": list(range(n_pairs)), "v": [x for x in acc]})

        partial = stats.mapInPandas(reduce_words, "pair int, v array<double>")
        sums = partial.groupBy("pair").agg(Summarizer.sum(array_to_vector("v")).alias("v")).collect()
        reg = np.full(dim, 1.0 / cost)
        reg[-1] = 0.0
        shared = [np.zeros(dim) for _ in range(n_pairs)]
        for r in sums:
            v = r["v"].toArray()
            p_mat = v[: dim * dim].reshape(dim, dim)
            corr = v[dim * dim: 2 * dim * dim].reshape(dim, dim)
            r_g, rcorr = v[2 * dim * dim: 2 * dim * dim + dim], v[2 * dim * dim + dim:]
            shared[r["pair"]] = _shared_weights(p_mat + np.diag(reg) - corr, r_g - rcorr)
        shared_vals = [s.copy() for s in shared]

        def word_weights(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                out = {"word": pdf["word"].to_numpy()}
                for p, (d, q_mat, r_w, _, _) in enumerate(blocks(pdf)):
                    theta = shared_vals[p]
                    sol = np.linalg.solve(d, (r_w - np.einsum("bij,i->bj", q_mat, theta))[:, :, None])[:, :, 0]
                    out[f"w{p}"] = list(sol)
                yield pd.DataFrame(out)

        schema = T.StructType([T.StructField("word", T.StringType())] + [
            T.StructField(f"w{p}", T.ArrayType(T.DoubleType())) for p in range(n_pairs)])
        words = stats.mapInPandas(word_weights, schema)
        return WordKernelModel(fmap, list(classes), shared, words, cost, tuple(inputs))

    def predict(self, rows: DataFrame, output_col: str = "predicted", max_broadcast_words: int = 500_000) -> DataFrame:
        """Adds ``output_col`` to rows with ``word`` and the model's inputs; unseen words use the shared weights only."""
        n_pairs = len(self.shared)
        features = self.fmap.array([F.col(c).cast("double") for c in self.inputs])
        z = F.transform(features, lambda x: x * F.lit(self.b))
        words = checked_broadcast(self.words, max_broadcast_words)
        joined = rows.join(words, "word", "left").withColumn("_zt", features)
        margins: list[Column] = []
        for p in range(n_pairs):
            shared = self.shared[p].copy()
            shared[:-1] *= self.a
            own = F.aggregate(F.zip_with(z, F.col(f"w{p}"), lambda u, v: u * v), F.lit(0.0), lambda acc, x: acc + x)
            margins.append(dot_column(F.col("_zt"), shared) + F.coalesce(own, F.lit(0.0)))
        out = joined.withColumn(output_col, vote_column(margins, self.classes))
        return out.drop("_zt", *[f"w{p}" for p in range(n_pairs)])

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"fmap": self.fmap.to_dict(), "classes": self.classes, "cost": self.cost,
                "inputs": self.inputs, "shared": [s.tolist() for s in self.shared]}
        spark.createDataFrame([(json.dumps(meta),)], "model string").coalesce(1).write.mode("overwrite").parquet(
            f"{path}/meta")
        self.words.write.mode("overwrite").parquet(f"{path}/words")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "WordKernelModel":
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["model"])
        return WordKernelModel(FourierMap(**meta["fmap"]), meta["classes"], [np.asarray(s) for s in meta["shared"]],
                               spark.read.parquet(f"{path}/words"), meta["cost"], tuple(meta["inputs"]))


def held_out_errors(rows: DataFrame, fmaps: list[FourierMap], classes: list[str], costs: list[float],
                    scales: dict[int, tuple[list[float], list[float]]],
                    inputs: tuple[str, ...] = ("t",)) -> dict[tuple[int, float, int], int]:
    """How many rows of a fold the model of all other folds predicts wrongly, per (feature map, cost, fold).

    ``rows`` has one row at most for each word and class, with its ``fold``.  ``scales`` holds for each fold the
    means and deviations that scale the inputs of its model.
    """
    k, pairs = len(classes), list(combinations(range(len(classes)), 2))
    maps = [(feature_fn(f), f.n_features + 1, math.exp(-2 * f.gamma)) for f in fmaps]
    voter, columns = vote_fn(k), ["fold", *inputs]
    checkpoint_root(rows.sparkSession)
    words = rows.groupBy("word").agg(*[
        F.max(F.when(F.col("label") == c, F.col(x).cast("double"))).alias(f"{x}_{i}") for i, c in enumerate(classes) for x in columns
    ]).drop("word").checkpoint()

    def features_of(pdf, tested_only):
        """Per fold and feature map: ``[z, 1]`` by class and word, which rows are held out, and which are fitted."""
        table = np.stack([pdf[[f"{x}_{i}" for x in columns]].to_numpy(dtype=float) for i in range(k)])
        for fold, (means, deviations) in scales.items():
            own = table[:, (table[:, :, 0] == fold).any(axis=0)] if tested_only else table
            out = own[:, :, 0] == fold
            x = (np.nan_to_num(own[:, :, 1:]) - np.array(means)) / np.array(deviations)
            for g, (features, dim, _) in enumerate(maps):
                yield g, fold, features(x.reshape(-1, len(inputs))).reshape(k, -1, dim), out, ~out & ~np.isnan(own[:, :, 0])

    def pair_of(fitted, i, j, near, cost):
        """A pair's rows ``U`` and the entries of ``M`` for each word."""
        zi, zj, c = fitted[i][:, :-1], fitted[j][:, :-1], cost * (1 - near)
        ii, jj, ij = 1 + c * (zi * zi).sum(1), 1 + c * (zj * zj).sum(1), c * (zi * zj).sum(1)
        det = ii * jj - ij * ij
        shrink = np.append(np.full(zi.shape[1], near ** 0.5), 1.0)
        return fitted[i] * shrink, fitted[j] * shrink, (jj / det)[:, None], (ii / det)[:, None], (-ij / det)[:, None]

    def add_up(batches):
        sums = {}
        for pdf in batches:
            for g, fold, z, _, kept in features_of(pdf, False):
                fitted = z * kept[:, :, None]
                for cost in costs:
                    for p, (i, j) in enumerate(pairs):
                        ui, uj, mi, mj, mij = pair_of(fitted, i, j, maps[g][2], cost)
                        si, sj = mi * ui + mij * uj, mij * ui + mj * uj
                        part = np.append((ui.T @ si + uj.T @ sj).ravel(), (sj - si).sum(0))
                        sums[g, cost, fold, p] = sums.get((g, cost, fold, p), 0.0) + part
        yield pd.DataFrame([(*key, v) for key, v in sums.items()], columns=["g", "cost", "fold", "pair", "v"])

    summed = words.mapInPandas(add_up, "g int, cost double, fold int, pair int, v array<double>").groupBy(
        "g", "cost", "fold", "pair").agg(Summarizer.sum(array_to_vector("v")).alias("v")).collect()
    shared = {}
    for r in summed:
        dim, v = maps[r["g"]][1], r["v"].toArray()
        ridge = np.diag(np.append(np.full(dim - 1, 1.0 / r["cost"]), 0.0))
        shared[r["g"], r["cost"], r["fold"], r["pair"]] = _shared_weights(v[:-dim].reshape(dim, dim) + ridge, v[-dim:])

    def test(batches):
        wrong = {}
        for pdf in batches:
            for g, fold, z, out, kept in features_of(pdf, True):
                fitted, near = z * kept[:, :, None], maps[g][2]
                for cost in costs:
                    margins = np.zeros((*out.shape, len(pairs)))
                    for p, (i, j) in enumerate(pairs):
                        theta = shared[g, cost, fold, p]
                        ui, uj, mi, mj, mij = pair_of(fitted, i, j, near, cost)
                        ei, ej = (-1 - ui @ theta)[:, None], (1 - uj @ theta)[:, None]
                        own = (mi * ei + mij * ej) * fitted[i] + (mij * ei + mj * ej) * fitted[j]
                        weights = np.append(theta[:-1] * near ** 0.5, theta[-1])
                        margins[:, :, p] = z @ weights + cost * (1 - near) * (z[:, :, :-1] * own[:, :-1]).sum(2)
                    missed = sum(int((voter(margins[c])[out[c]] != c).sum()) for c in range(k))
                    wrong[g, cost, fold] = wrong.get((g, cost, fold), 0) + missed
        yield pd.DataFrame([(*key, n) for key, n in wrong.items()], columns=["g", "cost", "fold", "wrong"])

    tested = words.mapInPandas(test, "g int, cost double, fold int, wrong long")
    return {(r[0], r[1], r[2]): r[3] for r in tested.groupBy("g", "cost", "fold").agg(F.sum("wrong")).collect()}
