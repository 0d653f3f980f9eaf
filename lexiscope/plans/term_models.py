"""Kernel classifiers of class-level term rows: which sentiment class a word's TF-IDF row belongs to."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.hashing import md5_bucket
from lexiscope.models.fourier import FourierMap
from lexiscope.models.word_kernel import WordKernelModel, held_out_errors
from lexiscope.operators import evaluation as ev
from lexiscope.plans import terms
from lexiscope.plans.models import model_dir
from lexiscope.session import checkpoint_root

NUMBERS = ("n", "tf", "idf", "tf_idf")
GAMMAS = (1.0, 2.0, 3.0)
FOURIER = 8


def _rows(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Term rows of every class with their cross-validation fold, computed once."""
    checkpoint_root(spark)
    key = F.concat("label", F.lit(":"), "word")
    return terms.tfidf_by_class(spark, data_dir).withColumn("fold", md5_bucket("123", key, folds)).checkpoint()


def _moments(rows: DataFrame) -> dict[int, list[float]]:
    """Per fold: the number of rows, and per number the sums of its values and squares."""
    sums = [F.sum(F.col(c).cast("double") ** k) for c in NUMBERS for k in (1, 2)]
    return {r[0]: [float(x) for x in r[1:]] for r in rows.groupBy("fold").agg(F.count(F.lit(1)), *sums).collect()}


def _scales(moments: dict[int, list[float]], without: int | None = None) -> tuple[list[float], list[float]]:
    """Means and deviations of the numbers over the rows of all folds but one; a constant's deviation is infinite."""
    n, *sums = [sum(x) for x in zip(*(m for fold, m in moments.items() if fold != without))]
    means, deviations = [], []
    for total, squares in zip(sums[::2], sums[1::2]):
        mean = total / n
        spread = (squares - n * mean * mean) / (n - 1) if n > 1 else 0.0
        constant = spread <= 1e-12 * (squares / n)  # rounding leaves a little of a constant's spread
        means.append(mean)
        deviations.append(math.inf if constant else spread ** 0.5)
    return means, deviations


def _scaled(moments: dict[int, list[float]], without: int | None = None) -> list[Column]:
    """The numbers at mean 0 and deviation 1 over the rows of all folds but one; 0 where they are constant there."""
    scales = zip(NUMBERS, *_scales(moments, without))
    return [(F.lit(0.0) if math.isinf(d) else (F.col(c) - mean) / d).alias(c) for c, mean, d in scales]


def _feature_map(gamma: float) -> FourierMap:
    return FourierMap(gamma=gamma, n_features=FOURIER, n_inputs=len(NUMBERS), seed=11)


def _fit(rows: DataFrame, classes: list[str], gamma: float, cost: float) -> WordKernelModel:
    return WordKernelModel.fit(rows, _feature_map(gamma), classes, cost, NUMBERS)


def class_term_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, cost: float = 1.0) -> DataFrame:
    """Radial-kernel model that predicts a class-level TF-IDF row's class from its word, count, tf, idf and TF-IDF.

    It is fitted on all rows of the table and applied to the same rows; gamma is one over the number of
    dimensions (distinct words and four numbers).  The model is saved; with ``out_dir`` the confusion matrix
    and per-class metrics are written too.
    """
    rows = _rows(spark, data_dir)
    classes = sorted(r[0] for r in rows.select("label").distinct().collect())
    if not classes:
        return rows.select("label", "word", F.lit(None).cast("string").alias("predicted"))
    scaled = rows.select("label", "word", *_scaled(_moments(rows)))
    model = _fit(scaled, classes, 1 / (rows.select("word").distinct().count() + len(NUMBERS)), cost)
    path = model_dir(spark, "class_term_classifier", data_dir)
    model.save(spark, path)
    pred = WordKernelModel.load(spark, path).predict(scaled).select("label", "word", "predicted")
    if out_dir is not None:
        cells = ev.confusion_cells(pred, tuple(classes), actual="label")
        ev.confusion_long(cells, tuple(classes)).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
        ev.class_metrics(cells, tuple(classes)).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return pred


def tuned_term_classifier(spark: SparkSession, data_dir: str, gammas: tuple[float, ...] = GAMMAS,
                          costs: tuple[float, ...] = (1.0,)) -> DataFrame:
    """Cross-validated errors of the class-level term model per cost and gamma; the best pair is refitted and saved.

    Each fold is predicted by a model, scaling included, that never saw it.  The models of all folds and pairs
    are fitted and tested together, in two passes over the words.
    """
    rows = _rows(spark, data_dir)
    moments = _moments(rows)
    classes = sorted(r[0] for r in rows.select("label").distinct().collect())
    folds = sorted(moments) if len(moments) > 1 else []
    wrong = held_out_errors(rows, [_feature_map(g) for g in gammas], classes, [float(c) for c in costs],
                            {f: _scales(moments, without=f) for f in folds}, NUMBERS) if folds else {}
    table = []
    for cost in costs:
        for g, gamma in enumerate(gammas):
            own = [wrong[g, cost, f] / moments[f][0] for f in folds]
            table.append((cost, gamma, statistics.fmean(own) if own else None, statistics.stdev(own) if len(own) > 1 else None))
    best = min(table, key=lambda r: (r[2] if r[2] is not None else 0.0, r[0], r[1]))
    if classes:
        model = _fit(rows.select("label", "word", *_scaled(moments)), classes, best[1], best[0])
        model.save(spark, model_dir(spark, "tuned_term_classifier", data_dir))
    return spark.createDataFrame([(*r, r is best) for r in table],
                                 "cost double, gamma double, error double, dispersion double, chosen boolean")
