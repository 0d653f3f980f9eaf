"""Text classifiers: the sparse kernel solver against dense numpy, and what the jobs promise on the test tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from lexiscope.plans import  term_models

CLASSES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def small(spark):
    """Made-up texts of weighted words, some of them equal, with labels that their words lean to."""
    draw = random.Random(4)
    texts = {k: {draw.choice("pqrstuvw") + str(k % 3 if draw.random() < 0.6 else draw.randrange(3)): draw.uniform(0.2, 1.5)
                 for _ in range(draw.randrange(5))} for k in range(90)}
    texts |= {k + 90: texts[k] for k in range(9)}
    labels = {k: CLASSES[k % 3] for k in texts}
    terms = spark.createDataFrame([(k, w, x) for k, t in texts.items() for w, x in t.items()], "id long, word string, x double")
    return texts, labels, terms.repartition(4), spark.createDataFrame(list(labels.items()), "id long, label string")


def test_class_term_models(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = term_models.class_term_classifier(spark, data_dir).toPandas()
    assert not rows.duplicated(["label", "word"]).any()
    assert (rows.predicted == rows.label).mean() >= rows.label.value_counts(normalize=True).max() - 0.02
    table = term_models.tuned_term_classifier(spark, data_dir, gammas=(1.0, 3.0)).toPandas()
    assert table.chosen.sum() == 1 and table.error[table.chosen].item() == table.error.min()
    assert table.error.between(0, 1).all() and (table.dispersion >= 0).all()


def test_tuning_terms_fits_one_model_by_itself(spark, data_root, monkeypatch):
    fits, fit = [], term_models.WordKernelModel.fit
    monkeypatch.setattr(term_models.WordKernelModel, "fit", staticmethod(lambda *args: fits.append(args) or fit(*args)))
    assert term_models.tuned_term_classifier(spark, os.path.join(data_root, "sf0.001")).count() == 3
    assert len(fits) == 1


def test_folds_are_scaled_without_their_own_rows(spark):
    draw = np.random.default_rng(5)
    rows = [(int(k % 3), *map(float, draw.uniform(0, 9, 3)), 7.7) for k in range(60)]
    table = spark.createDataFrame(rows, "fold int, n double, tf double, idf double, tf_idf double")
    scaled = table.select("fold", *term_models._scaled(term_models._moments(table), without=1)).toPandas()
    rest = scaled[scaled.fold != 1]
    assert rest[["n", "tf", "idf"]].mean().abs().max() < 1e-9
    assert rest[["n", "tf", "idf"]].std().sub(1).abs().max() < 1e-9
    assert (scaled.tf_idf == 0).all()
