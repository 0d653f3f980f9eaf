"""What the document and term model jobs promise, on the smallest test tables."""

from __future__ import annotations

import os

import pytest

from lexiscope.functions.hashing import md5_bucket
from lexiscope.plans import models


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_encoded_scaled_and_folded_rows(spark, data_dir):
    from pyspark.sql import functions as F

    encoded = models.encode_document_features(spark, data_dir).toPandas().set_index("doc_id")
    rows = models._doc_rows(spark, data_dir).toPandas().set_index("doc_id").loc[encoded.index]
    assert (encoded.label_index == rows.label.map({c: k for k, c in enumerate(sorted(set(rows.label)))})).all()
    assert (encoded.split == rows.split).all() and (encoded.is_positive + encoded.is_negative <= 1).all()
    train = models.scale_features(spark, data_dir).toPandas().query("split == 'train'")
    for c in ("entropy_z", "positive_z", "negative_z"):
        assert abs(train[c].mean()) < 1e-9 and abs(train[c].std() - 1) < 1e-9
    folds = models.assign_folds(spark, data_dir)
    assert set(folds.toPandas().doc_id) == set(train.doc_id)
    assert folds.where(F.col("fold") != md5_bucket("123", F.col("doc_id"), 10)).count() == 0


def test_document_models_and_their_reports(spark, data_dir, scratch):
    pred = models.document_classifier(spark, data_dir).toPandas()
    rows = models._doc_rows(spark, data_dir).toPandas()
    assert set(pred.doc_id) == set(rows[rows.split == "test"].doc_id) and set(pred.predicted) <= set(rows.label)
    grid = models.tuned_document_classifier(spark, data_dir, search_dir=scratch).toPandas()
    best = grid.sort_values(["error", "cost", "gamma"]).iloc[0]
    assert len(grid) == 12 and grid.chosen.sum() == 1 and bool(best.chosen)
    applied = models.apply_document_classifier(spark, data_dir).toPandas().set_index("doc_id").predicted
    side = spark.read.parquet(f"{scratch}/predictions").toPandas().set_index("doc_id").predicted
    assert (applied.loc[side.index] == side).all()
    report = models.document_tuning_report(spark, data_dir).toPandas().set_index("model")
    assert report.n.nunique() == 1 == report.nir.nunique() and ((report.lower <= report.accuracy) & (report.accuracy <= report.upper)).all()
    assert report.accuracy["initial"] == pytest.approx((pred.predicted == pred.label).mean())
    labels = pred.set_index("doc_id").label
    assert report.accuracy["tuned"] == pytest.approx((applied.loc[labels.index] == labels).mean())
    held_out = models.document_holdout_report(spark, data_dir).first()
    assert (held_out.n, held_out.accuracy) == (len(pred), pytest.approx(report.accuracy["initial"]))


def test_term_model_and_its_reports(spark, data_dir):
    pred = models.term_classifier(spark, data_dir).toPandas()
    assert (pred.predicted == pred.label).mean() > pred.label.value_counts(normalize=True).max()
    cells = models.term_class_confusion(spark, data_dir).toPandas().set_index(["predicted", "actual"]).n
    counts = pred.groupby(["predicted", "label"]).size()
    assert len(cells) == 9 and all(cells[k] == n for k, n in counts.items()) and cells.sum() == len(pred)
    metrics = models.term_classifier_metrics(spark, data_dir).toPandas().set_index("label")
    assert metrics.n_actual.to_dict() == pred.label.value_counts().reindex(metrics.index, fill_value=0).to_dict()
    assert metrics.tp.sum() == (pred.predicted == pred.label).sum()
