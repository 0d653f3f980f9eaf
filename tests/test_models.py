"""Kernel models against dense numpy solutions on small data the tests build."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.models.fourier import FourierMap
from lexiscope.models.lssvm import KernelModel, class_moments, cross_validate, feature_fn, vote
from lexiscope.models.word_kernel import WordKernelModel, held_out_errors
from lexiscope.plans import models

CLASSES = ["a", "b", "c"]


def blobs(n=240, seed=0):
    rng = np.random.default_rng(seed)
    centres = {"a": (0.0, 0.0), "b": (2.0, 0.0), "c": (0.0, 2.0)}
    rows = []
    for i in range(n):
        lab = CLASSES[i % 3]
        x, y = rng.normal(centres[lab], 0.7)
        rows.append((i, lab, float(x), float(y), i % 5))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, label string, x double, y double, fold int").repartition(4)


def dense_fit(z, labels, classes, cost):
    """LS-SVM one-versus-one weights solved on explicit rows."""
    out = []
    for i, j in combinations(range(len(classes)), 2):
        keep = np.isin(labels, [classes[i], classes[j]])
        zz = z[keep]
        y = np.where(labels[keep] == classes[j], 1.0, -1.0)
        reg = np.full(z.shape[1], 1.0 / cost)
        reg[-1] = 0.0
        out.append(np.linalg.solve(zz.T @ zz + np.diag(reg), zz.T @ y))
    return out


def test_gram_sums_and_weights_match_dense_solution(spark):
    rows = blobs()
    fmap = FourierMap(gamma=0.5, n_features=16, n_inputs=2, seed=3)
    x = np.array([[r[2], r[3]] for r in rows])
    labels = np.array([r[1] for r in rows])
    z = feature_fn(fmap)(x)
    grams = class_moments(frame(spark, rows), fmap, ["x", "y"], ["label"])
    for c in CLASSES:
        assert np.allclose(grams[(c,)], z[labels == c].T @ z[labels == c])
    model = KernelModel.fit(frame(spark, rows), fmap, ["x", "y"], CLASSES, cost=2.0)
    for got, want in zip(model.weights, dense_fit(z, labels, CLASSES, 2.0)):
        assert np.allclose(got, want, atol=1e-8)
    pred = {r.id: r.predicted for r in model.predict(frame(spark, rows)).collect()}
    want = vote(np.stack([z @ w for w in model.weights], axis=1), 3)
    assert all(pred[r[0]] == CLASSES[want[k]] for k, r in enumerate(rows))


def test_cross_validation_matches_refits(spark):
    rows = blobs(150, seed=4)
    fmap = FourierMap(gamma=0.3, n_features=8, n_inputs=2, seed=5)
    x = np.array([[r[2], r[3]] for r in rows])
    labels = np.array([r[1] for r in rows])
    folds = np.array([r[4] for r in rows])
    z = feature_fn(fmap)(x)
    errors, _ = cross_validate(frame(spark, rows), fmap, ["x", "y"], CLASSES, [1.0, 10.0])
    for cost in (1.0, 10.0):
        for f in range(5):
            w = dense_fit(z[folds != f], labels[folds != f], CLASSES, cost)
            pred = vote(np.stack([z[folds == f] @ v for v in w], axis=1), 3)
            wrong = int((np.array(CLASSES)[pred] != labels[folds == f]).sum())
            assert errors[(cost, f)] == (wrong, int((folds == f).sum()))


def test_features_are_made_for_few_rows_at_a_time(spark, monkeypatch):
    from lexiscope.models import lssvm

    make, most = lssvm.feature_fn, lssvm.BLOCK_ROWS

    def checked(fmap):
        features = make(fmap)

        def small(x):
            assert len(x) <= most
            return features(x)

        return small

    monkeypatch.setattr(lssvm, "feature_fn", checked)
    rows, fmap = frame(spark, blobs(2 * most + 100)).coalesce(1), FourierMap(gamma=0.3, n_features=4, n_inputs=2)
    errors, totals = cross_validate(rows, fmap, ["x", "y"], CLASSES, [1.0])
    assert sum(n for _, n in errors.values()) == 2 * most + 100
    grams = class_moments(rows, fmap, ["x", "y"], ["label"])
    assert all(np.allclose(grams[c,], totals[c]) for c in CLASSES)


def test_fourier_features_approach_the_kernel():
    fmap = FourierMap(gamma=0.4, n_features=4000, n_inputs=3, seed=9)
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(6, 3))
    z = feature_fn(fmap)(pts)[:, :-1]
    for i in range(6):
        for j in range(6):
            exact = math.exp(-0.4 * float(np.sum((pts[i] - pts[j]) ** 2)))
            assert abs(float(z[i] @ z[j]) - exact) < 0.06


def test_kernel_beats_linear_on_a_circle(spark):
    rng = np.random.default_rng(2)
    pts = rng.uniform(-2, 2, size=(600, 2))
    rows = [(i, "a" if p @ p < 1.6 else "b", float(p[0]), float(p[1]), 0) for i, p in enumerate(pts)]
    df = frame(spark, rows)

    def accuracy(gamma):
        fmap = FourierMap(gamma=gamma, n_features=64, n_inputs=2, seed=1)
        model = KernelModel.fit(df, fmap, ["x", "y"], ["a", "b"], cost=10.0)
        return model.predict(df).where(F.col("predicted") == F.col("label")).count() / len(rows)

    radial, nearly_linear = accuracy(1.0), accuracy(1e-4)
    assert radial > 0.9 and radial > nearly_linear + 0.15


def test_model_survives_save_and_load(spark, scratch):
    rows = blobs(90, seed=7)
    fmap = FourierMap(gamma=0.5, n_features=8, n_inputs=2)
    model = KernelModel.fit(frame(spark, rows), fmap, ["x", "y"], CLASSES, cost=1.0)
    model.save(spark, f"{scratch}/m")
    again = KernelModel.load(spark, f"{scratch}/m")
    a = model.predict(frame(spark, rows)).select("id", "predicted")
    b = again.predict(frame(spark, rows)).select("id", "predicted")
    assert a.exceptAll(b).count() == 0


def test_word_kernel_matches_dense_solution(spark):
    rng = np.random.default_rng(11)
    words = ["w0", "w1", "w2", "w3"]
    rows = []
    for i in range(160):
        w = words[i % 4]
        lab = CLASSES[(i // 4 + (i % 4)) % 3] if i % 7 else "a"
        rows.append((i, w, lab, float(rng.normal())))
    df = spark.createDataFrame(rows, "id long, word string, label string, t double").repartition(3)
    gamma, cost = 0.5, 2.0
    fmap = FourierMap(gamma=gamma, n_features=4, n_inputs=1, seed=11)
    model = WordKernelModel.fit(df, fmap, CLASSES, cost)
    a, b = math.sqrt(math.exp(-2 * gamma)), math.sqrt(1 - math.exp(-2 * gamma))
    z = feature_fn(fmap)(np.array([[r[3]] for r in rows]))[:, :-1]
    m, v = 4, len(words)
    phi = np.zeros((len(rows), m + m * v + 1))
    for k, r in enumerate(rows):
        wi = words.index(r[1])
        phi[k, :m] = a * z[k]
        phi[k, m + wi * m: m + (wi + 1) * m] = b * z[k]
        phi[k, -1] = 1.0
    labels = np.array([r[2] for r in rows])
    table = {r.word: r for r in model.words.collect()}
    for p, (i, j) in enumerate(combinations(range(3), 2)):
        keep = np.isin(labels, [CLASSES[i], CLASSES[j]])
        y = np.where(labels[keep] == CLASSES[j], 1.0, -1.0)
        reg = np.full(phi.shape[1], 1.0 / cost)
        reg[-1] = 0.0
        theta = np.linalg.solve(phi[keep].T @ phi[keep] + np.diag(reg), phi[keep].T @ y)
        assert np.allclose(model.shared[p][:m], theta[:m], atol=1e-7)
        assert model.shared[p][-1] == pytest.approx(theta[-1], abs=1e-7)
        for wi, w in enumerate(words):
            assert np.allclose(table[w][f"w{p}"], theta[m + wi * m: m + (wi + 1) * m], atol=1e-7)


def test_word_models_of_all_folds_match_single_fits(spark):
    draw = np.random.default_rng(3)
    rows = [(f"w{w}", c, int(draw.integers(4)), float(draw.normal(i)), float(draw.normal(3 * (w % 2), 2.0)))
            for w in range(90) for i, c in enumerate(CLASSES) if draw.random() < 0.7]
    df = spark.createDataFrame(rows, "word string, label string, fold int, x double, y double").repartition(3).cache()
    maps, costs = [FourierMap(gamma=g, n_features=4, n_inputs=2, seed=11) for g in (0.3, 1.0)], [1.0, 5.0]
    scales = {f: ([0.1 * f, 1.0], [1.0 + f, math.inf if f == 2 else 2.0]) for f in range(4)}
    errors = held_out_errors(df, maps, CLASSES, costs, scales, ("x", "y"))
    assert len(errors) == 16
    for g, cost, fold in [(0, 1.0, 0), (1, 5.0, 1), (0, 5.0, 2), (1, 1.0, 3)]:
        scaled = df.select("word", "label", "fold", *[((F.col(c) - m) / d).alias(c) for c, m, d in zip(("x", "y"), *scales[fold])])
        model = WordKernelModel.fit(scaled.where(F.col("fold") != fold), maps[g], CLASSES, cost, ("x", "y"))
        wrong = model.predict(scaled.where(F.col("fold") == fold)).where("predicted <> label").count()
        assert errors[g, cost, fold] == wrong


def test_joint_grid_equals_one_map_at_a_time(spark):
    from lexiscope.models.lssvm import cross_validate_grid

    rows = blobs(120, seed=8)
    maps = [FourierMap(gamma=g, n_features=8, n_inputs=2, seed=2) for g in (0.1, 1.0)]
    joint, _ = cross_validate_grid(frame(spark, rows), maps, ["x", "y"], CLASSES, [1.0, 10.0])
    for fmap, got in zip(maps, joint):
        alone, _ = cross_validate(frame(spark, rows), fmap, ["x", "y"], CLASSES, [1.0, 10.0])
        assert got == alone


def test_kernel_feature_map_matches_numpy(spark, data_root):
    import os

    from lexiscope.plans import models

    data = os.path.join(data_root, "sf0.001")
    rows = models.kernel_feature_map(spark, data).collect()
    enc = {r.doc_id: r for r in models.encode_document_features(spark, data).collect()}
    x = np.array([[enc[r.doc_id][c] for c in models.DOC_INPUTS] for r in rows])
    z = feature_fn(FourierMap(gamma=0.25, n_features=64, n_inputs=4))(x)[:, :-1]
    assert len(rows) == len(enc)
    assert np.allclose(np.array([r.features for r in rows]), z, atol=1e-12)


def test_a_search_is_named_by_its_rows_and_parameters(spark):
    rows = spark.createDataFrame([(1, 0.5), (2, 0.25)], "doc_id long, entropy double")
    key = models._search_key(rows, 10, 128)
    assert key == models._search_key(rows.repartition(2), 10, 128)
    others = [models._search_key(rows, 3, 128), models._search_key(rows, 10, 16), models._search_key(rows.filter("doc_id = 1"), 10, 128)]
    assert key not in others


def test_models_are_kept_outside_the_sessions_own_checkpoint_folder(spark):
    own = spark.sparkContext.getCheckpointDir()
    assert own.rsplit("/", 1)[-1] not in models.model_dir(spark, "document_classifier", "/data")


def test_scoring_fails_without_a_saved_model(spark, scratch):
    with pytest.raises(FileNotFoundError):
        models.apply_document_classifier(spark, scratch, path=f"{scratch}/none")
