"""Model jobs: encoded document features, kernel SVM classifiers, tuning and batch scoring.

Models are saved below ``<spark.checkpoint.dir>/models/<job>/<input key>``
unless a folder is given, so a later scoring job finds the model that the
training job saved for the same input folder.
"""

from __future__ import annotations

import hashlib
import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexiscope.functions.labels import SENTIMENT_CLASSES
from lexiscope.models.fourier import FourierMap
from lexiscope.models.lssvm import KernelModel, cross_validate_grid, fit_pairs
from lexiscope.models.word_kernel import WordKernelModel
from lexiscope.operators import evaluation as ev
from lexiscope.operators.sampling import hash_fold, hash_split
from lexiscope.plans import inputs, moderation, terms
from lexiscope.session import checkpoint_root, model_root

DOC_INPUTS = ["entropy", "positive", "negative", "is_positive"]
TUNING_GAMMAS = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1)
TUNING_COSTS = (10.0, 100.0)
DOC_FOURIER = 128


def model_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{model_root(spark)}/{job}/{key}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.json(f"{path}/meta").limit(1).collect()
        return True
    except AnalysisException:
        return False


# ---------------------------------------------------------------- document features


def encode_document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric model inputs per labelled export document, with an alphabetical label index and split."""
    feats = moderation.document_features(spark, data_dir).where(F.col("label").isNotNull())
    labels = feats.select("label").distinct()
    index = labels.select("label", (F.dense_rank().over(_global_order("label")) - 1).cast("double").alias("label_index"))
    return feats.join(F.broadcast(index), "label").select(
        "doc_id",
        "label_index",
        hash_split("doc_id", seed="2", train_percent=70).alias("split"),
        (F.col("polarity") == "negative").cast("double").alias("is_negative"),
        (F.col("polarity") == "positive").cast("double").alias("is_positive"),
        F.col("entropy").cast("double"),
        F.col("positive").cast("double"),
        F.col("negative").cast("double"),
    )


def _global_order(col: str):
    """Order over the distinct labels only (at most a handful of rows)."""
    from pyspark.sql import Window

    return Window.orderBy(col)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of entropy, positive and negative with training-row mean and sample deviation."""
    enc = encode_document_features(spark, data_dir)
    cols = ("entropy", "positive", "negative")
    stats = enc.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]
    ).withColumn("_k", F.lit(0))
    joined = enc.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k")
    z = [
        F.when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
        .alias(f"{c}_z")
        for c in cols
    ]
    return joined.select("doc_id", "split", *z)


def assign_folds(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Ten cross-validation folds of the training documents from md5 of ``'123:<doc_id>'``."""
    enc = encode_document_features(spark, data_dir).where(F.col("split") == "train")
    return enc.select("doc_id", hash_fold("doc_id", folds, seed="123").alias("fold"))


def kernel_feature_map(spark: SparkSession, data_dir: str, gamma: float = 0.25, n_features: int = 64) -> DataFrame:
    """Random Fourier features of the document inputs (entropy, positive, negative, polarity)."""
    enc = encode_document_features(spark, data_dir)
    fmap = FourierMap(gamma=gamma, n_features=n_features, n_inputs=len(DOC_INPUTS))
    return enc.select("doc_id", "label_index", "split", fmap.array([F.col(c) for c in DOC_INPUTS]).alias("features"))


# ---------------------------------------------------------------- document classifier


def _doc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled export documents with the model inputs and the 70/30 split."""
    feats = moderation.document_features(spark, data_dir).where(F.col("label").isNotNull())
    return feats.select(
        "doc_id",
        "label",
        F.col("entropy").cast("double"),
        F.col("positive").cast("double"),
        F.col("negative").cast("double"),
        (F.col("polarity") == "positive").cast("double").alias("is_positive"),
        hash_split("doc_id", seed="2", train_percent=70).alias("split"),
    )


def _classes_of(df: DataFrame, col: str = "label") -> list[str]:
    """The distinct labels of a labelled table; labels are validated, so this is a handful of values."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several passes read: a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def holdout_report(pred: DataFrame, classes: list[str]) -> tuple[DataFrame, DataFrame]:
    """(confusion matrix, one-row accuracy / nir / kappa) of test predictions."""
    cells = ev.confusion_cells(pred.withColumnRenamed("label", "actual"), tuple(classes))
    return ev.confusion_long(cells, tuple(classes)), ev.overall_report(cells, tuple(classes))


def _write_report(pred: DataFrame, classes: list[str], out_dir: str) -> None:
    pred.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    matrix, overall = holdout_report(pred, classes)
    matrix.write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    overall.write.mode("overwrite").parquet(f"{out_dir}/overall")


def document_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        gamma: float = 0.25, cost: float = 1.0, n_features: int = DOC_FOURIER) -> DataFrame:
    """Split labelled export documents 70/30, fit the radial-kernel model on training rows, predict test rows.

    Training is one Gram aggregate over the training rows (see
    ``lexiscope.models.lssvm``).  The fitted model is saved; with ``out_dir``
    the predictions and the holdout report (confusion matrix, accuracy,
    no-information rate, kappa) are written there too.
    """
    rows = _stable(_doc_rows(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    fmap = FourierMap(gamma=gamma, n_features=n_features, n_inputs=len(DOC_INPUTS))
    model = KernelModel.fit(train, fmap, DOC_INPUTS, _classes_of(train), cost)
    model.save(spark, model_dir(spark, "document_classifier", data_dir))
    pred = model.predict(rows.where(F.col("split") == "test")).select("doc_id", "label", "predicted")
    if out_dir is not None:
        _write_report(pred, model.classes, out_dir)
    return pred


def tuned_document_classifier(spark: SparkSession, data_dir: str, search_dir: str | None = None,
                              gammas=TUNING_GAMMAS, costs=TUNING_COSTS, folds: int = 10,
                              n_features: int = DOC_FOURIER) -> DataFrame:
    """Grid search over cost x gamma by ten-fold classification error, refit with the best pair.

    One pass sums Gram matrices per (gamma, fold, class) and one pass counts
    each fold's held-out errors for every gamma and cost, so the whole grid
    costs two passes over the training rows.  Each gamma's points are written
    to ``search_dir`` when the passes finish, so a rerun on the same rows with
    the same parameters skips the gammas already written.  The best pair (lowest mean error, ties to smaller cost, then
    smaller gamma) is refitted on all training rows and saved; test
    predictions and their report are written below ``search_dir``.  Returns
    one row per grid point: cost, gamma, error, dispersion (standard deviation
    of the fold errors) and chosen.
    """
    search_dir = search_dir or model_dir(spark, "tuned_document_classifier_search", data_dir)
    rows = _stable(_doc_rows(spark, data_dir))
    train = rows.where(F.col("split") == "train").withColumn("fold", hash_fold("doc_id", folds, seed="123"))
    classes = _classes_of(train)
    costs = sorted({float(c) for c in costs})
    points_dir = f"{search_dir}/points/{_search_key(train, folds, n_features)}"
    results: dict[tuple[float, float], dict] = {}
    class_grams: dict[float, dict] = {}
    pending = []
    for gamma in sorted({float(g) for g in gammas}):
        done = _load_points(spark, points_dir, gamma)
        if done is not None and {r["cost"] for r in done} >= set(costs):
            results.update({(r["cost"], gamma): r for r in done})
        else:
            pending.append(gamma)
    if pending:
        # All unfinished gammas share the same two passes over the training rows.
        fmaps = [FourierMap(gamma=g, n_features=n_features, n_inputs=len(DOC_INPUTS)) for g in pending]
        all_errors, all_totals = cross_validate_grid(train, fmaps, DOC_INPUTS, classes, costs)
        for gamma, errors, totals in zip(pending, all_errors, all_totals):
            class_grams[gamma] = totals
            points = []
            for cost in costs:
                per_fold = [w / n for (c, f), (w, n) in sorted(errors.items()) if c == cost and n]
                points.append({
                    "cost": cost,
                    "gamma": gamma,
                    "error": statistics.fmean(per_fold) if per_fold else None,
                    "dispersion": statistics.stdev(per_fold) if len(per_fold) > 1 else None,
                })
            spark.createDataFrame(points, POINT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                f"{points_dir}/gamma={gamma!r}"
            )
            results.update({(p["cost"], gamma): p for p in points})
    scored = [r for r in results.values() if r["error"] is not None]
    best = min(scored, key=lambda r: (round(r["error"], 12), r["cost"], r["gamma"]))
    fmap = FourierMap(gamma=best["gamma"], n_features=n_features, n_inputs=len(DOC_INPUTS))
    if best["gamma"] in class_grams:
        # The fold Gram sums of the winning gamma add up to the whole training set: no extra pass.
        weights = fit_pairs(class_grams[best["gamma"]], classes, best["cost"])
        model = KernelModel(fmap, list(DOC_INPUTS), classes, weights, {"cost": best["cost"], "gamma": best["gamma"]})
    else:
        model = KernelModel.fit(train, fmap, DOC_INPUTS, classes, best["cost"])
    model.save(spark, model_dir(spark, "tuned_document_classifier", data_dir))
    pred = model.predict(rows.where(F.col("split") == "test")).select("doc_id", "label", "predicted")
    _write_report(pred, model.classes, search_dir)
    table = [dict(r, chosen=(r["cost"] == best["cost"] and r["gamma"] == best["gamma"]))
             for r in sorted(results.values(), key=lambda r: (r["cost"], r["gamma"]))]
    return spark.createDataFrame(table, POINT_SCHEMA + ", chosen boolean")


POINT_SCHEMA = "cost double, gamma double, error double, dispersion double"


def _search_key(train: DataFrame, folds: int, n_features: int) -> str:
    """Names a search by its training rows and parameters, so that saved points never serve another one."""
    rows = train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(train.columns)).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((tuple(map(str, rows)), folds, n_features, DOC_INPUTS)).encode()).hexdigest()[:12]


def _load_points(spark: SparkSession, points_dir: str, gamma: float) -> list[dict] | None:
    try:
        return [r.asDict() for r in spark.read.parquet(f"{points_dir}/gamma={gamma!r}").collect()]
    except AnalysisException:
        return None


def apply_document_classifier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Label every export document, labelled or not, with the saved tuned model; fails when none was saved."""
    path = path or model_dir(spark, "tuned_document_classifier", data_dir)
    try:
        model = KernelModel.load(spark, path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no saved tuned document model at {path}") from err
    feats = moderation.document_features(spark, data_dir).select(
        "doc_id",
        F.col("entropy").cast("double"),
        F.col("positive").cast("double"),
        F.col("negative").cast("double"),
        (F.col("polarity") == "positive").cast("double").alias("is_positive"),
    )
    return model.predict(feats).select("doc_id", "predicted")


def apply_document_classifier_job(spark: SparkSession, data_dir: str, out_dir: str, path: str | None = None) -> None:
    """Batch scoring job: write the predictions of ``apply_document_classifier``."""
    apply_document_classifier(spark, data_dir, path).write.mode("overwrite").parquet(f"{out_dir}/predictions")


# ---------------------------------------------------------------- term classifier

TERM_FOURIER = 8


def _term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-class TF-IDF rows with the weight standardised over all rows (mean and sample deviation)."""
    rows = terms.tfidf_within_class(spark, data_dir).select("post_id", "word", "label", "tf_idf")
    stats = rows.agg(F.avg("tf_idf").alias("_m"), F.stddev_samp("tf_idf").alias("_s")).withColumn("_k", F.lit(0))
    return rows.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k").withColumn(
        "t", F.when(F.coalesce(F.col("_s"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((F.col("tf_idf") - F.col("_m")) / F.col("_s"))
    ).drop("_k", "_m", "_s")


def term_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, cost: float = 1.0,
                    gamma: float = 0.5, n_fourier: int = TERM_FOURIER) -> DataFrame:
    """Radial-kernel model that predicts a within-class TF-IDF row's class from its word and weight.

    It is fitted on all rows of the within-class TF-IDF table and applied to
    the same rows (see ``lexiscope.models.word_kernel``).  ``gamma`` defaults
    to one over the number of predictors.  The model is saved; with
    ``out_dir`` per-class precision, recall and F1 are written too.
    """
    rows = _stable(_term_rows(spark, data_dir))
    fmap = FourierMap(gamma=gamma, n_features=n_fourier, n_inputs=1, seed=11)
    model = WordKernelModel.fit(rows, fmap, list(SENTIMENT_CLASSES), cost)
    path = model_dir(spark, "term_classifier", data_dir)
    model.save(spark, path)
    model = WordKernelModel.load(spark, path)
    pred = model.predict(rows).select("post_id", "word", "label", "predicted")
    if out_dir is not None:
        cells = ev.confusion_cells(pred.withColumnRenamed("label", "actual"), SENTIMENT_CLASSES)
        ev.class_metrics(cells, SENTIMENT_CLASSES).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return pred


def term_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine (predicted, actual) cells of the term classifier on its evaluation rows."""
    pred = term_classifier(spark, data_dir).withColumnRenamed("label", "actual")
    return ev.confusion_long(ev.confusion_cells(pred, SENTIMENT_CLASSES), SENTIMENT_CLASSES)


# ---------------------------------------------------------------- model reports


def document_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n, accuracy, nir, kappa) of the document classifier on its held-out documents."""
    pred = document_classifier(spark, data_dir)
    classes = tuple(_classes_of(_doc_rows(spark, data_dir).where(F.col("split") == "train")))
    return ev.overall_report(ev.confusion_cells(pred.withColumnRenamed("label", "actual"), classes), classes)


def term_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the term classifier on its evaluation rows."""
    pred = term_classifier(spark, data_dir).withColumnRenamed("label", "actual")
    return ev.class_metrics(ev.confusion_cells(pred, SENTIMENT_CLASSES), SENTIMENT_CLASSES)


def document_tuning_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout report of the document classifier before and after tuning, over the same held-out documents.

    One row per model (initial, tuned): accuracy with its exact interval, no-information rate, kappa and the
    significance tests.  The tuned model must have been saved.  With ``out_dir`` both confusion matrices and
    the per-class statistics are written too.
    """
    initial = document_classifier(spark, data_dir)
    tuned = initial.drop("predicted").join(apply_document_classifier(spark, data_dir), "doc_id")
    both = _stable(initial.withColumn("model", F.lit("initial")).unionByName(tuned.withColumn("model", F.lit("tuned"))))
    seen = F.explode(F.array("label", "predicted"))
    classes = tuple(_classes_of(both.select(seen.alias("label"))))
    reports = []
    for name in ("initial", "tuned"):
        cells = ev.confusion_cells(both.where(F.col("model") == name), classes, actual="label")
        overall, tests = (r.withColumn("model", F.lit(name)) for r in (
            ev.overall_report(cells, classes), ev.significance_report(cells, classes).drop("n", "accuracy", "nir", "kappa")))
        reports.append(overall.join(tests, "model"))
        if out_dir is not None:
            ev.confusion_long(cells, classes).write.mode("overwrite").parquet(f"{out_dir}/{name}_confusion_matrix")
            ev.class_report(cells, classes).write.mode("overwrite").parquet(f"{out_dir}/{name}_class_report")
    return reports[0].unionByName(reports[1]).select(
        "model", "n", "accuracy", "nir", "kappa", "lower", "upper", "p_accuracy", "mcnemar_stat", "mcnemar_p")
