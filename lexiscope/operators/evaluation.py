"""Classifier evaluation over (predicted, actual) pairs.

Every report starts from one aggregate that counts all cells of the class grid
as columns (``count_if`` per cell), so a class that is never predicted still
has its row, an empty input still gives a full grid of zeros, and the work is a
single map-side-combined aggregate however many pairs there are.  Ratios with a
zero denominator are null.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETA = "org.apache.commons.math3.special.Beta"
GAMMA = "org.apache.commons.math3.special.Gamma"

# Class order used to lay out both lists when confusion cells are rebuilt from totals.
MARGINAL_ORDER = ("positive", "neutral", "negative")


def _cell(i: int, j: int) -> str:
    return f"_c{i}_{j}"


def cell_aggregates(classes: tuple[str, ...], predicted: str = "predicted", actual: str = "actual") -> list[Column]:
    """Aggregate expressions counting each (predicted, actual) cell."""
    return [
        F.count_if((F.col(predicted) == p) & (F.col(actual) == a)).alias(_cell(i, j))
        for (i, p), (j, a) in product(enumerate(classes), enumerate(classes))
    ]


def confusion_cells(
    pairs: DataFrame, classes: tuple[str, ...], predicted: str = "predicted", actual: str = "actual"
) -> DataFrame:
    """One row with a count column per (predicted, actual) cell."""
    return pairs.agg(*cell_aggregates(classes, predicted, actual))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def _pred_total(i: int, k: int) -> Column:
    return sum((F.col(_cell(i, j)) for j in range(k)), F.lit(0))


def _act_total(j: int, k: int) -> Column:
    return sum((F.col(_cell(i, j)) for i in range(k)), F.lit(0))


def _grand(k: int) -> Column:
    return sum((F.col(_cell(i, j)) for i in range(k) for j in range(k)), F.lit(0))


def _diag(k: int) -> Column:
    return sum((F.col(_cell(i, i)) for i in range(k)), F.lit(0))


def confusion_long(cells: DataFrame, classes: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, predicted, actual, n): all k*k cells."""
    rows = [
        F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"), F.col(_cell(i, j)).cast("long").alias("n"))
        for (i, p), (j, a) in product(enumerate(classes), enumerate(classes))
    ]
    return cells.select(*keep, F.explode(F.array(*rows)).alias("r")).select(*keep, "r.*")


def class_metrics(cells: DataFrame, classes: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, label, tp, n_predicted, n_actual, precision, recall, f1) per class."""
    k = len(classes)
    rows = []
    for i, c in enumerate(classes):
        tp = F.col(_cell(i, i)).cast("long")
        n_pred = _pred_total(i, k).cast("long")
        n_act = _act_total(i, k).cast("long")
        rows.append(
            F.struct(
                F.lit(c).alias("label"), tp.alias("tp"), n_pred.alias("n_predicted"), n_act.alias("n_actual")
            )
        )
    out = cells.select(*keep, F.explode(F.array(*rows)).alias("r")).select(*keep, "r.*")
    p = _ratio(F.col("tp"), F.col("n_predicted"))
    r = _ratio(F.col("tp"), F.col("n_actual"))
    out = out.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull(),
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    )
    return out.withColumn("f1", f1)


def marginal_confusion(cells: DataFrame, classes: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """(*keep, predicted, actual, n) rebuilt from class totals alone.

    Predictions and labels are each listed in ``MARGINAL_ORDER`` and paired by
    position, so a cell is the overlap of the two classes' position intervals.
    No document's prediction meets its own label.
    """
    k = len(classes)
    index = {c: i for i, c in enumerate(classes)}
    order = [c for c in MARGINAL_ORDER if c in index] + [c for c in classes if c not in MARGINAL_ORDER]

    def bounds(total_of):
        lo, out = F.lit(0), {}
        for c in order:
            hi = lo + total_of(index[c])
            out[c] = (lo, hi)
            lo = hi
        return out

    pb = bounds(lambda i: _pred_total(i, k))
    ab = bounds(lambda j: _act_total(j, k))
    rows = []
    for p, a in product(classes, classes):
        (plo, phi), (alo, ahi) = pb[p], ab[a]
        n = F.greatest(F.lit(0), F.least(phi, ahi) - F.greatest(plo, alo)).cast("long")
        rows.append(F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"), n.alias("n")))
    return cells.select(*keep, F.explode(F.array(*rows)).alias("r")).select(*keep, "r.*")


def overall_report(cells: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """(n, accuracy, nir, kappa)."""
    k = len(classes)
    n = _grand(k)
    acc = _ratio(_diag(k), n)
    nir = _ratio(F.greatest(*[_act_total(j, k) for j in range(k)]) if k > 1 else _act_total(0, k), n)
    pe = F.when(
        n != 0,
        sum((_pred_total(i, k).cast("double") * _act_total(i, k) for i in range(k)), F.lit(0.0))
        / (n.cast("double") * n),
    )
    kappa = F.when(pe != 1, (acc - pe) / (1 - pe))
    return cells.select(n.cast("long").alias("n"), acc.alias("accuracy"), nir.alias("nir"), kappa.alias("kappa"))


def class_report(cells: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """One-versus-rest statistics per class."""
    k = len(classes)
    n = _grand(k)
    rows = []
    for i, c in enumerate(classes):
        tp = F.col(_cell(i, i))
        fp = _pred_total(i, k) - tp
        fn = _act_total(i, k) - tp
        tn = n - tp - fp - fn
        rows.append(
            F.struct(
                F.lit(c).alias("label"),
                tp.alias("tp"),
                fp.alias("fp"),
                fn.alias("fn"),
                tn.alias("tn"),
                n.alias("n"),
            )
        )
    out = cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    out = out.select(
        "label",
        _ratio(tp, tp + fn).alias("sensitivity"),
        _ratio(tn, tn + fp).alias("specificity"),
        _ratio(tp, tp + fp).alias("ppv"),
        _ratio(tn, tn + fn).alias("npv"),
        _ratio(tp + fn, n).alias("prevalence"),
        _ratio(tp, n).alias("detection_rate"),
        _ratio(tp + fp, n).alias("detection_prevalence"),
    )
    return out.withColumn("balanced_accuracy", (F.col("sensitivity") + F.col("specificity")) / 2)


def _reg_beta(x: str, a: str, b: str) -> str:
    return f"cast(reflect('{BETA}', 'regularizedBeta', cast({x} as double), cast({a} as double), cast({b} as double)) as double)"


def _beta_quantile(q: float, a: str, b: str, steps: int = 64) -> Column:
    """Inverse regularized incomplete beta by bisection, evaluated in the JVM."""
    mid = "((acc.lo + acc.hi) / 2)"
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0d, 'hi', 1d), "
        f"(acc, i) -> case when {_reg_beta(mid, a, b)} < {q}d "
        f"then named_struct('lo', {mid}, 'hi', acc.hi) else named_struct('lo', acc.lo, 'hi', {mid}) end, "
        f"acc -> (acc.lo + acc.hi) / 2)"
    )


def significance_report(cells: DataFrame, classes: tuple[str, ...], level: float = 0.95) -> DataFrame:
    """Clopper-Pearson interval, one-sided binomial test against the NIR, McNemar's test."""
    k = len(classes)
    alpha = 1 - level
    base = cells.select(
        _diag(k).cast("long").alias("k"),
        _grand(k).cast("long").alias("N"),
        F.greatest(*[_act_total(j, k) for j in range(k)]).cast("long").alias("top"),
        *[F.col(_cell(i, j)) for i in range(k) for j in range(k)],
    )
    lower = F.when(F.col("N") == 0, F.lit(None)).when(F.col("k") == 0, F.lit(0.0)).otherwise(
        _beta_quantile(alpha / 2, "k", "N - k + 1")
    )
    upper = F.when(F.col("N") == 0, F.lit(None)).when(F.col("k") == F.col("N"), F.lit(1.0)).otherwise(
        _beta_quantile(1 - alpha / 2, "k + 1", "N - k")
    )
    nir = "(top / N)"
    p_acc = F.when(F.col("N") == 0, F.lit(None)).when(F.col("k") == 0, F.lit(1.0)).otherwise(
        F.expr(_reg_beta(nir, "k", "N - k + 1"))
    )
    terms, dfs = [], []
    for i in range(k):
        for j in range(i + 1, k):
            a, b = F.col(_cell(i, j)), F.col(_cell(j, i))
            terms.append(F.when(a + b > 0, (a - b).cast("double") * (a - b) / (a + b)).otherwise(F.lit(0.0)))
            dfs.append(F.when(a + b > 0, F.lit(1)).otherwise(F.lit(0)))
    stat_col = sum(terms, F.lit(0.0))
    df_col = sum(dfs, F.lit(0))
    out = base.select(
        lower.alias("lower"),
        upper.alias("upper"),
        p_acc.alias("p_accuracy"),
        F.when(df_col > 0, stat_col).alias("mcnemar_stat"),
        df_col.alias("_dof"),
    )
    mcnemar_p = F.when(
        F.col("_dof") > 0,
        F.expr(
            f"cast(reflect('{GAMMA}', 'regularizedGammaQ', cast(_dof as double) / 2, mcnemar_stat / 2) as double)"
        ),
    )
    return out.withColumn("mcnemar_p", mcnemar_p).drop("_dof")
