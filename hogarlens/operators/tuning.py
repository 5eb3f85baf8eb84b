"""Cross-validated grid search, model choice, refit and scoring.

Plan:

* every labelled row gets a fold (:func:`hogarlens.operators.encoding.stratified_folds`);
* rows are compressed to (vector, label, fold) with a weight, so that each
  pass reads only distinct rows;
* one grouped cross-product aggregate gives every fold's column moments, so
  the training part of fold k (all rows minus fold k) is scaled by its own
  sample standard deviations without another pass;
* all grid x fold fits share their passes over the rows
  (:mod:`hogarlens.operators.penalized`);
* the fitted coefficients (grid x folds rows, a size fixed by the grid)
  are broadcast to the rows, which are scored held-out with plain column
  arithmetic; metrics are aggregated per grid point and fold over the
  compressed rows, because equal vectors get equal scores.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.operators import metrics as me
from hogarlens.operators import models as mo
from hogarlens.operators import penalized
from hogarlens.operators.encoding import stratified_folds
from hogarlens.session import checkpoint_root

FOLDS = 5
FIT_THREADS = 8
ROWS_PER_PARTITION = 10_000
_FITS = "alpha double, lambda double, fold int, intercept double, coefs array<double>"


def log_grid(start_exp: float, end_exp: float, n: int) -> list[float]:
    """``n`` values 10^e with e evenly spaced from ``start_exp`` to ``end_exp``."""
    if n == 1:
        return [10 ** start_exp]
    return [10 ** (start_exp + (end_exp - start_exp) * i / (n - 1)) for i in range(n)]


def accuracy_grid() -> list[tuple[float, float]]:
    """alpha in {0, 0.5, 1} times 10 strengths from 0.1 down to 0.001 (30 points)."""
    return [(a, lam) for a in (0.0, 0.5, 1.0) for lam in log_grid(-1, -3, 10)]


def specificity_grid() -> list[tuple[float, float]]:
    """alpha 0 to 1 by 0.2 times 50 strengths from 0.1 down to 0.0001 (300 points)."""
    return [(round(0.2 * i, 10), lam) for i in range(6) for lam in log_grid(-1, -4, 50)]


@dataclass
class CrossValidation:
    rows: DataFrame            # design rows with their fold
    compressed: DataFrame      # (features, label, fold, w)
    p: int
    moments: dict              # fold -> CrossProducts of that fold
    total: mo.CrossProducts

    def training_part(self, fold: int | None) -> mo.CrossProducts:
        """Moments of all rows outside ``fold``."""
        part = self.moments.get(fold)
        if part is None:
            return self.total
        return mo.CrossProducts(self.total.xtx - part.xtx, self.total.xty - part.xty, self.total.yty - part.yty)


def prepare(design: DataFrame, p: int, k: int = FOLDS, seed: int = 123, label: str = "Pobre") -> CrossValidation:
    """Assign folds, compress rows and read per-fold moments (one aggregate)."""
    folds = stratified_folds(design, k=k, seed=seed, label=label)
    return with_folds(design.join(folds.select("id", "fold"), "id"), p, label)


def with_folds(rows: DataFrame, p: int, label: str = "Pobre") -> CrossValidation:
    """As :func:`prepare`, for design rows that have a ``fold`` of their own."""
    compressed = mo.compress(rows, label=label, extra=["fold"]).checkpoint()
    # Every pass of the fits reads this table; few rows need few tasks, large tables spread over the cluster.
    compressed = compressed.repartition(compressed.count() // ROWS_PER_PARTITION + 1).checkpoint()
    moments = mo.cross_products(compressed, p, label=label, weight="w", group="fold")
    xtx = sum(m.xtx for m in moments.values())
    xty = sum(m.xty for m in moments.values())
    yty = sum(m.yty for m in moments.values())
    return CrossValidation(rows, compressed, p, moments, mo.CrossProducts(xtx, xty, yty))


def _stored(spark: SparkSession, path: str) -> dict[tuple[float, float, int], mo.LogitFit]:
    """The fits written below ``path``; none if there is no such folder."""
    try:
        rows = spark.read.schema(_FITS).parquet(path).collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    return {(r["alpha"], r["lambda"], r["fold"]): mo.LogitFit(r["intercept"], r["coefs"]) for r in rows}


def _fit(cv: CrossValidation, tasks: list[tuple[float, float, int]], label: str) -> list[mo.LogitFit]:
    """One fit per (alpha, lambda, fold left out); fold 0 leaves out nothing.

    The fits are kept in the shared checkpoint folder under a fingerprint of the rows and tasks, so jobs over
    the same data share a search and changed data gets a new one.
    """
    rows = cv.compressed.select("features", F.col(label).cast("double").alias(label), F.col("fold").cast("int").alias("fold"), "w")
    spark = rows.sparkSession
    content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")),
                       F.bit_xor(F.xxhash64(F.lit(1), *rows.columns))).first()
    name = hashlib.sha256(repr((tuple(content), tasks)).encode()).hexdigest()[:24]
    path = f"{checkpoint_root(spark)}/logits-{name}"
    found = _stored(spark, path)
    if not all(t in found for t in tasks):
        alpha, lam, folds = (np.array(c) for c in zip(*tasks))
        parts = {fold: cv.training_part(fold) for fold in set(folds.tolist())}
        of = [parts[fold] for fold in folds.tolist()]
        coefs = penalized.fit_all(rows, alpha, lam, folds, np.array([m.sample_sd() for m in of]),
                                  np.array([m.n for m in of]), np.array([m.xty[0] for m in of]))
        found = {t: mo.LogitFit(float(c[0]), c[1:].tolist()) for t, c in zip(tasks, coefs)}
        coefficient_frame(spark, found).coalesce(1).write.mode("append").parquet(path)
    return [found[t] for t in tasks]


def fit_grid(cv: CrossValidation, grid: list[tuple[float, float]], k: int = FOLDS,
             label: str = "Pobre") -> dict[tuple[float, float, int], mo.LogitFit]:
    """Fit every (alpha, lambda) on every fold's training part."""
    tasks = [(a, lam, fold) for a, lam in grid for fold in range(1, k + 1)]
    return dict(zip(tasks, _fit(cv, tasks, label)))


def fit_each_left_out(cv: CrossValidation, alpha: float, lam: float,
                      label: str = "Pobre") -> dict[tuple[float, float, int], mo.LogitFit]:
    """One fit per fold on all others; none for a fold without which a label is missing."""
    parts = {fold: cv.training_part(fold) for fold in sorted(cv.moments)}
    tasks = [(alpha, lam, fold) for fold, m in parts.items() if 0 < m.xty[0] < m.n]
    return dict(zip(tasks, _fit(cv, tasks, label))) if tasks else {}


def fit_without_columns(cv: CrossValidation, alpha: float, lam: float, missing: np.ndarray,
                        label: str = "Pobre") -> np.ndarray:
    """Intercept and coefficients of one fit to all rows for each row of ``missing``, whose true columns get 0."""
    n = len(missing)
    rows = cv.compressed.select("features", F.col(label).cast("double").alias(label), F.lit(0).alias("fold"), "w")
    return penalized.fit_all(rows, np.full(n, alpha), np.full(n, lam), np.full(n, -1),
                             np.where(missing, 0.0, cv.total.sample_sd()), np.full(n, float(cv.total.n)),
                             np.full(n, float(cv.total.xty[0])))


def coefficient_frame(spark: SparkSession, fits: dict) -> DataFrame:
    rows = [(a, lam, fold, fit.intercept, fit.coefficients)
            for (a, lam, fold), fit in fits.items()]
    return spark.createDataFrame(rows, _FITS)


def probability_of(p: int, features: str = "features", coefs: str = "coefs", intercept: str = "intercept"):
    """Logistic probability from per-row coefficient arrays, as plain arithmetic."""
    margin = F.col(intercept)
    for j in range(p):
        margin = margin + F.col(features)[j] * F.col(coefs)[j]
    return 1.0 / (1.0 + F.exp(-margin))


def out_of_fold(cv: CrossValidation, coefs: DataFrame, label: str = "Pobre") -> DataFrame:
    """Held-out probability and class of every row for every grid point."""
    joined = cv.rows.join(F.broadcast(coefs), "fold")
    p = probability_of(cv.p)
    return joined.select("alpha", "lambda", "id", "lone_female_head", "fold", label,
                         p.alias("p_poor"), (p > 0.5).cast("int").alias("predicted"))


def held_out_vectors(cv: CrossValidation, coefs: DataFrame, label: str = "Pobre") -> DataFrame:
    """As :func:`out_of_fold`, with one row for ``w`` rows of equal vector, label and fold."""
    p = probability_of(cv.p)
    return cv.compressed.join(F.broadcast(coefs), "fold").select(
        "alpha", "lambda", "fold", label, "w", p.alias("p_poor"), (p > 0.5).cast("int").alias("predicted"))


def fold_metrics(held_out: DataFrame, event: int = 0, label: str = "Pobre") -> DataFrame:
    """Accuracy, kappa, sensitivity and specificity per (alpha, lambda, fold) of :func:`held_out_vectors`."""
    pred, act = F.col("predicted"), F.col(label)
    cells = {f"p{p}a{a}": me.counted((pred == p) & (act == a), "w").alias(f"p{p}a{a}") for p in (0, 1) for a in (0, 1)}
    counts = held_out.groupBy("alpha", "lambda", "fold").agg(*cells.values())
    n = sum(F.col(c) for c in cells).cast("double")
    tp, tn = F.col("p1a1"), F.col("p0a0")
    p0 = (tp + tn) / n
    pe = ((F.col("p1a0") + tp) / n) * ((F.col("p0a1") + tp) / n) + ((F.col("p0a0") + F.col("p0a1")) / n) * \
        ((F.col("p0a0") + F.col("p1a0")) / n)
    other = 1 - event
    sens = F.try_divide(F.col(f"p{event}a{event}").cast("double"),
                        (F.col(f"p{event}a{event}") + F.col(f"p{other}a{event}")).cast("double"))
    spec = F.try_divide(F.col(f"p{other}a{other}").cast("double"),
                        (F.col(f"p{other}a{other}") + F.col(f"p{event}a{other}")).cast("double"))
    return counts.select("alpha", "lambda", "fold", p0.alias("accuracy"),
                         F.when(pe != 1, (p0 - pe) / (1 - pe)).alias("kappa"),
                         sens.alias("sensitivity"), spec.alias("specificity"))


def summarise(metrics: DataFrame) -> DataFrame:
    """Mean and sample sd over folds per grid point."""
    return metrics.groupBy("alpha", "lambda").agg(
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_samp("accuracy").alias("accuracy_sd"),
        F.avg("kappa").alias("kappa_mean"), F.stddev_samp("kappa").alias("kappa_sd"),
        F.avg("sensitivity").alias("sensitivity_mean"), F.avg("specificity").alias("specificity_mean"))


def all_metrics(held_out: DataFrame, label: str = "Pobre") -> DataFrame:
    """Mean, sample sd and number of defined folds of nine metrics per grid point of :func:`held_out_vectors`, long form.

    The metrics are those of :func:`hogarlens.operators.metrics.metric_bundle`, not poor being the event.
    """
    fit = F.concat_ws(" ", F.col("alpha"), F.col("lambda"), F.col("fold"))
    scored = held_out.select("alpha", "lambda", fit.alias("model"), label, "w", F.col("p_poor").alias("score")).checkpoint()
    bundle = me.metric_bundle(scored.drop("alpha", "lambda"), weight="w")
    names = [c for c in bundle.columns if c != "model"]
    long = scored.select("alpha", "lambda", "model").distinct().join(bundle, "model").unpivot(
        ["alpha", "lambda"], names, "metric", "value")
    return long.groupBy("alpha", "lambda", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.count("value").cast("int").alias("n_folds"))


def choose(summary: DataFrame, metric: str = "accuracy_mean") -> dict:
    """Best mean metric; ties to the larger lambda, then the smaller alpha."""
    # Rounded, because the last digits of a mean depend on the order in which folds are added.
    best = summary.orderBy(F.desc_nulls_last(F.round(metric, 12)), F.desc("lambda"), F.asc("alpha")).first()
    return best.asDict()


def refit(cv: CrossValidation, alpha: float, lam: float, label: str = "Pobre") -> mo.LogitFit:
    return _fit(cv, [(alpha, lam, 0)], label)[0]


def n_terms(fit: mo.LogitFit) -> int:
    return int(fit.intercept != 0) + sum(1 for c in fit.coefficients if c)


def score_rows(features_rows: DataFrame, fit: mo.LogitFit, complete: F.Column, features: str = "features") -> DataFrame:
    """``p_poor`` of each row, null where ``complete`` is false."""
    return features_rows.withColumn("p_poor", F.when(complete, fit.probability(features)))


def is_finite(x: float | None) -> bool:
    return x is not None and not math.isnan(x)
