"""Poverty classifiers and linear fits on the design matrix.

* Least squares and forward selection read ONE distributed cross-product
  aggregate (sums of x_i x_j, x_i y, y y over all rows); only that p x p
  summary reaches the driver, where the small normal equations are solved.
* Logistic fits (plain and elastic net) are MLlib estimators. They run on a
  compressed copy of the design matrix: identical (vector, label) rows are
  collapsed into one row with a weight, which leaves the weighted likelihood
  unchanged and shrinks every optimiser pass to the number of distinct rows.
  Columns are scaled by their exact sample standard deviation (from the
  cross-product aggregate) so penalties act on unit-variance columns.
* The classification tree is an MLlib fit on the uncompressed rows (its minimum
  leaf size counts rows); boosted trees are in :mod:`hogarlens.operators.boosting`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"
COLLINEAR_TOL = 1e-10


# -- cross products ----------------------------------------------------------------------

@dataclass
class CrossProducts:
    """Sums over rows of the augmented design [1, x] and the label: X'X, X'y, y'y."""

    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @property
    def n(self) -> float:
        return float(self.xtx[0, 0])

    def sample_sd(self) -> np.ndarray:
        """Sample standard deviation of each design column (without the intercept)."""
        n = self.n
        sums = self.xtx[0, 1:]
        ss = np.diag(self.xtx)[1:]
        var = (ss - sums * sums / n) / (n - 1) if n > 1 else np.full_like(ss, np.nan)
        return np.sqrt(np.maximum(var, 0.0))


def cross_products(df: DataFrame, p: int, features: str = "features", label: str = "Pobre",
                   weight: str | None = None, group: str | None = None) -> dict:
    """One aggregate of all cross products, optionally per ``group`` value."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    x = [F.lit(1.0)] + [F.col(features)[j] for j in range(p)]
    y = F.col(label).cast("double")
    aggs = []
    for i in range(p + 1):
        for j in range(i, p + 1):
            aggs.append(F.sum(w * x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(w * x[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(w * y * y).alias("yy"))
    grouped = df.groupBy(group) if group else df.groupBy()
    out = {}
    for row in grouped.agg(*aggs).collect():
        xtx = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i, p + 1):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p + 1)])
        out[row[group] if group else None] = CrossProducts(xtx, xty, row["yy"] or 0.0)
    return out


def independent_columns(xtx: np.ndarray, candidates: list[int]) -> list[int]:
    """Columns kept in order, dropping any that is all zero or a linear
    combination of columns kept before it (sweep on the cross-product matrix)."""
    kept: list[int] = []
    for j in candidates:
        if xtx[j, j] <= 0:
            continue
        resid = xtx[j, j]
        if kept:
            b = xtx[kept, j]
            resid = xtx[j, j] - b @ np.linalg.solve(xtx[np.ix_(kept, kept)], b)
        if resid > COLLINEAR_TOL * xtx[j, j]:
            kept.append(j)
    return kept


def least_squares(cp: CrossProducts, columns: list[int]) -> tuple[dict[int, float], float, int]:
    """Coefficients of the kept columns (0 = intercept), residual sum of squares and rank."""
    kept = independent_columns(cp.xtx, columns)
    a = cp.xtx[np.ix_(kept, kept)]
    b = cp.xty[kept]
    beta = np.linalg.solve(a, b)
    rss = float(cp.yty - 2 * beta @ b + beta @ a @ beta)
    return dict(zip(kept, beta.tolist())), max(rss, 0.0), len(kept)


def linear_probability(spark: SparkSession, design: DataFrame, terms: list[str], label: str = "Pobre") -> DataFrame:
    """(term, estimate, n): least squares of the 0/1 label with an intercept."""
    cp = cross_products(design, len(terms), label=label)[None]
    coef, _, _ = least_squares(cp, list(range(len(terms) + 1)))
    names = [INTERCEPT] + terms
    rows = [(names[j], coef.get(j), int(cp.n)) for j in range(len(names))]
    return spark.createDataFrame(rows, "term string, estimate double, n bigint")


def aic(rss: float, n: float, rank: int) -> float:
    return n * float(np.log(rss / n)) + 2 * rank


def stepwise_forward(spark: SparkSession, design: DataFrame, terms: list[str], groups: dict[str, list[str]],
                     start: list[str] | None = None, label: str = "Pobre") -> DataFrame:
    """(step, term, aic): forward selection by AIC from ``start`` (default: intercept only).

    ``groups`` maps each candidate feature to its design columns; a
    categorical feature's indicators enter together.
    """
    cp = cross_products(design, len(terms), label=label)[None]
    index = {t: j + 1 for j, t in enumerate(terms)}
    chosen = list(start or [])

    def score(features: list[str]) -> float:
        cols = [0] + [index[c] for f in features for c in groups[f]]
        _, rss, rank = least_squares(cp, cols)
        return aic(rss, cp.n, rank)

    current = score(chosen)
    steps = [(0, None, current)]
    while True:
        options = [(score(chosen + [f]), f) for f in groups if f not in chosen]
        if not options:
            break
        best, feature = min(options)
        if best >= current:
            break
        chosen.append(feature)
        current = best
        steps.append((len(steps), feature, best))
    return spark.createDataFrame(steps, "step int, term string, aic double")


# -- logistic fits on compressed rows ----------------------------------------------------

def compress(design: DataFrame, features: str = "features", label: str = "Pobre",
             extra: list[str] | None = None) -> DataFrame:
    """Collapse identical (vector, label[, extra]) rows into one row with weight ``w``."""
    keys = [features, label] + list(extra or [])
    return design.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("w"))


def scaled_vector(features: str, scale: list[float], keep: list[int]) -> Column:
    """ML vector of the kept design columns divided by their scale."""
    arr = F.array(*[F.col(features)[j] / F.lit(scale[j]) for j in keep])
    return array_to_vector(arr)


@dataclass
class LogitFit:
    """Coefficients on the original column scale; None for columns left out."""

    intercept: float
    coefficients: list[float | None]

    def margin(self, features: str = "features") -> Column:
        terms = [F.col(features)[j] * F.lit(b) for j, b in enumerate(self.coefficients) if b]
        total = F.lit(self.intercept)
        for t in terms:
            total = total + t
        return total

    def probability(self, features: str = "features") -> Column:
        return 1.0 / (1.0 + F.exp(-self.margin(features)))


def fit_logit(data: DataFrame, p: int, sd: np.ndarray, reg: float = 0.0, alpha: float = 0.0,
              features: str = "features", label: str = "Pobre", weight: str = "w",
              keep: list[int] | None = None, max_iter: int = 500, tol: float = 1e-10) -> LogitFit:
    """Weighted logistic regression on columns scaled to unit sample sd.

    ``reg``/``alpha`` are the elastic-net strength and mix of
    mean log-loss + reg (alpha |b|_1 + (1 - alpha) |b|^2 / 2).
    Columns with zero sd (or not in ``keep``) get no coefficient.
    """
    keep = [j for j in (keep if keep is not None else range(p)) if sd[j] > 0]
    scale = [float(s) if s > 0 else 1.0 for s in sd]
    frame = data.select(scaled_vector(features, scale, keep).alias("__x"),
                        F.col(label).cast("double").alias("__y"), F.col(weight).alias("__w"))
    lr = LogisticRegression(featuresCol="__x", labelCol="__y", weightCol="__w", regParam=reg,
                            elasticNetParam=alpha, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(frame)
    beta = model.coefficients.toArray()
    coefs: list[float | None] = [None] * p
    for k, j in enumerate(keep):
        coefs[j] = float(beta[k]) / scale[j]
    return LogitFit(float(model.intercept), coefs)


def fit_glm_logit(data: DataFrame, p: int, keep: list[int], features: str = "features",
                  label: str = "Pobre", weight: str = "w") -> LogitFit:
    """Unpenalised logit by iteratively reweighted least squares (MLlib GLM)."""
    frame = data.select(array_to_vector(F.array(*[F.col(features)[j] for j in keep])).alias("__x"),
                        F.col(label).cast("double").alias("__y"), F.col(weight).alias("__w"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="__x", labelCol="__y",
                                      weightCol="__w", maxIter=100, tol=1e-12, regParam=0.0)
    model = glm.fit(frame)
    beta = model.coefficients.toArray()
    coefs: list[float | None] = [None] * p
    for k, j in enumerate(keep):
        coefs[j] = float(beta[k])
    return LogitFit(float(model.intercept), coefs)


def coefficient_table(spark: SparkSession, fit: LogitFit, terms: list[str]) -> DataFrame:
    rows = [(INTERCEPT, fit.intercept)] + list(zip(terms, fit.coefficients))
    return spark.createDataFrame(rows, "term string, estimate double")


def logistic_regression(spark: SparkSession, design: DataFrame, terms: list[str], label: str = "Pobre") -> DataFrame:
    """(term, estimate) of the unpenalised logit; constant or collinear columns get null."""
    p = len(terms)
    cp = cross_products(design, p, label=label)[None]
    keep = [j - 1 for j in independent_columns(cp.xtx, list(range(p + 1))) if j > 0]
    fit = fit_glm_logit(compress(design, label=label), p, keep, label=label)
    return coefficient_table(spark, fit, terms)


def elastic_net(spark: SparkSession, design: DataFrame, terms: list[str], reg: float, alpha: float,
                label: str = "Pobre") -> DataFrame:
    """(term, estimate) of the elastic-net logit on unit-sd columns, reported on the original scale."""
    p = len(terms)
    cp = cross_products(design, p, label=label)[None]
    fit = fit_logit(compress(design, label=label), p, cp.sample_sd(), reg, alpha, label=label)
    fit.coefficients = [0.0 if c is None else c for c in fit.coefficients]
    return coefficient_table(spark, fit, terms)


# -- trees -------------------------------------------------------------------------------

def nominal(c: Column, name: str, levels: list) -> Column:
    """Mark a 0-based index column as categorical for MLlib trees."""
    meta = {"ml_attr": {"type": "nominal", "name": name, "vals": [str(v) for v in levels]}}
    return c.cast("double").alias(name, metadata=meta)


def decision_tree(rows: DataFrame, feature_names: list[str], label: str = "Pobre", max_depth: int = 30,
                  min_leaf: int = 7, max_bins: int = 1024, seed: int = 123):
    """Gini classification tree with no complexity penalty; returns (model, assembled rows).

    ``feature_names`` are numeric columns of ``rows`` (categorical ones carry
    the metadata of :func:`nominal`). MLlib considers every distinct value as a
    split point when ``max_bins`` exceeds the number of distinct values.
    """
    assembled = VectorAssembler(inputCols=feature_names, outputCol="__x").transform(rows)
    data = assembled.withColumn("__label", F.col(label).cast("double"))
    tree = DecisionTreeClassifier(featuresCol="__x", labelCol="__label", impurity="gini", maxDepth=max_depth,
                                  minInstancesPerNode=min_leaf, minInfoGain=0.0, maxBins=max_bins,
                                  leafCol="leaf", seed=seed)
    return tree.fit(data), data


def tree_leaves(model, path: str, min_split: int = 20) -> DataFrame:
    """``raw_leaf, leaf, p_poor`` for each leaf of a fitted tree, once splits of small nodes are undone.

    All leaves below a node of fewer than ``min_split`` training rows become one, with that node's
    share of poor rows. The nodes are read from the model as saved to ``path``.
    """
    spark = SparkSession.builder.getOrCreate()  # threads have no active session of their own
    model.write().save(path)
    nodes = {r["id"]: r for r in spark.read.parquet(f"{path}/data").select(
        "id", "leftChild", "rightChild", "impurityStats").collect()}
    rows, merged = [], -1
    above: dict[int, tuple[int, float]] = {}  # of nodes below a merged one: its number and share
    for i in sorted(nodes):  # parents come before children, leaves from left to right
        node, total = nodes[i], sum(nodes[i]["impurityStats"])
        leaf = above.get(i)
        if leaf is None and (node["leftChild"] < 0 or total < min_split):
            merged += 1
            leaf = (merged, node["impurityStats"][1] / total)
        if node["leftChild"] < 0:
            rows.append((float(len(rows)), *leaf))
        elif leaf:
            above[node["leftChild"]] = above[node["rightChild"]] = leaf
    return spark.createDataFrame(rows, "raw_leaf double, leaf int, p_poor double")


def tree_scores(model, assembled: DataFrame, leaves: DataFrame) -> DataFrame:
    """``assembled`` with the ``leaf`` and ``p_poor`` that :func:`tree_leaves` gives each row."""
    return model.transform(assembled).withColumnRenamed("leaf", "raw_leaf").join(leaves, "raw_leaf")


def leave_one_out_linear(design: DataFrame, terms: list[str], label: str = "Pobre",
                         cutoff: float = 0.5) -> DataFrame:
    """Exact leave-one-out validation of the linear probability model.

    Refitting without row i changes its prediction to
    y_i - e_i / (1 - h_ii), with e_i the full-fit residual and
    h_ii = x_i' (X'X)^-1 x_i its leverage, so every held-out prediction comes
    from one cross-product aggregate and one pass over the rows.
    Returns one row: n, held-out accuracy (poor when the prediction exceeds
    ``cutoff``), held-out mean squared error, and rows with leverage 1
    (which cannot be held out) as ``n_undefined``.
    """
    p = len(terms)
    cp = cross_products(design, p, label=label)[None]
    coef, _, _ = least_squares(cp, list(range(p + 1)))
    kept = sorted(coef)
    inv = np.linalg.inv(cp.xtx[np.ix_(kept, kept)])
    x = [F.lit(1.0) if j == 0 else F.col("features")[j - 1] for j in kept]
    fitted = sum((x[a] * F.lit(float(coef[j])) for a, j in enumerate(kept)), F.lit(0.0))
    leverage = sum((x[a] * x[b] * F.lit(float(inv[a, b])) for a in range(len(kept)) for b in range(len(kept))),
                   F.lit(0.0))
    y = F.col(label).cast("double")
    resid = y - fitted
    held_out = F.when(F.lit(1.0) - leverage > 1e-12, y - resid / (F.lit(1.0) - leverage))
    rows = design.select(y.alias("y"), held_out.alias("pred"))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("pred").isNotNull(), ((F.col("pred") > cutoff).cast("double") == F.col("y"))
                     .cast("double"))).alias("loo_accuracy"),
        F.avg((F.col("pred") - F.col("y")) * (F.col("pred") - F.col("y"))).alias("loo_mse"),
        F.count_if(F.col("pred").isNull()).alias("n_undefined"),
    ).select(F.lit("linear_probability").alias("model"), "n", "loo_accuracy", "loo_mse", "n_undefined")
