"""End-to-end poverty prediction jobs: features, tuning, refit, test predictions file.

Each job reads the four survey tables with their declared schemas, builds
train and test features with the same code, tunes and fits on train only,
scores every test feature row (null where a needed feature is null) and
writes a headed CSV with the household key and the 0/1 prediction. The
returned DataFrame is the file read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hogarlens.operators import encoding as enc
from hogarlens.operators import features as fe
from hogarlens.operators import metrics as me
from hogarlens.operators import models as mo
from hogarlens.operators import neighbours as nb
from hogarlens.operators import tuning as tu
from hogarlens.session import scratch_dir
from hogarlens.sources import csv_io
from hogarlens.sources.tables import SurveyTables

log = logging.getLogger(__name__)

def feature_tables(spark: SparkSession, data_dir: str):
    """Train and test feature tables, each computed once and kept in the shared
    checkpoint folder: tuning reads them many times, and every read would
    otherwise roll up the whole roster again."""
    t = SurveyTables(spark, data_dir)
    train = fe.household_features(t.train_households, t.train_persons, extra_household_columns=("Nper",))
    test = fe.household_features(t.test_households, t.test_persons, label=None,
                                 extra_household_columns=("Nper",))
    return train.checkpoint(), test.checkpoint()


def write_predictions(spark: SparkSession, preds: DataFrame, out: str, column: str) -> DataFrame:
    csv_io.write_csv(preds.select("id", F.col("pobre").alias(column)), out)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(column, T.IntegerType())])
    back = csv_io.read_csv(spark, out, schema, keep_corrupt=False)
    return back.select("id", F.col(column).alias("pobre"))


def _elastic_net_job(spark: SparkSession, data_dir: str, grid, metric: str, out_dir: str | None,
                     name: str) -> DataFrame:
    train, test = feature_tables(spark, data_dir)
    levels = enc.fit_levels(train)
    dm = enc.design_matrix(train.drop("Nper"), levels)
    cv = tu.prepare(dm.frame, len(dm.terms))
    fits = tu.fit_grid(cv, grid)
    held_out = tu.held_out_vectors(cv, tu.coefficient_frame(spark, fits))
    summary = tu.summarise(tu.fold_metrics(held_out, event=0))
    out = out_dir or scratch_dir(spark, name)
    summary.write.mode("overwrite").parquet(f"{out}/cv_results")
    best = tu.choose(spark.read.parquet(f"{out}/cv_results"), metric)
    fit = tu.refit(cv, best["alpha"], best["lambda"])
    log.info("%s: chose alpha=%s lambda=%s", name, best["alpha"], best["lambda"])
    scored_train = dm.frame.withColumn("score", fit.probability())
    counts = me.confusion_counts(scored_train.withColumn("model", F.lit(name)), cutoff=0.5)
    me.confusion_matrix(counts).write.mode("overwrite").parquet(f"{out}/training_confusion")
    coded = test.withColumn("features", enc.design_array(levels))
    p = F.when(enc.complete_rows(coded), fit.probability())
    preds = coded.select("id", (p > 0.5).cast("int").alias("pobre"))
    return write_predictions(spark, preds, f"{out}/predictions", "pobre")


def enet_accuracy_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net logit over the 30-point grid chosen by five-fold accuracy; test predictions file."""
    return _elastic_net_job(spark, data_dir, tu.accuracy_grid(), "accuracy_mean", out_dir,
                            "enet_accuracy_predictions")


def enet_specificity_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised elastic-net logit over the 300-point grid chosen by recall of poor households.

    Every column is divided by its training-fold sample sd before fitting;
    centring is absorbed by the unpenalised intercept, so this equals
    centring and scaling the numeric columns within each fold.
    """
    return _elastic_net_job(spark, data_dir, tu.specificity_grid(), "specificity_mean", out_dir,
                            "enet_specificity_predictions")


# -- oversampling and logit --------------------------------------------------------------

def ordinal_rows(features: DataFrame, levels: dict, columns: list[str], label: str | None = "Pobre") -> DataFrame:
    """(id, flag, [label,] v) with v the listed columns; education and tenure as train positions."""
    coded = enc.ordinal_encode(features, levels)
    v = F.array(*[F.col(c).cast("double") for c in columns])
    cols = [F.col("id"), F.col("lone_female_head").cast("int").alias("flag")]
    if label:
        cols.append(F.col(label).cast("int").alias(label))
    return coded.select(*cols, v.alias("v"))


SMOTE_LOGIT_COLUMNS = ["education_pos", "crowding", "contributor_share", "n_children", "lone_female_head",
                       "tenure_pos"]


def complete_vector(v: Column) -> Column:
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))


def fit_standardised_logit(spark: SparkSession, oversampled: DataFrame, label: str = "class"):
    """Mean/sd scaling learned on the rows, then an unpenalised logit; returns (scaler, fit)."""
    x = oversampled.select(F.array(*[F.col(c) for c in nb.VECTOR_COLUMNS]).alias("x"),
                           F.col(label).alias("y"))
    p = len(nb.VECTOR_COLUMNS)
    cp = mo.cross_products(x, p, features="x", label="y")[None]
    means = cp.xtx[0, 1:] / cp.n
    sds = cp.sample_sd()
    z = F.array(*[(F.col("x")[j] - F.lit(float(means[j]))) / F.lit(float(sds[j]) if sds[j] > 0 else 1.0)
                  for j in range(p)])
    zrows = x.select(z.alias("features"), "y")
    zcp = mo.cross_products(zrows, p, label="y")[None]
    keep = [j - 1 for j in mo.independent_columns(zcp.xtx, list(range(p + 1))) if j > 0]
    fit = mo.fit_glm_logit(mo.compress(zrows, label="y"), p, keep, label="y")
    return (means, sds), fit


def standardised_probability(v: Column, scaler, fit: mo.LogitFit) -> Column:
    means, sds = scaler
    z = F.array(*[(v[j] - F.lit(float(means[j]))) / F.lit(float(sds[j]) if sds[j] > 0 else 1.0)
                  for j in range(len(means))])
    margin = F.lit(fit.intercept)
    for j, b in enumerate(fit.coefficients):
        if b:
            margin = margin + z[j] * F.lit(b)
    return 1.0 / (1.0 + F.exp(-margin))


def smote_logit_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = 5, seed: int = 123) -> DataFrame:
    """Ordinal vectors, SMOTE inside each training fold for the reported CV accuracy, then
    SMOTE on all rows, standardisation and an unpenalised logit; test predictions file."""
    train, test = feature_tables(spark, data_dir)
    levels = enc.fit_levels(train)
    kept = enc.design_matrix(train.drop("Nper"), levels, keep_features=True).frame
    rows = ordinal_rows(kept, levels, SMOTE_LOGIT_COLUMNS)
    folds = enc.stratified_folds(rows, k=tu.FOLDS, seed=seed)
    tagged = rows.join(folds.select("id", "fold"), "id").checkpoint()
    out = out_dir or scratch_dir(spark, "smote_logit_predictions")

    parts = nb.smote_by_fold(tagged, k=k, seed=seed)

    def fold_accuracy(fold: int) -> tuple[int, float]:
        scaler, fit = fit_standardised_logit(spark, parts[fold])
        held = tagged.where(F.col("fold") == fold)
        pred = (standardised_probability(F.col("v"), scaler, fit) > 0.5).cast("int")
        return fold, held.agg(F.avg((pred == F.col("Pobre")).cast("double")).alias("a")).first()["a"]

    with ThreadPoolExecutor(max_workers=tu.FOLDS) as pool:
        accuracies = list(pool.map(fold_accuracy, parts))
    spark.createDataFrame(accuracies, "fold int, accuracy double").write.mode("overwrite").parquet(
        f"{out}/cv_accuracy")
    oversampled = nb.smote(rows, k=k, seed=seed)
    scaler, fit = fit_standardised_logit(spark, oversampled)
    test_rows = ordinal_rows(test, levels, SMOTE_LOGIT_COLUMNS, label=None)
    p = F.when(complete_vector(F.col("v")), standardised_probability(F.col("v"), scaler, fit))
    preds = test_rows.select("id", (p > 0.5).cast("int").alias("pobre"))
    return write_predictions(spark, preds, f"{out}/predictions", "pobre")


# -- trees -------------------------------------------------------------------------------

TREE_COLUMNS = ["education_idx", "n_children_d", "contributor_share"]


def tree_rows(features: DataFrame, levels: list[int]) -> DataFrame:
    """Feature rows with the columns that the tree splits on."""
    return features.select("*", mo.nominal(enc.position_of("max_education", levels) - 1, "education_idx", levels),
                           F.col("n_children").cast("double").alias("n_children_d"))


def fit_tree(rows: DataFrame, path: str) -> tuple[Callable[[DataFrame], DataFrame], float]:
    """A tree on ``rows``: a function that adds ``p_poor`` to such rows, and the tree's own training ROC area."""
    model, data = mo.decision_tree(rows, TREE_COLUMNS)
    leaves = mo.tree_leaves(model, path)
    scored = mo.tree_scores(model, data, leaves)
    area = me.roc_auc(scored.select(F.lit("tree").alias("model"), "Pobre", F.col("p_poor").alias("score"))).first()["roc_auc"]
    assembler = VectorAssembler(inputCols=TREE_COLUMNS, outputCol="__x", handleInvalid="keep")
    return lambda other: mo.tree_scores(model, assembler.transform(other), leaves), float(area)


def tree_auc_cutoff_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree on education, children and contributor share; poor when P(poor) exceeds the
    tree's own training ROC area; test predictions file with header id,Pobre."""
    train, test = feature_tables(spark, data_dir)
    levels = enc.fit_levels(train)["max_education"]
    needed = F.col("max_education").isNotNull() & F.col("n_children").isNotNull() & \
        F.col("contributor_share").isNotNull()
    out = out_dir or scratch_dir(spark, "tree_auc_cutoff_predictions")
    score, cutoff = fit_tree(tree_rows(train.where(needed).distinct(), levels), f"{out}/tree")
    spark.createDataFrame([(cutoff,)], "training_roc_auc double").write.mode("overwrite").parquet(f"{out}/cutoff")
    log.info("tree_auc_cutoff_predictions: training ROC area %.6f used as cutoff", cutoff)
    test_scored = score(tree_rows(test.where(needed), levels)).select("id", F.col("p_poor").alias("p"))
    missing = test.where(~needed).select("id", F.lit(None).cast("double").alias("p"))
    preds = test_scored.unionByName(missing).select("id", (F.col("p") > F.lit(cutoff)).cast("int").alias("pobre"))
    return write_predictions(spark, preds, f"{out}/predictions", "Pobre")
