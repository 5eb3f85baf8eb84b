"""A prediction file with an answer for every unlabelled household, also where features are missing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.operators import encoding as enc
from hogarlens.operators import tuning as tu
from hogarlens.operators.features import FEATURES
from hogarlens.plans import predictions as pp
from hogarlens.plans.jobs import CHOSEN_ALPHA, CHOSEN_LAMBDA
from hogarlens.session import scratch_dir
from hogarlens.sources.tables import SurveyTables


def missing_features(features: DataFrame) -> Column:
    """Which of the six features a row lacks, one bit for each."""
    return sum((F.when(enc.complete_rows(features, [c]), 0).otherwise(1 << i) for i, c in enumerate(FEATURES)), F.lit(0))


def household_probabilities(train: DataFrame, test: DataFrame) -> DataFrame:
    """``id, complete, p_poor`` for every household of the feature table ``test``.

    Rows with all six features are scored by the elastic net fitted to ``train``. For rows that lack some, the same
    elastic net is fitted without those features; there are at most 64 such combinations and their fits share
    every pass over the rows. A household with several heads takes the mean over its complete rows, or over all
    rows if none is complete.
    """
    spark = train.sparkSession
    dm = enc.design_matrix(train)
    cv = tu.with_folds(dm.frame.withColumn("fold", F.lit(1)), len(dm.terms))
    coded = test.select("id", missing_features(test).alias("missing"), F.transform(
        enc.design_array(dm.levels), lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))).alias("features"))
    found = sorted({0} | {r["missing"] for r in coded.select("missing").distinct().collect()})
    bits = np.array([1 << FEATURES.index(f) for f in enc.term_features(dm.terms)])
    coefs = tu.fit_without_columns(cv, CHOSEN_ALPHA, CHOSEN_LAMBDA, (np.array(found)[:, None] & bits) > 0)
    fits = spark.createDataFrame([(m, float(c[0]), c[1:].tolist()) for m, c in zip(found, coefs)],
                                 "missing int, intercept double, coefs array<double>")
    scored = coded.join(F.broadcast(fits), "missing").withColumn("p", tu.probability_of(cv.p))
    complete = F.col("missing") == 0
    return scored.groupBy("id").agg(F.bool_or(complete).alias("complete"), F.coalesce(
        F.avg(F.when(complete, F.col("p"))), F.avg("p")).alias("p_poor"))


def full_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One 0/1 answer for every unlabelled household, with its probability; the answers are also written as CSV."""
    train, test = pp.feature_tables(spark, data_dir)
    scored = household_probabilities(train.drop("Nper"), test)
    households = SurveyTables(spark, data_dir).test_households.select("id").distinct()
    answers = households.join(scored, "id").withColumn("pobre", (F.col("p_poor") > 0.5).cast("int")).checkpoint()
    pp.write_predictions(spark, answers, out_dir or scratch_dir(spark, "full_submission"), "pobre")
    return answers
