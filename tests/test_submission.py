"""Answers for every household, and the classifier in places it never saw."""

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from hogarlens.operators import encoding as enc
from hogarlens.operators import metrics as me
from hogarlens.operators import tuning as tu
from hogarlens.plans import jobs, submission
from hogarlens.sources.tables import SurveyTables


def test_every_household_gets_an_answer(spark, sf001, scratch):
    got = submission.full_submission(spark, sf001, f"{scratch}/answers").toPandas()
    households = SurveyTables(spark, sf001).test_households.select("id").toPandas()
    assert sorted(got.id) == sorted(households.id)
    assert not got.isna().any().any() and got.p_poor.between(0, 1).all()
    assert (got.pobre == (got.p_poor > 0.5)).all() and 0 < (~got.complete).sum() < len(got)
    lines = [line for f in glob.glob(f"{scratch}/answers/*.csv") for line in open(f).read().split()]
    assert sorted(x for x in lines if x != "id,pobre") == sorted(f"{r.id},{r.pobre}" for r in got.itertuples())


def test_answers_for_labelled_households_held_out(spark, sf001):
    features = jobs._reused_train_features(spark, sf001)
    folds = enc.stratified_folds(features).checkpoint()
    tagged = features.join(folds.select("id", "fold"), "id").checkpoint()
    parts = [submission.household_probabilities(tagged.where(F.col("fold") != f).drop("fold"),
                                                tagged.where(F.col("fold") == f).drop("fold", "Pobre"))
             for f in range(1, 6)]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    scored = scored.join(folds, "id").withColumn("model", F.lit("all")).checkpoint()
    assert scored.count() == folds.count()
    incomplete = me.roc_auc(scored.where("not complete"), score="p_poor").first()
    assert incomplete["roc_auc"] >= 0.7
    right, poor = scored.agg(F.avg(((F.col("p_poor") > 0.5).cast("int") == F.col("Pobre")).cast("int")), F.avg("Pobre")).first()
    assert right >= max(poor, 1 - poor)


def test_transfer_to_unseen_domains(spark, sf001):
    got = jobs.domain_transfer(spark, sf001).toPandas().set_index("Depto")
    dm = jobs._design(spark, sf001)
    assert got.n.sum() == dm.frame.count() and got.Dominio.notna().all()
    assert got.roc_auc.dropna().between(0.5, 1).all()
    # One domain fitted and scored by itself.
    place = int(got.n.idxmax())
    rows = dm.frame.join(SurveyTables(spark, sf001).train_households.select("id", "Depto", "Fex_c"), "id").checkpoint()
    others = tu.with_folds(rows.where(F.col("Depto") != place).withColumn("fold", F.lit(1)), len(dm.terms))
    fit = tu.refit(others, jobs.CHOSEN_ALPHA, jobs.CHOSEN_LAMBDA)
    own = rows.where(F.col("Depto") == place).select(fit.probability().alias("p"), "Fex_c", "Pobre").toPandas()
    assert got.predicted_rate[place] == pytest.approx(np.average(own.p, weights=own.Fex_c), abs=1e-6)
    assert got.actual_rate[place] == pytest.approx(np.average(own.Pobre, weights=own.Fex_c))


def test_a_domain_that_holds_all_poor_households(spark):
    # Made-up design rows: without domain 1 no poor household is left to learn from.
    rows = spark.createDataFrame([(1, 1, 1.0, [0.0]), (1, 0, 3.0, [1.0]), (2, 0, 0.0, [0.0]), (2, 0, 0.0, [1.0])],
                                 "fold int, Pobre int, Fex_c double, features array<double>")
    cv = tu.with_folds(rows, 1)
    fits = tu.fit_each_left_out(cv, 1.0, 0.01)
    assert [fold for _, _, fold in fits] == [2]
    held = (rows.join(tu.coefficient_frame(spark, fits), "fold").withColumn("p_poor", tu.probability_of(1))
            .withColumnRenamed("fold", "Depto"))
    domains = spark.createDataFrame([(2, "SUR")], "Depto int, Dominio string")
    got = me.transfer_by_domain(rows.withColumnRenamed("fold", "Depto"), held, domains).orderBy("Depto").collect()
    assert [tuple(r) for r in got] == [(1, None, 2, 0.25, None, None), (2, "SUR", 2, None, None, None)]
