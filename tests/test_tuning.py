"""Shared elastic-net fits, the cross-validated search and its metrics."""

import pytest
from pyspark.sql import functions as F

from hogarlens.operators import models as mo
from hogarlens.operators import tuning as tu
from hogarlens.plans import jobs, predictions


@pytest.fixture(scope="module")
def search(spark, sf001):
    return jobs.enet_cv_search(spark, sf001)


def test_shared_fits_equal_single_fits(spark, sf001):
    dm = jobs._design(spark, sf001)
    cv = tu.prepare(dm.frame, len(dm.terms))
    grid = [(0.0, 0.1), (0.4, 0.0001), (1.0, 0.01)]
    fits = tu.fit_grid(cv, grid)
    assert len(fits) == 15
    for alpha, lam in grid:
        part = cv.compressed.where("fold != 2")
        one = mo.fit_logit(part, cv.p, cv.training_part(2).sample_sd(), lam, alpha)
        many = fits[alpha, lam, 2]
        assert many.intercept == pytest.approx(one.intercept, abs=1e-5)
        assert many.coefficients == pytest.approx([c or 0.0 for c in one.coefficients], abs=1e-5)


def test_one_label_gives_that_label(spark):
    rows = spark.createDataFrame([(f"r{i}", 0, 1, [float(i)]) for i in range(20)],
                                 "id string, lone_female_head int, Pobre int, features array<double>")
    cv = tu.prepare(rows, 1)
    fits = tu.fit_grid(cv, [(0.5, 0.01)])
    assert {r["p_poor"] for r in tu.out_of_fold(cv, tu.coefficient_frame(spark, fits)).collect()} == {1.0}


def test_search_scores_reproduce_the_grid(spark, sf001, search):
    grid = {(r["alpha"], r["lambda"]): r for r in jobs.grid_search_cv(spark, sf001).collect()}
    assert set(grid) == set(tu.accuracy_grid())
    labels = jobs._design(spark, sf001).frame.select("id", "lone_female_head", "Pobre")
    scores = search.where("kind = 'score'")
    assert scores.count() == 30 * labels.count()
    hit = ((F.col("p_poor") > 0.5).cast("int") == F.col("Pobre")).cast("double")
    accuracy = (scores.join(labels, ["id", "lone_female_head"]).groupBy("alpha", "lambda", "fold")
                .agg(F.avg(hit).alias("a")).groupBy("alpha", "lambda").agg(F.avg("a").alias("a")))
    for r in accuracy.collect():
        assert r["a"] == pytest.approx(grid[r["alpha"], r["lambda"]]["accuracy_mean"], abs=1e-12)


def test_ties_go_to_the_larger_strength_then_the_smaller_mix(spark):
    # Made-up summary in which three points tie but for the last digits.
    rows = [(0.0, 0.01, 0.8), (1.0, 0.1, 0.8 - 1e-15), (0.5, 0.1, 0.8), (0.0, 0.1, 0.7)]
    best = tu.choose(spark.createDataFrame(rows, "alpha double, lambda double, accuracy_mean double"))
    assert (best["alpha"], best["lambda"]) == (0.5, 0.1)


def test_specificity_search_writes_every_test_household(spark, sf001, scratch):
    preds = predictions.enet_specificity_predictions(spark, sf001, f"{scratch}/out")
    assert preds.count() == jobs.household_features_test(spark, sf001).count()
    assert {r["pobre"] for r in preds.distinct().select("pobre").collect()} <= {0, 1, None}
    assert spark.read.parquet(f"{scratch}/out/cv_results").count() == 300


def test_cross_validated_metrics_cover_both_grids(spark, sf001):
    metrics = jobs.enet_cv_metrics(spark, sf001).toPandas()
    assert len(metrics) == 330 * 9
    assert not metrics.duplicated(["search", "alpha", "lambda", "metric"]).any()
    wide = metrics[metrics.search == "accuracy"].pivot(index=["alpha", "lambda"], columns="metric", values="mean")
    assert (wide.sensitivity - wide.recall).abs().max() < 1e-12
    grid = jobs.grid_search_cv(spark, sf001).toPandas().set_index(["alpha", "lambda"]).sort_index()
    assert (wide.sort_index().accuracy - grid.accuracy_mean).abs().max() < 1e-12
    assert (wide.sort_index().kappa - grid.kappa_mean).abs().max() < 1e-12


def test_equal_rows_are_scored_once_and_count_each(spark):
    # Made-up rows: 600 of them with 6 different vectors.
    rows = spark.createDataFrame([(f"s{i}", 0, int(i % 7 < 3), [float(i % 6)]) for i in range(600)],
                                 "id string, lone_female_head int, Pobre int, features array<double>")
    cv = tu.prepare(rows, 1)
    coefs = tu.coefficient_frame(spark, tu.fit_grid(cv, [(0.5, 0.01)]))
    held_out = tu.held_out_vectors(cv, coefs)
    assert held_out.count() <= 6 * 2 * 5 and held_out.agg(F.sum("w")).first()[0] == 600
    single = tu.out_of_fold(cv, coefs).withColumn("w", F.lit(1))
    for metrics in (tu.fold_metrics, tu.all_metrics):
        a, b = (sorted(map(tuple, metrics(x).collect())) for x in (held_out, single))
        assert [x[:3] for x in a] == [x[:3] for x in b]
        assert [v for x in a for v in x[3:]] == pytest.approx([v for x in b for v in x[3:]])


def test_a_search_is_shared_until_its_rows_change(spark, monkeypatch):
    def rows(shift):
        return spark.createDataFrame([(f"s{i}", 0, int(i % 7 < 3), [float(i % 5 + shift)]) for i in range(60)],
                                     "id string, lone_female_head int, Pobre int, features array<double>")

    passes = []
    fit_all = tu.penalized.fit_all
    monkeypatch.setattr(tu.penalized, "fit_all", lambda *a: passes.append(1) or fit_all(*a))
    grid = [(0.5, 0.01), (1.0, 0.001)]
    first, again = (tu.fit_grid(tu.prepare(rows(0), 1), grid) for _ in range(2))
    assert len(passes) == 1 and first == again
    tu.fit_grid(tu.prepare(rows(1), 1), grid)
    assert len(passes) == 2
    tu.fit_grid(tu.prepare(rows(1), 1), grid[:1])
    assert len(passes) == 3
