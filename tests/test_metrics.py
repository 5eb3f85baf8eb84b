"""Metrics on a fixed score table with a tie and a score exactly at the cutoff."""

import math

import pytest
from pyspark.sql import functions as F

from hogarlens.functions.stats import binom_upper_tail, chi2_1_sf, clopper_pearson
from hogarlens.operators import metrics as me

SCORES = [(1, 1, 0.9), (2, 1, 0.6), (3, 0, 0.6), (4, 1, 0.5), (5, 0, 0.3), (6, 0, 0.2), (7, 0, 0.2), (8, 0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORES, "id int, Pobre int, score double")
    return df.withColumn("model", F.lit("m")).withColumn("id", F.col("id").cast("string"))


def test_accuracy_kappa(scored):
    r = me.accuracy_kappa(me.confusion_counts(scored)).first()
    assert math.isclose(r["accuracy"], 3 / 4) and math.isclose(r["kappa"], 7 / 15)


def test_event_class_swaps_sensitivity_and_specificity(scored):
    counts = me.confusion_counts(scored)
    e1 = me.sensitivity_specificity(counts, event=1).first()
    e0 = me.sensitivity_specificity(counts, event=0).first()
    assert math.isclose(e1["sensitivity"], 2 / 3) and math.isclose(e1["specificity"], 4 / 5)
    assert math.isclose(e0["sensitivity"], 4 / 5) and math.isclose(e0["specificity"], 2 / 3)


def test_roc_auc_counts_ties_half(scored):
    r = me.roc_auc(scored).first()
    assert (r["n_pos"], r["n_neg"]) == (3, 5) and math.isclose(r["roc_auc"], 9 / 10)
    approx = me.roc_auc_approx(scored).first()
    assert abs(approx["roc_auc"] - 0.9) <= 0.005


def test_roc_auc_invariant_under_monotone_transform(scored):
    a = me.roc_auc(scored).first()["roc_auc"]
    b = me.roc_auc(scored.withColumn("score", F.col("score") ** 3 / 7)).first()["roc_auc"]
    assert math.isclose(a, b)


def _pr_brute(rows, event):
    s = [(1 - sc if event == 0 else sc, lab == event) for _, lab, sc in rows]
    positives = sum(1 for _, e in s if e)
    pts = []
    for t in sorted({v for v, _ in s}, reverse=True):
        tp = sum(1 for v, e in s if v >= t and e)
        fp = sum(1 for v, e in s if v >= t and not e)
        pts.append((tp / positives, tp / (tp + fp)))
    return sum((r1 - r0) * (p1 + p0) / 2 for (r0, p0), (r1, p1) in zip(pts, pts[1:]))


@pytest.mark.parametrize("event", [0, 1])
def test_pr_auc_matches_brute_force(scored, event):
    got = me.pr_auc(scored, event=event).first()["pr_auc"]
    assert math.isclose(got, _pr_brute(SCORES, event), rel_tol=1e-12)


def test_exact_intervals_and_tests():
    lower, upper = clopper_pearson(3, 4)
    assert abs(lower - 0.1941204) < 1e-6 and abs(upper - 0.9936905) < 1e-6
    assert clopper_pearson(0, 10)[0] == 0.0 and clopper_pearson(10, 10)[1] == 1.0
    # P(X >= 7) for X ~ Binomial(10, 0.5)
    assert abs(binom_upper_tail(7, 10, 0.5) - 176 / 1024) < 1e-12
    assert abs(chi2_1_sf(3.841458820694124) - 0.05) < 1e-9


def test_confusion_statistics_row(scored):
    r = me.confusion_statistics(me.confusion_counts(scored), event=0).first()
    assert math.isclose(r["accuracy"], 0.75) and math.isclose(r["nir"], 5 / 8)
    assert math.isclose(r["ppv"], 4 / 5) and math.isclose(r["npv"], 2 / 3)
    assert math.isclose(r["balanced_accuracy"], (4 / 5 + 2 / 3) / 2)
    assert 0 < r["acc_lower"] < 0.75 < r["acc_upper"] < 1
    assert math.isclose(r["mcnemar_p_value"], chi2_1_sf(0.5))


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([("a", "m", 0.5), ("b", "m", 0.50001), ("c", "m", None)],
                               "id string, model string, score double")
    got = {r["id"]: r["pobre"] for r in me.classify_scores(df).collect()}
    assert got == {"a": 0, "b": 1, "c": None}


@pytest.mark.parametrize("start, width", [(0.5, 1e-6), (-40.0, 1e3), (0.0, 1.0)])
def test_approximate_area_holds_on_any_scale(spark, start, width):
    rows = spark.range(20000).select(
        F.lit("m").alias("model"), (F.rand(5) < 0.02).cast("int").alias("Pobre"), F.rand(6).alias("u"))
    # Half of the rows share one score.
    u = F.when(F.col("u") < 0.5, 0.3).otherwise(F.col("u") + 0.2 * F.col("Pobre"))
    scored = rows.select("model", "Pobre", (start + width * u).alias("score")).checkpoint()
    exact, near = me.roc_auc(scored).first(), me.roc_auc_approx(scored).first()
    assert (near["n_pos"], near["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(near["roc_auc"] - exact["roc_auc"]) <= 0.002
    assert exact["roc_auc"] > 0.55


def test_areas_of_a_pair_without_one_class_are_unknown(spark):
    rows = [("a", 0, m, s) for m, s in (("x", 0.1), ("y", 0.2))] + [("b", 0, "x", 0.4), ("b", 0, "y", None)]
    got = me.auc_difference(spark.createDataFrame(rows, "id string, Pobre int, model string, score double")).collect()
    assert [tuple(r) for r in got] == [("x", "y", 0, 1, *[None] * 6)]
