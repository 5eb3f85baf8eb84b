"""Closed forms and optimality conditions of the fitted models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hogarlens.operators import models as mo


@pytest.fixture(scope="module")
def design(spark):
    rnd = np.random.default_rng(5)
    n = 400
    x1 = rnd.normal(size=n)
    x2 = rnd.integers(0, 3, size=n).astype(float)
    const = np.ones(n)
    y = (rnd.random(n) < 1 / (1 + np.exp(-(0.5 * x1 - 0.7 * x2 + 0.2)))).astype(int)
    rows = [(f"r{i}", 0, int(y[i]), [float(x1[i]), float(x2[i]), float(const[i]), float(2 * x1[i])])
            for i in range(n)]
    df = spark.createDataFrame(rows, "id string, lone_female_head int, Pobre int, features array<double>")
    return df, np.column_stack([x1, x2]), y


def test_least_squares_matches_numpy_and_drops_collinear(spark, design):
    df, x, y = design
    est = {r["term"]: r["estimate"] for r in mo.linear_probability(spark, df, ["a", "b", "c", "d"]).collect()}
    beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)
    assert np.allclose([est["(intercept)"], est["a"], est["b"]], beta, atol=1e-9)
    assert est["c"] is None and est["d"] is None


def test_stepwise_from_full_model_adds_nothing(spark, design):
    df, _, _ = design
    groups = {"a": ["a"], "b": ["b"]}
    steps = mo.stepwise_forward(spark, df, ["a", "b", "c", "d"], groups, start=["a", "b"]).collect()
    assert len(steps) == 1 and steps[0]["term"] is None


def test_stepwise_from_the_empty_model_takes_the_best_feature_first(spark, design):
    df, x, y = design
    steps = mo.stepwise_forward(spark, df, ["a", "b", "c", "d"], {"a": ["a"], "b": ["b"], "c": ["c"]}).collect()

    def aic(*columns):
        a = np.column_stack([np.ones(len(y)), *[x[:, j] for j in columns]])
        rss = ((y - a @ np.linalg.lstsq(a, y, rcond=None)[0]) ** 2).sum()
        return len(y) * np.log(rss / len(y)) + 2 * a.shape[1]

    best = min((0, 1), key=aic)
    assert [s["term"] for s in steps] == [None, "ab"[best], "ab"[1 - best]]
    assert np.allclose([s["aic"] for s in steps], [aic(), aic(best), aic(0, 1)])


def test_logistic_gradient_is_zero(spark, design):
    df, x, y = design
    est = {r["term"]: r["estimate"] for r in mo.logistic_regression(spark, df, ["a", "b", "c", "d"]).collect()}
    b = np.array([est["(intercept)"], est["a"], est["b"]])
    xx = np.column_stack([np.ones(len(y)), x])
    grad = xx.T @ (y - 1 / (1 + np.exp(-xx @ b)))
    assert np.max(np.abs(grad)) < 1e-4 * len(y)
    assert est["c"] is None and est["d"] is None


def test_elastic_net_optimality(spark, design):
    df, x, y = design
    lam, alpha = 0.02, 1.0
    two = df.select("id", "lone_female_head", "Pobre", F.slice("features", 1, 2).alias("features"))
    est = {r["term"]: r["estimate"] for r in mo.elastic_net(spark, two, ["a", "b"], lam, alpha).collect()}
    sd = x.std(axis=0, ddof=1)
    b = np.array([est["a"], est["b"]]) * sd
    z = x / sd
    p = 1 / (1 + np.exp(-(est["(intercept)"] + z @ b)))
    grad = z.T @ (y - p) / len(y)
    for g, coef in zip(grad, b):
        if coef != 0:
            assert abs(g - lam * alpha * np.sign(coef)) < 1e-4
        else:
            assert abs(g) <= lam * alpha + 1e-4
    assert abs(np.mean(y - p)) < 1e-5


def test_tree_splits_no_small_node(spark, sf001):
    from hogarlens.plans import jobs
    tree = jobs.decision_tree(spark, sf001)
    assert tree.count() == tree.select("id", "lone_female_head").distinct().count()
    poor = jobs.household_features_train(spark, sf001).select("id", "lone_female_head", "Pobre").distinct()
    leaves = tree.join(poor, ["id"]).where(tree.lone_female_head.eqNullSafe(poor.lone_female_head)).groupBy("leaf", "p_poor").agg(
        {"Pobre": "avg", "id": "count"}).collect()
    assert len({r["leaf"] for r in leaves}) == len(leaves) > 10
    assert min(r["count(id)"] for r in leaves) >= 7
    assert max(abs(r["avg(Pobre)"] - r["p_poor"]) for r in leaves) < 1e-9
