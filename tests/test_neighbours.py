"""Neighbour search against brute force, and SMOTE geometry."""

import math
import random

import pytest
from hogarlens.plans import jobs


def _brute(rows, k):
    out = {}
    for i, (id_, flag, v) in enumerate(rows):
        cands = []
        for j, (id2, flag2, w) in enumerate(rows):
            if (id2, flag2) == (id_, flag):
                continue
            cands.append((math.dist(v, w), id2, flag2))
        cands.sort()
        out[(id_, flag)] = cands[:k]
    return out


@pytest.fixture(scope="module")
def made_up_rows():
    # Made-up vectors with repeated points, ties and an isolated point.
    rnd = random.Random(7)
    rows = []
    for i in range(120):
        v = [float(rnd.randint(1, 4)), rnd.choice([0.5, 1.0, 1.5, 2.0, 3.0]), rnd.choice([0.0, 0.5, 1.0]),
             float(rnd.randint(0, 3)), float(rnd.randint(0, 1)), float(rnd.randint(1, 6))]
        rows.append((f"r{i:03d}", i % 2, v))
    rows += [("dup", 0, rows[0][2]), ("dup", 1, rows[0][2]), ("far", 0, [40.0, 90.0, 1.0, 9.0, 1.0, 6.0])]
    return rows


def _nearest(pdf):
    return pdf.groupby(["id", "lone_female_head"]).distance


def test_approximate_search_finds_nine_tenths_of_the_survey_neighbours(spark, sf001):
    exact, found = jobs.minority_knn(spark, sf001).toPandas(), jobs.minority_knn_approx(spark, sf001).toPandas()
    farthest = _nearest(exact).max().rename("farthest")
    near = found.join(farthest, on=["id", "lone_female_head"])
    assert (near.distance <= near.farthest + 1e-9).sum() >= 0.9 * len(exact)
    assert set(_nearest(found).groups) == set(_nearest(exact).groups)


def test_neighbours_within_folds_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.smote_knn_within_folds(spark, folder).toPandas()
    assert not (found.own_fold == found.fold).any() and not (found.neighbour_fold == found.fold).any()
    fold_of = dict(zip(found.id, found.own_fold))
    rows = [(r["id"], r["flag"], r["v"]) for r in jobs._minority(jobs._ordinal_rows(spark, folder)).collect()]
    for fold, lists in found.groupby("fold"):
        part = [r for r in rows if fold_of[r[0]] != fold]
        want = {}
        for i, flag, v in part:
            others = sorted((round(math.dist(v, w), 9), j, g) for j, g, w in part if (j, g) != (i, flag))
            want[i, flag] = [(j, g) for _, j, g in others[:5]]
        got = {}
        for r in lists.sort_values("rank").itertuples():
            got.setdefault((r.id, r.lone_female_head), []).append((r.neighbour_id, r.neighbour_flag))
        assert got == want
