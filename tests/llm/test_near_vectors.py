"""Cosine search against brute force."""

import os

import numpy as np
import pytest

from hogarlens.llm import near_vectors as nv


def check(got, rows, k=5):
    """Every list holds the nearest vectors, nearest first, by the cosine of the original vectors."""
    points = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v):
            points[i] = min(points.get(i, v), v)
    lists = {}
    for q, rank, i, score in sorted(got):
        lists.setdefault(q, []).append((i, score))
        assert rank == len(lists[q])
    expected = set()
    for q in (q for q in points if q % 50 == 0):
        a = np.array(points[q], float)
        scores = {i: a @ b / np.linalg.norm(a) / np.linalg.norm(b) for i, v in points.items()
                  if i != q and len(v) == len(a) for b in [np.array(v, float)]}
        if not scores:
            continue
        expected.add(q)
        best = sorted(scores.values(), reverse=True)[:k]
        np.testing.assert_allclose([s for _, s in lists[q]], best, atol=1e-12)
        np.testing.assert_allclose([scores[i] for i, _ in lists[q]], best, atol=1e-12)
    assert set(lists) == expected


@pytest.mark.parametrize("shard,stripe", [(1 << 14, 1 << 8), (40, 3)])
def test_matches_brute_force(spark, monkeypatch, shard, stripe):
    monkeypatch.setattr(nv, "SHARD", shard)
    monkeypatch.setattr(nv, "_STRIPE", stripe)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, .1, 16).tolist()) for i in range(300)]
    # Odd rows: copies, nulls, zeros, non-finite components, other lengths, very large and small numbers.
    rows += [(1000 + i, rows[100][1]) for i in range(20)] + [rows[7], (50, rows[9][1]), (None, rows[1][1]), (400, None)]
    rows += [(450, [None] + rows[1][1][1:]), (451, [float("nan")] * 16), (452, [float("inf")] * 16), (500, []), (501, [.5]),
             (550, [0.0] * 16), (600, [1e200] * 16), (601, [1e-200] * 16)]
    got = [tuple(r) for r in nv.nearest_by_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()]
    lists = {r[0] for r in got}
    assert 600 in lists and 550 not in lists
    check([r for r in got if r[0] != 600], [r for r in rows if r[0] not in (600, 601)])
    # Copies of one vector are equally near: the smaller ids come first.
    assert [r[2] for r in sorted(got) if r[0] == 100] == [1000, 1001, 1002, 1003, 1004]


def test_folder_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check([tuple(r) for r in nv.near_embeddings(spark, folder).collect()], rows)


def test_no_vectors(spark):
    assert nv.nearest_by_cosine(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
