"""Top-k search against brute force."""

import math
import os

import numpy as np
import pytest

from hogarlens.llm import topk


def brute_force(rows, k=5):
    points = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(256 * x) for x in v]
            points[i] = min(points.get(i, whole), whole)
    out = []
    for q in points:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(points[q], v)), i) for i, v in points.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard,stripe", [(1 << 14, 1 << 11), (40, 7)])
def test_matches_brute_force(spark, monkeypatch, shard, stripe):
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "_STRIPE", stripe)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, .1, 16).round(2).tolist()) for i in range(300)]
    # Odd rows: copies, ties, nulls, non-finite components, other lengths, large numbers.
    rows += [(1000 + i, rows[3][1]) for i in range(20)] + [rows[7], (50, rows[9][1]), (None, rows[1][1]), (400, None)]
    rows += [(450, [None] + rows[1][1][1:]), (451, [float("nan")] * 16), (452, [float("inf")] * 16), (500, []), (501, [.5]),
             (550, [1.0] * 20), (551, [2.0**30] * 16)]
    got = topk.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_folder_matches_brute_force(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    assert sorted(map(tuple, topk.nearest_vectors(vectors).collect())) == brute_force(rows)


def test_no_vectors(spark):
    assert topk.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
