"""The near-duplicate join against brute force."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hogarlens.llm import ngram_join
from hogarlens.llm.components import components


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 5 >= max(len(a), len(b)) * 4 and 100 * len(a & b) >= 80 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[find(i)] = min(doc, lowest.get(find(i), doc))
    return sorted(((doc, len(sets[i]), lowest.get(find(i))) for i, (doc, _) in enumerate(rows)), key=repr)


def made_texts():
    """Made-up texts: near copies around the threshold, a passage that many share, odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=40)
    rows = []
    for base in range(40):
        text = rng.choices(vocabulary, k=rng.randint(3, 150))
        if base % 2:
            text = text[:60] + passage
        for _ in range(rng.choice((1, 1, 2, 12))):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), (None, "one two"), (905, "É a b c d"),
             (906, "é a b c d"), (903, "one two"), (3, "again " * 30), (907, "x" * 50_000), (908, "long text " * 20_000)]
    return rows


@pytest.mark.parametrize("small,block", [(64, 1024), (2, 1024), (2, 5)])
def test_components_match_brute_force(documents, monkeypatch, small, block):
    monkeypatch.setattr(ngram_join, "SMALL_TILE", small)
    monkeypatch.setattr(ngram_join, "TILE_ROWS", block)
    rows = made_texts()
    got = ngram_join.similar_documents(documents(rows).withColumn("component", F.lit(0)).repartition(4))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows)


def test_first_documents_of_the_folder_match_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in ngram_join.similar_documents(docs).collect()), key=repr) == brute_force(rows)


def test_no_documents(documents):
    assert ngram_join.similar_documents(documents([(1, "a")]).where("false")).count() == 0


@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(60)], [(5, 9), (9, 2), (7, 7), (8, 3), (3, 8)]])
def test_components_of_paths_and_loops(spark, links):
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {}
    for a, b in links:
        want.setdefault(a, a), want.setdefault(b, b)
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert got == want


def test_counting_common_shingles_needs_little_memory_at_a_time(monkeypatch):
    """Made-up texts in one large batch: the counts are right, and only some shingles are held at a time."""
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(4000)]
    batch = pa.record_batch([pa.array([*texts, *texts[:50], *texts[:50]])], ["text"])
    whole = {t: n for b in ngram_join._count_common([batch]) for t, n in zip(*(c.to_pylist() for c in b.columns))}
    assert len(whole) == 50 * 196 and set(whole.values()) == {3}
    monkeypatch.setattr(ngram_join, "COUNTED", 1 << 16)
    tracemalloc.start()
    assert sum(b.num_rows for b in ngram_join._count_common([batch])) > 0
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 24 << 20
