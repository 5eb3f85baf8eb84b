"""Removal of repeated passages against brute force."""

import os
import random

from hogarlens.llm import repeats


def brute_force(rows):
    def key(doc):
        return (doc is None, doc or 0)
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in split:
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            first[window] = min(first.get(window, (key(doc), i)), (key(doc), i))
    out = []
    for doc, words in split:
        gone = set()
        own = {}
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if first[window][0] < key(doc) or own.setdefault(window, i) < i:
                gone.update(range(i, i + 20))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=repr)


def test_matches_brute_force(documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 45, 80)]
    rows = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            text += passage[rng.randint(0, 5):] + rng.choices(vocabulary, k=rng.randint(0, 9))
        rows.append((rng.randint(0, 10**6) * 200 + i, "\t ".join(text)))
    rows += [(None, rows[5][1]), (None, rows[6][1]), rows[7], (-4, None), (-3, ""), (-2, "É " * 30), (-1, "x" * 99_999),
             (10**12, "one two three " * 30_000)]
    got = repeats.remove_repeats(documents(rows).repartition(5))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows)


def test_folder_matches_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect()), key=repr) == brute_force(rows)


def test_no_documents(documents):
    assert repeats.remove_repeats(documents([(1, "a")]).where("false")).count() == 0
