"""Hash tree and proofs against a plain recursive version."""

import hashlib
import os
import zlib

import pytest

from pyspark.sql import functions as F

from hogarlens.llm import manifest as mf

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """Root, and each leaf's siblings from below."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, k in enumerate(at):
            if k ^ 1 < len(digests):
                proofs[i].append((k ^ 1 > k, digests[k ^ 1]))
            else:
                proofs[i].append((True, ""))
        digests = [sha("".join(digests[k:k + 2])) for k in range(0, len(digests), 2)]
        at = [k // 2 for k in at]
    return digests[0], proofs


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    parts = [tree([leaf(r) for r in g]) for g in groups]
    root, tops = tree([p[0] for p in parts])
    out = []
    for g, (subroot, proofs), top in zip(groups, parts, tops):
        for r, proof in zip(g, proofs):
            digest = leaf(r)
            if r[3] is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0:
                digest = leaf((*r[:3], r[3] + 1, r[4]))
            for right, other in proof + top:
                digest = sha(digest + other if right else other + digest)
            out.append((r[0], leaf(r), subroot, root, sha("".join(d for _, d in proof + top)), digest, digest == root))
    return sorted(out, key=str)


def result(df):
    return sorted(map(tuple, mf.manifest(df, F.crc32(F.col("doc_id").cast("string")) % 7 == 0).collect()), key=str)


@pytest.mark.parametrize("height", [8, 2])
def test_matches_plain_version(spark, monkeypatch, height):
    monkeypatch.setattr(mf, "HEIGHT", height)
    # Made-up rows: nulls in every column, a lone leaf, repeated rows and ids, odd and even numbers of leaves.
    rows = [(i, "s", ("en", "é", "zz")[i % 3], i, f"text {i} é") for i in range(83)]
    rows += [rows[5], (5, None, "zz", None, None), (None, "s", "en", 3, "x"), (7, "s", None, 3, ""), (900, "s", "only", 1, "1")]
    assert result(spark.createDataFrame(rows, COLUMNS)) == expected(rows)


def test_one_row_and_none(spark):
    rows = [(7, "s", "en", None, "only")]
    assert result(spark.createDataFrame(rows, COLUMNS)) == expected(rows)
    assert result(spark.createDataFrame([], COLUMNS)) == []


def test_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "lang", "n_chars", "text").collect()]
    assert sorted(map(tuple, mf.checked_manifest(spark, folder).collect()), key=str) == expected(rows)
