"""The stages one after another, on made-up documents with planted copies."""

import random

import corpus_pipeline
from hogarlens.llm import exact_dedup, mixing, ngram_join, quality


def prose(rng, words=80):
    return " ".join(rng.choice(["the", "river", "quiet", "stone", "walks", "under", "bright", "morning", "and", "of", "hills",
                                "slowly", "toward", "evening"]) + rng.choice(["", "", "", ",", "s"]) for _ in range(words))


def test_stages_keep_columns_and_drop_copies(spark, documents, tmp_path):
    rng = random.Random(8)
    texts = [prose(rng) for _ in range(200)]
    junk = [" ".join(f"{w.upper()}!!" for w in prose(rng).split()) for _ in range(60)]
    near = [t.replace("river", "rivers", 1) for t in texts[:20]]
    rows = list(enumerate(texts + junk + texts[:30] + near)) + [(5, texts[5]), (5, texts[5])]
    docs = documents([(i, t, f"s{i % 3}") for i, t in rows])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(260)], "doc_id long, quality int")

    good = quality.keep_good(docs, labels)
    assert sorted(r.doc_id for r in good.collect()) == sorted(i for i, t in rows if "!!" not in t)
    single = exact_dedup.keep_first(good)
    assert sorted(r.doc_id for r in single.collect()) == [*range(200), *(i for i, t in rows[290:310] if t not in texts)]
    assert sorted(r.doc_id for r in ngram_join.keep_first(single).collect()) == list(range(200))
    repeated = mixing.repeat_documents(single)
    assert repeated.columns == single.columns == docs.columns and repeated.count() > 0

    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("sequence_id").distinct().count() > 1
    assert packed.where("ids is null or size(ids) != length").count() == 0


def test_stages_on_odd_tables(spark, tmp_path):
    """Made-up documents: nulls in every column, repeated rows, extra columns with likely names, and no rows."""
    names = ["rate", "first", "draw", "rows_before", "size", "target", "copies", "_count"]
    rng = random.Random(3)
    rows = [(i, prose(rng), f"s{i % 4}" if i % 5 else None, *[i] * len(names)) for i in range(120)]
    rows += [(None, None, None, *[None] * len(names)), (7, None, "s1", *[1] * len(names)), rows[3], rows[3], (500, "", "s2", *[2] * len(names))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    labels = spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")
    for table in (docs, docs.where("false")):
        kept = table
        for stage in (lambda d: quality.keep_good(d, labels), exact_dedup.keep_first, ngram_join.keep_first, mixing.repeat_documents):
            kept = stage(kept)
            assert kept.schema.names == docs.columns
        found = set(map(tuple, kept.collect()))
        assert found <= set(rows) and len(found) >= (100 if table is docs else 0)


def test_the_mix_repeats_rows_as_often_as_it_says(spark, documents):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 3}") for i in range(90)] + [(5, "w " * 6, "s2")] * 3
    docs = documents(rows)
    taken = {r.doc_id: r.n for r in mixing.mix_sources(docs).groupBy("doc_id").agg({"copies": "sum"}).toDF("doc_id", "n").collect()}
    got = {r.doc_id: r["count"] for r in mixing.repeat_documents(docs).groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in taken.items() if n}
