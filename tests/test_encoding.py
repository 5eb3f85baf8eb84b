"""Levels, encodings, standardisation and folds."""

import pytest
from pyspark.sql import functions as F

from hogarlens.operators import encoding as enc


@pytest.fixture(scope="module")
def feats(spark):
    rows = [("a", 0, 1, 1.0, 0.0, 0, 0, 1), ("b", 1, 9, 2.0, 0.5, 1, 1, 2), ("c", 0, 3, None, 0.2, 0, 0, 1),
            ("d", 1, 6, 3.0, 1.0, 2, 0, 6), ("e", 0, 2, 1.5, 0.0, 0, 0, 3), ("a", 0, 1, 1.0, 0.0, 0, 0, 1)]
    return spark.createDataFrame(rows, "id string, Pobre int, max_education int, crowding double, "
                                       "contributor_share double, n_children bigint, lone_female_head int, tenure int")


def test_levels_and_positions(feats):
    levels = enc.fit_levels(feats)
    assert levels["max_education"] == [1, 2, 3, 6, 9]
    coded = {r["id"]: r["education_pos"] for r in enc.ordinal_encode(feats, levels).collect()}
    assert coded["b"] == 5  # code 9 is the fifth level, not the value 9
    unseen = enc.ordinal_encode(feats.withColumn("max_education", F.lit(4)), levels).first()
    assert unseen["education_pos"] is None


def test_design_matrix_drops_incomplete_and_duplicates(feats):
    dm = enc.design_matrix(feats)
    assert dm.frame.count() == 4 and dm.n_dropped == 1
    assert dm.terms[:4] == ["max_education_2", "max_education_3", "max_education_6", "max_education_9"]
    row = {r["id"]: r["features"] for r in dm.frame.collect()}["b"]
    assert row[:4] == [0.0, 0.0, 0.0, 1.0] and len(row) == len(dm.terms)


def test_label_encode_round_trip(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", None)], "id string, Pobre int")
    got = {r["id"]: (r["pobre_class"], r["pobre_back"]) for r in enc.label_encode(df).collect()}
    assert got == {"a": ("No", 0), "b": ("Yes", 1), "c": (None, None), "d": (None, None)}


def test_standardizer_uses_sample_sd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    s = enc.fit_standardizer(df, ["x"])
    z = [r["z_x"] for r in s.transform(df).orderBy("x").collect()]
    assert abs(z[0] + 1.5 / (5 / 3) ** 0.5) < 1e-12
    const = enc.fit_standardizer(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"])
    assert const.transform(df).first()["z_x"] is None


def test_folds_balanced_and_partition_independent(spark):
    ids = spark.range(1003).select(F.col("id").cast("string").alias("id"),
                                   (F.col("id") % 3 == 0).cast("int").alias("Pobre"))
    a = enc.stratified_folds(ids, buckets=16)
    sizes = a.groupBy("Pobre", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["Pobre"] == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    b = enc.stratified_folds(ids.repartition(7), buckets=16)
    assert a.join(b, ["id", "Pobre", "fold"]).count() == 1003
