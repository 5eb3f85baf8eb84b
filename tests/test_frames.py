"""Table verbs and conditional expressions keep the analysis' naming and null rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hogarlens.functions.expressions import case_when
from hogarlens.operators import frames as fr


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [("a", 1, 30), ("a", 2, None), ("b", 1, 8), (None, 1, 50)], "id string, pos int, age int")


def test_select_drop_rename(people):
    assert fr.select_columns(people, "age", "id", "age").columns == ["age", "id"]
    assert fr.drop_columns(people, positions=[1]).columns == ["pos", "age"]
    assert fr.drop_columns(people, names=["age"], positions=[2]).columns == ["id"]
    assert fr.rename_positional(people).columns == ["X1", "X2", "X3"]


def test_derive_sees_earlier_columns_and_filter_drops_unknown(people):
    out = fr.derive_columns(people, {"adult": F.col("age") >= 18, "adult_first": F.col("adult") & (F.col("pos") == 1)})
    kept = fr.filter_rows(out, F.col("adult"))
    assert Counter((r["id"], r["pos"], r["adult_first"]) for r in kept.collect()) == Counter(
        [(None, 1, True), ("a", 1, True)])


def test_natural_join_matches_missing_keys_and_repeats_rows(spark, people):
    homes = spark.createDataFrame([("a", 3), ("a", 4), (None, 9)], "id string, rooms int")
    got = Counter((r["id"], r["pos"], r["rooms"]) for r in fr.left_join_natural(people, homes).collect()
                  if r["pos"] == 1)
    assert got == Counter([(None, 1, 9), ("a", 1, 3), ("a", 1, 4), ("b", 1, None)])
    plain = fr.left_join_key(people, homes, "id")
    assert plain.where(F.col("id").isNull()).select("rooms").first()["rooms"] is None
    with pytest.raises(ValueError):
        fr.left_join_natural(people, homes.select(F.col("rooms").alias("r")))


def test_union_keeps_duplicates(people):
    assert fr.union_all(people, people.select("age", "pos", "id")).count() == 8


def test_case_when_falls_through_unknown_conditions(people):
    band = case_when((F.col("age") < 10, "child"), (F.col("age") < 60, "adult"), default="unknown")
    got = {(r["id"], r["pos"]): r["band"] for r in people.select("id", "pos", band.alias("band")).collect()}
    assert got == {("a", 1): "adult", ("a", 2): "unknown", ("b", 1): "child", (None, 1): "adult"}
