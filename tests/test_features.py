"""Household features: hand-made golden rows, the literal running window, plan shape."""

import math

import pytest
from pyspark.sql import functions as F

from hogarlens.operators import features as fe
from hogarlens.operators.windows import running_sum
from hogarlens.sources.tables import SurveyTables

# Eight made-up households covering age boundaries, missing values, no roster,
# zero bedrooms, two heads and roster order.
HOUSEHOLDS = [
    ("h1", 3, 2, 1, 0), ("h2", 3, 1, 3, 1), ("h3", 2, 1, 4, 1), ("h4", 3, 3, 2, 0),
    ("h5", 1, 0, 5, 1), ("h6", 1, 1, 7, 0), ("h7", 2, 1, 6, 0), ("h8", 2, 2, 3, 0),
]
N = None
PERSONS = [
    ("h1", 1, 1, 40, 1, 6, 1, 1, 1), ("h1", 2, 2, 38, 2, 5, 2, 1, 1), ("h1", 3, 1, 14, 3, 4, N, 1, N),
    ("h2", 1, 2, 30, 1, 2, 2, 1, 1), ("h2", 2, 1, 10, 3, 3, N, N, N), ("h2", 3, 2, 9, 3, 4, N, N, N),
    ("h3", 1, 1, 13, 3, 4, N, 1, N), ("h3", 2, 2, 60, 1, 3, 3, 1, 1),
    ("h4", 1, 2, 2, 3, N, N, N, N), ("h4", 2, 2, 35, 1, 6, 1, 1, 1), ("h4", 3, 1, 36, 2, 9, 1, 1, 1),
    ("h5", 1, 2, 70, 1, N, N, 1, N),
    ("h7", 1, 1, 50, 1, 5, 1, 1, 1), ("h7", 2, 2, 48, 1, 5, N, 1, N),
    ("h8", 1, 1, 20, N, 5, N, 1, N), ("h8", 2, 2, 45, 1, 4, 2, 1, 1),
    # an exact re-sent copy must count once
    ("h1", 3, 1, 14, 3, 4, N, 1, N),
]
EXPECTED = {
    ("h1", 0): (6, 1.5, 1 / 3, 0, 0, 1, 0),
    ("h2", 0): (3, 3.0, 0.0, 2, 0, 3, 0),
    ("h3", 1): (4, 2.0, 0.5, 1, 1, 4, 1),
    ("h4", 1): (9, 1.0, 1.0, 1, 1, 2, 1),
    ("h5", 0): (None, None, 0.0, 0, 0, 5, 0),
    ("h6", None): (None, 1.0, 0.0, 0, None, 7, None),
    ("h7", 0): (5, 2.0, 0.5, 0, 0, 6, 0),
    ("h7", 1): (5, 2.0, 0.5, 0, 1, 6, 0),
    ("h8", None): (5, 1.0, 0.0, 0, None, 3, None),
}


@pytest.fixture(scope="module")
def golden(spark):
    hh = spark.createDataFrame(HOUSEHOLDS, "id string, Nper int, P5010 int, P5090 int, Pobre int")
    persons = spark.createDataFrame(
        PERSONS, "id string, Orden int, P6020 int, P6040 int, P6050 int, P6210 int, P6920 int, Pet int, Oc int")
    return hh, persons


def test_golden_rows(golden):
    hh, persons = golden
    rows = fe.household_features(hh, persons).collect()
    assert len(rows) == len(EXPECTED)
    for r in rows:
        exp = EXPECTED[(r["id"], r["lone_female_head"])]
        got = (r["max_education"], r["crowding"], r["contributor_share"], r["n_children"],
               r["lone_female_head"], r["tenure"], r["children_x_lone_head"])
        for g, e in zip(got, exp):
            if isinstance(e, float):
                assert math.isclose(g, e, rel_tol=1e-12)
            else:
                assert g == e, (r["id"], got, exp)


def test_household_mode_reads_whole_roster(golden):
    _, persons = golden
    flags = {(r["id"], r["Orden"]): r["lone_female_head"]
             for r in fe.lone_female_head(persons, mode="household").collect()}
    assert flags[("h2", 1)] == 1   # a lone head listed first counts in household mode
    assert flags[("h4", 2)] == 0   # a spouse listed after the head is seen
    assert flags[("h8", 2)] == 1   # an unknown relationship is not a spouse


def test_roll_ups_omit_households_without_members(golden):
    _, persons = golden
    kids = {r["id"]: r["n_children"] for r in fe.child_count(persons).collect()}
    assert kids == {"h2": 2, "h3": 1, "h4": 1}
    edu = {r["id"]: r["max_education"] for r in fe.max_education(persons).collect()}
    assert edu["h4"] == 9 and edu["h5"] is None and "h6" not in edu


def test_flag_equals_literal_running_window(spark, sf001):
    """The aggregate form of the flag equals running sums over the ordered roster."""
    persons = fe.dedup_roster(SurveyTables(spark, sf001).train_persons.select(*fe.ROSTER_COLUMNS))
    spouse = persons.withColumn("is_spouse", (F.col("P6050") == 2).cast("int"))
    spouse = running_sum(spouse, "is_spouse", ["id"], "Orden", out="spouses", bucket_width=4)
    spouse = running_sum(spouse, "Orden", ["id"], "Orden", out="position_sum", bucket_width=4)
    literal = spouse.where(F.col("P6050") == 1).select(
        "id", "Orden", ((F.col("P6020") == 2) & (F.col("spouses") == 0) & (F.col("position_sum") > 1))
        .cast("int").alias("expected"))
    ours = fe.lone_female_head(SurveyTables(spark, sf001).train_persons)
    joined = ours.join(literal, ["id", "Orden"], "full")
    assert joined.where(~F.col("lone_female_head").eqNullSafe(F.col("expected"))).count() == 0
    assert joined.count() == ours.count()


def test_feature_plan_has_no_python_or_cartesian(spark, sf001):
    t = SurveyTables(spark, sf001)
    plan = fe.household_features(t.train_households, t.train_persons)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feature_plan_prunes_columns_and_pushes_the_head_filter(spark, sf001):
    import contextlib
    import io
    import re

    t = SurveyTables(spark, sf001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fe.household_features(t.train_households, t.train_persons).explain("formatted")
    plan = buf.getvalue()
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schemas) >= 2
    # Only the feature inputs are read: no weights, domains or unused questionnaire items.
    for unused in ("Fex_c", "Dominio", "P6090", "P5000", "Mes", "received_at"):
        assert all(unused not in s for s in schemas), unused
    assert "EqualTo(P6050,1)" in plan
