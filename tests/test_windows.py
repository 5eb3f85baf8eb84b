"""Two-level running sums equal a direct running sum, whatever the bucket width or partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hogarlens.operators.windows import running_sum

groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40)


def _direct(rows):
    out, totals, broken = {}, {}, set()
    for pos, (g, v) in enumerate(rows):
        if v is None:
            broken.add(g)
        totals[g] = totals.get(g, 0) + (v or 0)
        out[(g, pos)] = None if g in broken else totals[g]
    return out


@settings(max_examples=8, deadline=None)
@given(groups, st.integers(1, 5), st.integers(1, 4))
def test_running_sum_matches_direct(spark, rows, width, parts):
    df = spark.createDataFrame([(g, pos, v) for pos, (g, v) in enumerate(rows)], "g string, pos int, v int")
    got = running_sum(df.repartition(parts), "v", ["g"], "pos", bucket_width=width).collect()
    assert {(r["g"], r["pos"]): r["running_sum"] for r in got} == _direct(rows)


def test_running_sum_keeps_rows_without_group(spark):
    df = spark.createDataFrame([(None, 1, 2), (None, 2, 3), ("a", 1, 5)], "g string, pos int, v int")
    got = running_sum(df, "v", ["g"], "pos", bucket_width=2).collect()
    assert {(r["g"], r["pos"], r["running_sum"]) for r in got} == {(None, 1, 2), (None, 2, 5), ("a", 1, 5)}
