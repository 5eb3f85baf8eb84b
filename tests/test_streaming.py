"""Resumable refresh and restartable streams give the batch result exactly once."""

import os

from pyspark.sql import functions as F

from hogarlens.operators import features as fe
from hogarlens.plans import jobs
from hogarlens.sources.tables import SurveyTables
from hogarlens.streaming import refresh as rf


def _canon(df):
    return sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect())


def test_refresh_resumes_without_repeating_days(spark, sf001, scratch):
    t = SurveyTables(spark, sf001)
    target = os.path.join(scratch, "refresh")
    first = rf.refresh(spark, t.train_households, t.train_persons, target, stop_after_days=40, days_per_job=15)
    assert first == 40
    stopped_at = rf.last_completed_day(spark, target)
    rest = rf.refresh(spark, t.train_households, t.train_persons, target, days_per_job=200)
    assert rf.last_completed_day(spark, target) > stopped_at
    total_days = t.train_households.select(F.to_date("received_at")).distinct().count()
    assert first + rest == total_days
    assert rf.refresh(spark, t.train_households, t.train_persons, target) == 0
    want = fe.household_features(t.train_households, t.train_persons)
    assert _canon(rf.current_table(spark, target)) == _canon(want)


def test_refresh_takes_later_deliveries_and_late_records(spark, sf001, scratch):
    t = SurveyTables(spark, sf001)
    target = os.path.join(scratch, "refresh")
    early = t.train_households.where("received_at < '2018-07-01' and id not like '7%'")
    first = rf.refresh(spark, early, t.train_persons, target, days_per_job=200)
    assert 0 < first == early.select(F.to_date("received_at")).distinct().count()
    assert rf.refresh(spark, t.train_households, t.train_persons, target, days_per_job=200) > 0
    assert _canon(rf.current_table(spark, target)) == _canon(fe.household_features(t.train_households, t.train_persons))


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    t = SurveyTables(spark, sf001)
    hh_dir, persons_dir = os.path.join(scratch, "hh"), os.path.join(scratch, "persons")
    t.train_households.repartitionByRange(4, "received_at").write.parquet(hh_dir)
    t.train_persons.repartition(4, "Orden").write.parquet(persons_dir)
    state = os.path.join(scratch, "state")
    first = jobs.streaming_household_features(spark, hh_dir, persons_dir, state_dir=state, files_per_trigger=2)
    n_first = first.count()
    again = jobs.streaming_household_features(spark, hh_dir, persons_dir, state_dir=state, files_per_trigger=2)
    want = fe.household_features(t.train_households, t.train_persons)
    assert again.count() == n_first == want.count()
    assert _canon(again) == _canon(want)


def test_stream_state_handles_out_of_order_and_resent_rows(spark, scratch):
    # Made-up households: "b" has its roster before its record, "a" gets a late
    # member and a re-sent copy, "c" has no roster, "z" has a roster but no record.
    import datetime as dt

    from hogarlens.sources.tables import PERSONS, TRAIN_HOUSEHOLDS

    def household(i, n, rooms, tenure, poor, day):
        return (i, 1, "X", 5, 1, 3, rooms, tenure, None, None, n, 1.0, poor, dt.datetime(2019, 1, day))

    def person(i, pos, sex, age, rel, edu, pet=None, oc=None, pension=None):
        return (i, pos, "X", sex, age, rel, 1, edu, pension, pet, oc, 1.0)

    hh_files = [[household("a", 2, 1, 3, 1, 1), household("c", 1, 0, 1, 0, 1)],
                [household("b", 3, 2, 2, 0, 2)]]
    roster_files = [[person("b", 1, 2, 40, 1, 4, 1, 1, 1), person("b", 2, 1, 8, 3, None),
                     person("a", 1, 2, 30, 1, 5, 1, 1, 2), person("z", 1, 1, 50, 1, 6)],
                    [person("a", 2, 1, 12, None, 9, 1), person("b", 1, 2, 40, 1, 4, 1, 1, 1)],
                    [person("b", 3, 1, 70, 2, 2, 1, None, 3), person("a", 2, 1, 12, None, 9, 1)]]
    hh_dir, persons_dir = os.path.join(scratch, "hh"), os.path.join(scratch, "persons")
    for k, rows in enumerate(hh_files):
        spark.createDataFrame(rows, TRAIN_HOUSEHOLDS).coalesce(1).write.parquet(f"{hh_dir}/part{k}")
    for k, rows in enumerate(roster_files):
        spark.createDataFrame(rows, PERSONS).coalesce(1).write.parquet(f"{persons_dir}/part{k}")
    got = jobs.streaming_household_features(spark, f"{hh_dir}/*", f"{persons_dir}/*",
                                            state_dir=os.path.join(scratch, "state"), files_per_trigger=1)
    all_hh = spark.createDataFrame([r for f in hh_files for r in f], TRAIN_HOUSEHOLDS)
    all_persons = spark.createDataFrame([r for f in roster_files for r in f], PERSONS)
    want = fe.household_features(all_hh, all_persons)
    assert _canon(got) == _canon(want)
    assert sorted(r["id"] for r in got.collect()) == ["a", "b", "c"]


def test_streamed_scores_equal_scoring_the_whole_table(spark, data_root, scratch):
    from hogarlens.operators import encoding as enc
    from hogarlens.operators import models as mo

    folder = os.path.join(data_root, "sf0.001")
    t = SurveyTables(spark, folder)
    hh_dir, persons_dir = os.path.join(scratch, "hh"), os.path.join(scratch, "persons")
    t.test_households.repartitionByRange(3, "received_at").write.parquet(hh_dir)
    t.test_persons.repartition(3, "Orden").write.parquet(persons_dir)
    got = jobs.streaming_test_scoring(spark, folder, hh_dir, persons_dir,
                                      state_dir=os.path.join(scratch, "state"), files_per_trigger=1)

    train = fe.household_features(t.train_households, t.train_persons)
    levels = enc.fit_levels(train)
    dm = enc.design_matrix(train, levels)
    cp = mo.cross_products(dm.frame, len(dm.terms))[None]
    fit = mo.fit_logit(mo.compress(dm.frame), len(dm.terms), cp.sample_sd(), jobs.CHOSEN_LAMBDA, jobs.CHOSEN_ALPHA)
    coded = fe.household_features(t.test_households, t.test_persons, label=None).withColumn(
        "features", enc.design_array(levels))
    p = F.when(enc.complete_rows(coded), fit.probability())
    want = coded.select("id", (p > 0.5).cast("int").alias("pobre"))
    assert _canon(got) == _canon(want)


def test_stream_state_stays_out_of_the_heap_in_any_session(spark, data_root, scratch):
    t = SurveyTables(spark, os.path.join(data_root, "sf0.001"))
    hh_dir, persons_dir = os.path.join(scratch, "hh"), os.path.join(scratch, "persons")
    t.train_households.write.parquet(hh_dir)
    t.train_persons.write.parquet(persons_dir)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    in_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, in_heap)
    try:
        got = jobs.streaming_household_features(spark, hh_dir, persons_dir, state_dir=scratch)
        assert spark.conf.get(key) == in_heap
    finally:
        spark.conf.set(key, before)
    saved = {name.rsplit(".", 1)[-1] for _, _, names in os.walk(f"{scratch}/checkpoint/state") for name in names
             if not name.endswith(".crc")}
    assert "changelog" in saved and "delta" not in saved
    assert _canon(got) == _canon(fe.household_features(t.train_households, t.train_persons))


def test_staging_deliveries_computes_each_household_once(spark, data_root, scratch):
    t = SurveyTables(spark, os.path.join(data_root, "sf0.001"))
    days = rf.deliveries(t.train_households, t.train_persons).orderBy("day").limit(60).checkpoint()
    seen = spark.sparkContext.accumulator(0)

    def counted(domain):
        seen.add(1)
        return domain

    households = t.train_households.withColumn("Dominio", F.udf(counted, "string").asNondeterministic()("Dominio"))
    rf._stage(households, t.train_persons, days, scratch)
    assert seen.value == t.train_households.count()
    chosen = t.train_households.select("id", F.to_date("received_at").alias("day")).join(days.select("day"), "day")
    assert _canon(spark.read.parquet(f"{scratch}/roster")) == _canon(t.train_persons.join(chosen, "id"))
