"""Resumable day-by-day refresh of the labelled household feature table.

A delivery is what one UTC calendar day's households consist of: their rows and all their roster
rows. Every run compares the deliveries in its input with those already in the feature table, by a
checksum kept beside the feature rows, and processes the days that are new or have changed, in
order. Days that arrive after an earlier run, and late records for an earlier day, are so picked up;
a day that is unchanged is never processed again. Feature rows and checksum of a day are committed
together, so a stopped run continues with the first day that is missing. The table read back keeps,
per household id, the rows of its latest delivery day.

The days to process are first written partitioned by day, so that each job reads only its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.operators import features as fe


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    """The feature rows of all days processed so far; None before the first."""
    try:
        return spark.read.parquet(f"{target}/features")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def last_completed_day(spark: SparkSession, target: str) -> dt.date | None:
    versions = _versions(spark, target)
    return None if versions is None else versions.agg(F.max("day")).first()[0]


def _with_day(households: DataFrame) -> DataFrame:
    return households.withColumn("day", F.to_date(F.col("received_at")))


def deliveries(households: DataFrame, persons: DataFrame) -> DataFrame:
    """``day, delivery``: a checksum of each day's household and roster rows, whatever their order."""
    def checksum(df: DataFrame) -> Column:
        return F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    roster = persons.groupBy("id").agg(checksum(persons).alias("roster"))
    return (_with_day(households).withColumn("row", F.xxhash64(*households.columns)).join(roster, "id", "left")
            .groupBy("day").agg(F.sum(F.xxhash64("row", "roster").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n"))
            .select("day", F.xxhash64("sum", "n").alias("delivery")))


def _stage(households: DataFrame, persons: DataFrame, days: DataFrame, path: str) -> None:
    """Write the households of ``days``, with their checksum, and their roster rows by delivery day.

    Rebalancing brings the rows of a day together and splits days, and households, that are too large for a task.
    """
    chosen = _with_day(households).join(F.broadcast(days), "day")  # a row per calendar day
    chosen.hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/households")
    (persons.join(chosen.select("id", "day"), "id").hint("rebalance", "day")
     .write.partitionBy("day").parquet(f"{path}/roster"))


def refresh(spark: SparkSession, households: DataFrame, persons: DataFrame, target: str,
            stop_after_days: int | None = None, days_per_job: int = 30) -> int:
    """Process the delivery days that are new or changed; returns their number."""
    found = deliveries(households, persons)
    versions = _versions(spark, target)
    if versions is not None:
        found = found.join(versions.select("day", "delivery").distinct(), ["day", "delivery"], "left_anti")
    todo = [tuple(r) for r in found.orderBy("day").collect()][:stop_after_days]  # at most one row per calendar day
    if not todo:
        return 0
    path = f"{target}/_staged/{uuid.uuid4().hex}"
    _stage(households, persons, spark.createDataFrame(todo, "day date, delivery long"), path)
    staged, roster = spark.read.parquet(f"{path}/households"), spark.read.schema(
        persons.schema.add("day", "date")).parquet(f"{path}/roster")
    for start in range(0, len(todo), days_per_job):
        chunk = [day for day, _ in todo[start:start + days_per_job]]
        feats = fe.household_features(staged.where(F.col("day").isin(chunk)), roster.where(F.col("day").isin(chunk)).drop("day"),
                                      extra_household_columns=("day", "delivery"))
        (feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{target}/features"))
    return len(todo)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The feature table: per household id, the rows of its latest delivery day."""
    versions = spark.read.parquet(f"{target}/features")
    newest = versions.groupBy("id").agg(F.max("day").alias("day"))
    return versions.join(newest, ["id", "day"]).drop("day", "delivery")
