"""Declared schemas of the survey tables and readers that apply them.

Column names keep the survey questionnaire codes. Reading with a declared
schema (instead of inferring one) keeps the column types stable across
deliveries and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_HOUSEHOLD_FIELDS = [
    ("id", T.StringType()),
    ("Clase", T.IntegerType()),
    ("Dominio", T.StringType()),
    ("Depto", T.IntegerType()),
    ("Mes", T.IntegerType()),
    ("P5000", T.IntegerType()),
    ("P5010", T.IntegerType()),
    ("P5090", T.IntegerType()),
    ("P5100", T.DoubleType()),
    ("P5140", T.DoubleType()),
    ("Nper", T.IntegerType()),
    ("Fex_c", T.DoubleType()),
]

TRAIN_HOUSEHOLDS = T.StructType(
    [T.StructField(n, t) for n, t in _HOUSEHOLD_FIELDS]
    + [T.StructField("Pobre", T.IntegerType()), T.StructField("received_at", T.TimestampType())])

TEST_HOUSEHOLDS = T.StructType(
    [T.StructField(n, t) for n, t in _HOUSEHOLD_FIELDS]
    + [T.StructField("received_at", T.TimestampType())])

PERSONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("Orden", T.IntegerType()),
    T.StructField("Dominio", T.StringType()),
    T.StructField("P6020", T.IntegerType()),
    T.StructField("P6040", T.IntegerType()),
    T.StructField("P6050", T.IntegerType()),
    T.StructField("P6090", T.IntegerType()),
    T.StructField("P6210", T.IntegerType()),
    T.StructField("P6920", T.IntegerType()),
    T.StructField("Pet", T.IntegerType()),
    T.StructField("Oc", T.IntegerType()),
    T.StructField("Fex_c", T.DoubleType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SURVEY_DOMAINS = T.StructType([
    T.StructField("Dominio", T.StringType()),
    T.StructField("Depto", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("sample_weight", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "train_households": TRAIN_HOUSEHOLDS,
    "test_households": TEST_HOUSEHOLDS,
    "train_persons": PERSONS,
    "test_persons": PERSONS,
    "model_scores": MODEL_SCORES,
    "survey_domains": SURVEY_DOMAINS,
}

SURVEY_TABLES = ("train_households", "test_households", "train_persons", "test_persons")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class SurveyTables:
    """Lazy handles on the survey tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
