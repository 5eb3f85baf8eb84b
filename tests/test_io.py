"""CSV round trips, malformed lines, validation rules."""

import os
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("Dominio", T.StringType()),
                       T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()),
                       T.StructField("ts", T.TimestampType())])


def test_validation_of_clean_tables_counts_nothing(spark, tmp_path):
    # A made-up household of one person that breaks no rule.
    import datetime as dt

    from hogarlens.plans import jobs
    from hogarlens.sources.tables import PERSONS, TEST_HOUSEHOLDS, TRAIN_HOUSEHOLDS
    home = {"id": "a", "Clase": 1, "P5000": 3, "P5010": 1, "P5090": 1, "Nper": 1, "Pobre": 0, "received_at": dt.datetime(2018, 2, 1)}
    person = {"id": "a", "Orden": 1, "P6020": 1, "P6040": 40, "P6050": 1}
    for name, schema, row in (("train_households", TRAIN_HOUSEHOLDS, home), ("test_households", TEST_HOUSEHOLDS, home),
                              ("train_persons", PERSONS, person), ("test_persons", PERSONS, person)):
        values = tuple(row.get(f.name) for f in schema.fields)
        spark.createDataFrame([values], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = jobs.survey_ingest_validation(spark, str(tmp_path)).collect()
    assert counts and all(r["n_rows"] == 0 for r in counts)
