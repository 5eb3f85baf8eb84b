import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text[, source]) rows."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "a") for r in rows],
                                     "doc_id long, text string, source string")
    return make
