"""Exact de-duplication by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import SPACES, repeat_rows, text_key, written

FIRST_RUNS = 64  # runs that the rows are dealt to; their number halves log2(FAN_IN) times a level
FAN_IN = 8  # runs merged into one at each level

_KEY = ["text_sha256", "n_bytes"]


def normalised(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def _merge(runs: DataFrame, run: Column) -> DataFrame:
    """Merge the sorted runs that share ``run``: one entry per digest, with the best row and the count.

    The best row sorts first: most characters, then the smallest identifier (null last).
    """
    return (runs.groupBy(*_KEY, run.alias("run"))
            .agg(F.min("best").alias("best"), F.sum("n").alias("n")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.

    Texts are equal when they are identical without white space (SHA-256 and byte length of what
    remains). Of equal texts the row with the longest original text stays, then the smallest id.

    Rows are dealt to runs by a hash; each level merges ``FAN_IN`` runs into one, keeping one entry
    per digest. A text with any number of copies therefore reaches every merge as at most one entry
    per run, never as a group of rows.

    Null texts equal empty ones. A null id loses ties against any other. Of rows that agree in text
    length and id (repeated rows) exactly one is kept. An empty table gives an empty result. Other
    columns are ignored.
    """
    rows = written(docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), normalised(F.col("text")).alias("plain"),
        F.monotonically_increasing_id().alias("row"), text_key().alias("row_key"),
    ).select("doc_id", "n_chars", "row", "row_key", F.sha2("plain", 256).alias("text_sha256"),
             F.octet_length("plain").alias("n_bytes")), "exact-dedup")

    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id"), F.col("row"))
    runs = _merge(rows.select(*_KEY, best.alias("best"), F.lit(1).cast("long").alias("n"),
                              F.pmod(F.xxhash64("row"), F.lit(FIRST_RUNS)).alias("run")), F.col("run"))
    left = FIRST_RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = _merge(runs, F.floor(F.col("run") / FAN_IN))

    # Only texts with copies are looked up again; every other row is its own group.
    copied = runs.where("n > 1").select(*_KEY, F.col("best.doc_id").alias("keep_id"),
                                        F.col("best.row").alias("keep_row"), F.col("n").alias("copies"))
    single = F.col("copies").isNull()
    return rows.join(copied, _KEY, "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256", "row_key")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; see :func:`duplicate_groups`."""
    copied = duplicate_groups(docs).where("group_size > 1").groupBy("row_key").agg(
        F.count_if("kept").alias("copies"), F.count("*").alias("rows"))
    return repeat_rows(docs, copied.where("copies != 1 or rows > 1"), text_key())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of every document in the folder."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
