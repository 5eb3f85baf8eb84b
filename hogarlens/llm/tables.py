"""Intermediate tables in the shared folder, and positions in a global order."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hogarlens.session import scratch_dir, settings

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

BROADCAST_BYTES = 1 << 26  # of tables that are sent to every task
BATCH_TEXTS = 1000  # rows with texts, or with what is made of them, that a worker process holds at a time

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's index in a partition in these low bits


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    whatever was assigned by partition (row indexes, slices) stays fixed.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Whatever runs in this block hands ``BATCH_TEXTS`` rows at a time to worker processes."""
    return settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_TEXTS)})


def in_order(df: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """``df`` sorted by ``order`` over all partitions, with ``_slice`` and ``_index``.

    ``_slice`` numbers the range partitions in order and ``_index`` the rows of each from 0.
    Repeated keys are spread by a last sort key, so that no slice holds a whole hot key.
    """
    keys = [*order, F.col("_spread")]
    ranged = (df.withColumn("_spread", F.monotonically_increasing_id())
              .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_spread")
              .withColumn("_index", F.monotonically_increasing_id()))
    return written(ranged.withColumns({
        "_slice": F.shiftright("_index", _ROW_BITS),
        "_index": F.col("_index").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))}), purpose)


def slice_offsets(ordered: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """For each ``_slice``: the sums of ``totals`` over all slices before it (one row per slice)."""
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("_slice").agg(*[F.sum(c).alias(n) for n, c in totals.items()])
    return sums.select("_slice", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in totals])


def text_key() -> Column:
    """Identifies a row by its id and text; only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def small(df: DataFrame, row_bytes: int = 24) -> DataFrame:
    """``df``, marked for broadcast if it has few enough rows of about ``row_bytes``."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def repeat_rows(docs: DataFrame, copies: DataFrame, key: Column, usual: Column | None = None) -> DataFrame:
    """``docs`` with the rows of each ``key`` as often as ``copies (row_key, copies, rows)`` says.

    ``rows`` is how many rows share the key; together they are taken ``copies`` times. Rows that are
    not listed are taken ``usual`` times (once by default). Only the list moves while it is small; texts stay
    where they are.
    """
    copies = written(copies.select(F.col("row_key").alias("_row_key"), F.col("copies").cast("int").alias("_copies"),
                                   F.col("rows").alias("_rows")), "row-copies")
    taken = F.coalesce("_copies", F.lit(1) if usual is None else usual)
    found = docs.withColumn("_row_key", key).join(small(copies), "_row_key", "left")
    single = found.where("_rows is null or _rows = 1")
    if not copies.where("_rows > 1").isEmpty():
        single = single.union(found.where("_rows > 1").dropDuplicates(["_row_key"]))
    again = F.explode(F.sequence(F.lit(1), taken)).alias("_copy")
    return single.where(taken > 0).select(*[F.col(f"`{c}`") for c in docs.columns], again).drop("_copy")
