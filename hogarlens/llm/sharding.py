"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hogarlens.llm.tables import in_order, slice_offsets, written

SHARDS = 8


def byte_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Cut the documents, in order of their ids, into ``shards`` shards of near-equal size.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row. ``size`` is
    the text's UTF-8 length plus 1. A document goes to the shard that holds the middle of its
    bytes, so each cut lies within half a document of its target. ``slot`` counts from 0 in each
    shard. ``law`` is ``bytes`` and ``grown_shard`` null: another number of shards moves the cuts.

    Only ids, sizes and checksums are sorted. Sums are taken within each slice of the global order
    and shifted by the totals of the slices before it, so no task sees more than one slice.

    Null texts have size 1 and the checksum of the empty text. Null ids come last; rows with the
    same id stay next to each other. Fewer documents than shards leave some shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = written(docs.select("doc_id",
                                (F.octet_length(text).cast("long") + 1).alias("size"),
                                F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "text-sizes")
    ordered = in_order(sizes, [F.col("doc_id").asc_nulls_last(), F.col("text_crc32"), F.col("size")],
                       "byte-shards")
    offsets = slice_offsets(ordered, {"bytes_before": F.col("size"), "rows_before": F.lit(1)})
    total = ordered.agg(F.sum("size")).first()[0] or 1

    earlier = Window.partitionBy("_slice").orderBy("_index").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bytes_before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = (ordered.join(F.broadcast(offsets), "_slice")  # a row per slice
              .withColumn("start", start)
              .withColumn("shard", F.expr(f"int((2 * start + size) * {int(shards)} div (2 * {total}))"))
              .withColumn("position", F.col("rows_before") + F.col("_index")))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # a row per shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("position") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-balanced shards of every document in the folder."""
    return byte_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
