"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import in_order, repeat_rows, slice_offsets, written

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating; null comes last
SHARE = 1.5  # words of the mix per word of the corpus
MOST_COPIES = 2  # a source's target stops at this multiple of its size
OFFSETS = 16  # random offsets drawn per source; the one that lands nearest the target is used


def n_words(text: Column) -> Column:
    """Number of words in the text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   share: float = SHARE, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target words per source: shares by weight, capped, the excess dealt out again by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = dict.fromkeys(names, 0.0)
    free, rest = set(names), share * sum(sizes.values())
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= most * sizes[s]}
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        rest = max(0.0, rest - sum(targets[s] for s in full))
        free -= full
    return targets


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, most: float = MOST_COPIES, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` is a document's length, by default the number of words in ``text``. A column ``row_key`` is
    passed on.

    Every document of a source is expected ``target / source_size`` times. Within a source, in
    order of size, these expectations are summed up from a random offset, and a document is taken
    once for each whole number that its part of the sum crosses. Neighbours in size are so taken
    evenly and the words of the mix come near the target, at most one document's size away for
    most sources.

    The sums need only a row's position, which is its index in a slice of the global order plus
    the rows before that slice. Per-source totals reach the driver; their number is that of the
    sources. The draw depends on ``seed`` and the rows alone, not on their partitions.

    Null texts have no words. Null sources form one source. Repeated rows count separately. A
    source without words has target 0 and nothing taken. An empty table gives an empty result.
    Other columns are ignored.
    """
    columns = ["doc_id", "source", *({"row_key"} & set(docs.columns))]
    sized = docs.select(*columns, (n_words(F.col("text")) if size is None else size).alias("size"))
    ordered = in_order(sized, [F.col("source").asc_nulls_last(), F.col("size"),
                               F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")], "mixing")
    totals = {r["source"]: r["size"] for r in ordered.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, share, most)

    spark = docs.sparkSession
    rates = spark.createDataFrame(
        [(s, totals[s], targets[s], targets[s] / totals[s] if totals[s] else 0.0) for s in totals],
        "source string, source_size long, target double, rate double")
    offsets = slice_offsets(ordered, {"rows_before": F.lit(1)})
    position = F.col("rows_before") + F.col("_index")
    firsts = (ordered.join(F.broadcast(offsets), "_slice").groupBy("source")
              .agg(F.min(position).alias("first")))

    def copies(draw: Column) -> Column:
        """Whole numbers crossed between the sums before and after the document."""
        u = (F.xxhash64(F.lit(seed), draw, "source") % (1 << 30) + (1 << 30)) / float(1 << 31)
        k = position - F.col("first")
        return F.floor((k + 1) * F.col("rate") + u) - F.floor(k * F.col("rate") + u)

    def look_up(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        """Add the columns of ``per_source``, a row per source, to ``rows``."""
        named = F.broadcast(per_source.withColumnRenamed("source", "_source"))
        return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    known = look_up(look_up(ordered.join(F.broadcast(offsets), "_slice"), rates), firsts)
    taken = known.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(copies(F.lit(i)) * F.col("size")).alias(f"taken_{i}") for i in range(OFFSETS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("off"),
                                             F.lit(i).alias("draw")) for i in range(OFFSETS)]))
    draws = taken.select("source", nearest["draw"].alias("draw"))
    return look_up(known, draws).select(*columns, "size", "source_size", "target",
                                        copies(F.col("draw")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns unchanged; see :func:`mix_sources`.

    Only ids, sources and sizes are sorted. Rows that are taken as often as most of their source need no
    entry in the list of copies.
    """
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    sizes = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("n_words"), key.alias("row_key")), "word-counts")
    mix = written(mix_sources(sizes, F.col("n_words")), "mix")
    often = {r["source"]: r["usual"] for r in mix.groupBy("source").agg(F.mode("copies", True).alias("usual")).collect()}
    usual = F.lit(often.get(None, 1))
    named = {s: n for s, n in often.items() if s is not None}
    if named:
        usual = F.coalesce(F.create_map(*[F.lit(v) for pair in named.items() for v in pair])[F.col("source")], usual)
    copies = mix.groupBy("row_key", "source").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    return repeat_rows(docs, copies.where((F.col("copies") != usual) | (F.col("rows") > 1)), key, usual)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document in the folder the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Words are counted first, so that the sort moves only ids, sources and sizes.
    counted = written(docs.select("doc_id", "source", n_words(F.col("text")).alias("n_words")), "word-counts")
    return mix_sources(counted, F.col("n_words")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
