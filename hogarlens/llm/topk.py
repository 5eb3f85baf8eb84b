"""Exact top-k search by inner product, with score bounds that skip most of the work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hogarlens.llm.tables import written

K = 5
SCALE = 256  # components are floor(SCALE * x)
QUERY_STEP = 50  # vectors whose id is divisible by this are queries
SHARD, BLOCK = 1 << 14, 1 << 15  # candidates in a shard, queries in a block
_STRIPE = 1 << 11  # candidates scored at a time


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, terms``: one vector of whole numbers per id, without null or non-finite ones.

    Of several vectors with one id the smallest in array order counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("terms"))
            .groupBy("vec_id").agg(F.min("terms").alias("terms")))


def _postings(table: pa.Table, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and a row of weights per term; a vector without a term weighs 0 there."""
    table = table.sort_by("vec_id").combine_chunks()
    lengths = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = np.zeros((n_terms, len(lengths)), np.int64)
    weights[terms, rows] = table["terms"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), weights


def best(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one shard; ties go to the smaller id.

    ``low`` and ``high`` are each term's least and greatest weight in the shard, and so bound what it
    can add to a score. Terms are taken by falling bound. Those that can't lift a candidate over the
    k-th score by themselves are non-essential: they are probed only for candidates that the
    essential terms leave in the running.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-bounds, kind="stable")
    after = np.concatenate((np.cumsum(bounds[order][::-1])[::-1], [0]))  # the most that terms from here on add
    top_ids, top = np.zeros(0, np.int64), np.zeros(0, postings.dtype)
    for start in range(0, len(ids), _STRIPE):
        stripe = slice(start, start + _STRIPE)
        if len(top) < k:
            left = np.arange(len(ids))[stripe]
            scores = query @ postings[:, stripe]
        else:
            least = top[-1]
            # The shortest head of the order whose tail can't exceed the k-th score.
            at = max(1, int(np.argmax(after <= max(least, 0))))
            scores = query[order[:at]] @ postings[order[:at], stripe]
            left = np.flatnonzero(scores + after[at] > least)
            scores, left = scores[left], left + start
            while at < len(order) and len(left):
                to = min(len(order), at + 8)
                terms = order[at:to]
                scores = scores + query[terms] @ postings[np.ix_(terms, left)]
                at = to
                keep = scores + after[at] > least
                scores, left = scores[keep], left[keep]
        found = np.concatenate((top_ids, ids[left]))
        scores = np.concatenate((top, scores))
        scores, found = scores[found != own], found[found != own]
        first = np.lexsort((found, -scores))[:k]
        top_ids, top = found[first], scores[first]
    return top_ids, top


def _search(k: int) -> Callable:
    """Searches one shard for one block of queries."""
    def run(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy().astype(bool)
        n_terms = max(tile["terms"].combine_chunks().value_lengths().to_pylist(), default=0)
        queries, wanted = _postings(tile.filter(pa.array(is_query)), n_terms)
        ids, postings = _postings(tile.filter(pa.array(~is_query)), n_terms)
        out = []
        if len(ids) and len(queries) and n_terms:
            # Floating point is exact, and faster, as long as sums stay below 2**53.
            most = float(np.abs(wanted).max()) * float(np.abs(postings).max()) * n_terms
            if most < 2**53:
                wanted, postings = wanted.astype(float), postings.astype(float)
            low, high = postings.min(axis=1), postings.max(axis=1)
            for i, own in enumerate(queries.tolist()):
                found, scores = best(np.ascontiguousarray(wanted[:, i]), own, ids, postings, low, high, k)
                out += [(own, v, int(s)) for v, s in zip(found.tolist(), scores.tolist())]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: str = f"vec_id % {QUERY_STEP} = 0", k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of every query, exactly.

    ``vectors`` has ``vec_id, embedding``; rows for which ``is_query`` holds are the queries. A score
    is the inner product of the vectors' whole-number parts; ties go to the smaller id.

    A vector is read as a document whose terms are its components. Candidates are dealt to shards and
    queries to blocks of bounded size; every shard meets every block in one task, which returns its
    ``k`` best for each query, and the shards' lists are merged.

    Null vectors and those with null or non-finite components take no part, nor do null ids. Rows
    with the same id count once (see :func:`integer_vectors`). Vectors of different lengths meet in
    the components that both have. Without queries or candidates the result is empty.
    """
    points = written(integer_vectors(vectors), "integer-vectors")
    shards = points.count() // SHARD + 1
    blocks = points.where(is_query).count() // BLOCK + 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    candidates = points.select("vec_id", "terms", F.lit(False).alias("is_query"), dealt(shards).alias("shard"),
                               F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = points.where(is_query).select("vec_id", "terms", F.lit(True).alias("is_query"),
                                            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                            dealt(blocks).alias("block"))
    found = candidates.union(queries).groupBy("shard", "block").applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every query vector in the folder."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
