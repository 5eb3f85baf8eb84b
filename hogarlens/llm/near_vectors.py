"""Nearest vectors by cosine, from products of small whole numbers with error bounds."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import written

K = 5
QUERY_STEP = 50  # vectors whose id is divisible by this are queries
SHARD, BLOCK = 1 << 14, 1 << 15  # candidates and queries that meet in one task
_STRIPE = 1 << 8  # queries whose products with a shard are held at once
_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without null and zero vectors and those with null or non-finite components.

    Of several vectors with one id the smallest in array order counts.
    """
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(plain, F.lit(False))
                          & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, the scale of each, and the length of what is lost."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, vector id, cosine) of each query's ``k`` nearest vectors of a shard, itself excepted.

    The product of the whole numbers is off by no more than the lost lengths allow. Pairs whose upper
    bound reaches the k-th best lower bound are computed from the original vectors.
    """
    # Single precision holds the sums exactly up to 2^24.
    exact = np.float32 if vectors.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    small, scale, lost = quantised(vectors)
    small = small.T.astype(exact)
    for i in range(0, len(own), _STRIPE):
        part, part_ids = queries[i:i + _STRIPE], own[i:i + _STRIPE]
        q, q_scale, q_lost = quantised(part)
        near = (q.astype(exact) @ small) * (q_scale[:, None] * scale)
        off = q_lost[:, None] + (1 + q_lost[:, None]) * lost + 1e-6
        low = np.where(part_ids[:, None] == ids, -np.inf, near - off)
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        row, column = np.nonzero((near + off >= least[:, None]) & (part_ids[:, None] != ids))
        scores = cosines(part[row], vectors[column])
        order = np.lexsort((ids[column], -scores, row))
        first = np.searchsorted(row[order], row[order])
        for at in order[np.arange(len(order)) - first < k].tolist():
            yield int(part_ids[row[at]]), int(ids[column[at]]), float(scores[at])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Vectors, brought near length 1 by a power of two so that squares neither overflow nor vanish, and ids."""
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]), table["vec_id"].to_numpy()


def _compare(k: int) -> Callable:
    """The best pairs of one shard of candidates and one block of queries."""
    def run(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].combine_chunks()
        queries, others = tile.filter(is_query), tile.filter(pc.invert(is_query))
        found = list(best(*_matrix(queries), *_matrix(others), k)) if len(queries) and len(others) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])
    return run


def _merge(k: int) -> Callable:
    """Keeps a heap of the ``k`` best of each query in the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for query, vector, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps[query]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vector))
        rows = [(query, rank, -vector, score) for query, heap in heaps.items()
                for rank, (score, vector) in enumerate(sorted(heap, reverse=True), start=1)]
        columns = zip(*rows) if rows else ([], [], [], [])
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["query_id", "rank", "vec_id", "score"])
    return run


def nearest_by_cosine(vectors: DataFrame, is_query: str = f"vec_id % {QUERY_STEP} = 0", k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of every query.

    ``vectors`` has ``vec_id, embedding``; rows for which ``is_query`` holds are the queries. Candidates are
    dealt to shards and queries to blocks of bounded size. Each shard meets each block in one task, as a
    product of small whole numbers whose error bounds leave only few pairs to be computed in
    full. No pair that could be among the nearest is dropped, so the result is exact. Ties go to the smaller id.

    Null and zero vectors and those with null or non-finite components take no part, nor do null ids. Rows
    with one id count once (see :func:`usable_vectors`). Only vectors of the same length are compared.
    Without queries or candidates the result is empty.
    """
    points = written(usable_vectors(vectors), "vectors")
    shards = points.count() // SHARD + 1
    blocks = points.where(is_query).count() // BLOCK + 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sides = points.select("*", F.lit(False).alias("is_query"), dealt(shards).alias("shard"), everywhere(blocks).alias("block")).union(
        points.where(is_query).select("*", F.lit(True).alias("is_query"), everywhere(shards).alias("shard"), dealt(blocks).alias("block")))
    found = sides.groupBy(F.size("embedding"), "shard", "block").applyInArrow(_compare(k), _FOUND)
    return found.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours by cosine of every query vector in the folder."""
    return nearest_by_cosine(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
