"""A hash tree over a table of documents, with a proof for every row."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import in_order, slice_offsets, written

HEIGHT = 8  # levels of a tree that are hashed at a time; a task holds 2^HEIGHT sibling nodes
_STEP = "struct<right:boolean,digest:binary>"
_NODES = f"tree long, level int, pos long, n long, digest string, steps array<{_STEP}>"
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*values: Column) -> Column:
    """Digest of the values of a row: ``-`` for null, else the number of bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hashed(level: int) -> Callable:
    """The nodes above runs of neighbours, with the step from each node to its parent.

    Reads the nodes of one ``level``, 2^HEIGHT of them in a row. A node without steps is the last one
    that its run leads to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            out, n, first = [], row["n"], row["block"] << HEIGHT
            digests = [d["digest"] for d in row["digests"]]
            for height in range(level, level + HEIGHT):
                if n == 1:
                    break
                for i, digest in enumerate(digests):
                    other = digests[i ^ 1] if i ^ 1 < len(digests) else None
                    step = {"right": i % 2 == 0, "digest": other and bytes.fromhex(other)}
                    out.append((row["tree"], height, first + i, n, digest, [step]))
                digests = [hashlib.sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
                n, first = -(-n // 2), first // 2
            else:
                height += 1
            out.append((row["tree"], height, first, n, digests[0], None))
            step = pa.list_(pa.struct([("right", pa.bool_()), ("digest", pa.binary())]))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), step)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["tree", "level", "pos", "n", "digest", "steps"])
    return run


def _nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots, with the step to their parent; and the roots."""
    todo, level, inner, roots = leaves.select("tree", "pos", "n", "digest"), 0, None, None
    while roots is None or not todo.isEmpty():
        runs = todo.groupBy("tree", "n", F.shiftright("pos", HEIGHT).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("pos", "digest"))).alias("digests"))
        found = written(runs.mapInArrow(_hashed(level), _NODES), "hash-tree")
        own, tops = found.where("steps is not null"), found.where("steps is null")
        inner = own if inner is None else inner.union(own)
        done = tops.where("n = 1").select("tree", F.col("digest").alias("root"))
        roots = done if roots is None else roots.union(done)
        todo, level = tops.where("n > 1"), level + HEIGHT
    return inner.select("tree", "level", "pos", "steps"), roots


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with a ``proof``, and the ``root`` of each tree.

    ``leaves`` has ``tree, pos, n, digest``: the tree of a leaf, its place there from 0, and the tree's number
    of leaves. A proof holds a step for each level: the sibling's digest (null if there is none) and whether
    the sibling stands to the right.

    Every node points to an ancestor and holds the steps up to it. Joining a table of nodes with itself
    doubles the distance. Only nodes on every second, fourth, eighth ... level are needed next, so the tables
    shrink faster than the steps grow; leaves jump along in the same rounds.
    """
    inner, roots = _nodes(leaves)
    own = inner.where("level = 0").select("tree", "pos", F.col("steps").alias("proof"))
    proved = leaves.join(own, ["tree", "pos"], "left").withColumn("proof", F.coalesce("proof", F.array().cast(f"array<{_STEP}>")))
    most = leaves.agg(F.max("n")).first()[0] or 0
    jumps, distance = inner.where("level > 0"), 1

    def jump(rows: DataFrame, steps: str, level: Column) -> DataFrame:
        """Append the steps of the ancestor that each row points to, if there is one below the root."""
        ancestors = jumps.select("tree", F.col("level").alias("_level"), F.col("pos").alias("_pos"), F.col("steps").alias("_more"))
        at = rows.withColumns({"_level": level + distance, "_pos": F.shiftright("pos", distance)})
        return (at.join(ancestors, ["tree", "_level", "_pos"], "left")
                .withColumn(steps, F.when(F.col("_more").isNull(), F.col(steps)).otherwise(F.concat(steps, "_more")))
                .drop("_level", "_pos", "_more"))

    while 1 << distance < most:
        proved = jump(proved, "proof", F.lit(0))
        jumps = written(jump(jumps.where(F.col("level") % (2 * distance) == 0), "steps", F.col("level"))
                        .select("tree", "level", "pos", "steps"), "ancestors")
        distance *= 2
    return proved, roots


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    def up(below: Column, step: Column) -> Column:
        other = F.coalesce(F.lower(F.hex(step["digest"])), F.lit(""))
        return F.sha2(F.when(step["right"], F.concat(below, other)).otherwise(F.concat(other, below)), 256)
    return F.aggregate(proof, digest, up)


def manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    A leaf digests ``doc_id, source, lang, n_chars`` and ``text``. The leaves of each ``lang`` form a tree in the
    order of their ids, and the trees' roots another one in the order of the languages (null first); every
    two neighbours are hashed into their parent, a last odd one by itself. ``proof_sha256`` digests the
    siblings from the leaf to the root. ``folded_root`` is worked out again from the row and its proof. Where
    ``tampered`` holds, the row is read with one more in ``n_chars``, which its proof must show.

    Repeated rows are leaves of their own; rows with one id stand in the order of their digests. Null ids
    come first. A null ``n_chars`` can't be tampered with. An empty table gives an empty result. Other
    columns are ignored.
    """
    changed = {c: F.col(c) for c in _FIELDS}
    changed["n_chars"] = F.col("n_chars").cast("decimal(38,0)") + 1
    altered = F.when(F.coalesce(tampered, F.lit(False)) & F.col("n_chars").isNotNull(), leaf(*changed.values())) \
        if tampered is not None else F.lit(None).cast("string")
    rows = docs.select("doc_id", "lang", leaf(*map(F.col, _FIELDS)).alias("digest"), altered.alias("altered"))
    ordered = in_order(rows, [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")], "leaves")
    placed = ordered.join(F.broadcast(slice_offsets(ordered, {"before": F.lit(1)})), "_slice").withColumn(
        "place", F.col("before") + F.col("_index"))
    # A tree is named by the place of its first leaf, so trees stand in the order of their languages.
    trees = written(placed.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("n")), "trees")
    named = trees.withColumnRenamed("lang", "_lang")
    leaves = placed.join(named, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("pos"), "n", "doc_id", "digest", "altered")
    proved, subroots = prove(written(leaves, "placed-leaves"))

    tops = in_order(subroots.select("tree", F.col("root").alias("digest")), [F.col("tree")], "subroots")
    tops = tops.join(F.broadcast(slice_offsets(tops, {"before": F.lit(1)})), "_slice")
    tops, roots = prove(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("before") + F.col("_index")).alias("pos"),
                                    F.lit(trees.count()).cast("long").alias("n"), "digest", F.col("tree").alias("below")))
    tops = tops.join(roots, "tree").select(F.col("below").alias("tree"), F.col("digest").alias("subroot"),
                                           F.col("proof").alias("top"), "root")
    siblings = F.transform(F.filter("steps", lambda s: s["digest"].isNotNull()), lambda s: F.lower(F.hex(s["digest"])))
    return (proved.join(tops, "tree").withColumn("steps", F.concat("proof", "top"))
            .withColumn("folded_root", folded(F.coalesce("altered", "digest"), F.col("steps")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the folder's documents, a seventh of them tampered with to show that this is found."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return manifest(spark.read.parquet(f"{data_dir}/documents.parquet"), seventh)
