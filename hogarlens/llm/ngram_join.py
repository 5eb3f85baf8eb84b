"""Near-duplicate documents by an exact Jaccard join on word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hogarlens.llm.components import components
from hogarlens.llm.tables import repeat_rows, small, text_batches, text_key, written
from hogarlens.llm.words import hashed_words, mixed, whole, windows

N = 5  # words in a shingle
PERCENT = 80  # least similarity, in per cent of the union

COUNTED = 1 << 22  # shingles that a task holds at a time to find those that repeat
COMMON_LEAST = 32  # a shingle counted this often is common ...
COMMON_MOST = 1 << 20  # ... but only this many of the most frequent are treated so
SMALL_TILE = 64  # members of a tile whose pairs are listed; larger tiles are compared as bit matrices ...
TILE_ROWS = 1024  # ... in blocks of about this many members
FILTER_BITS = 1 << 23  # of the filter that skips texts which no open pair needs

_SETS = "doc_id long, row_key long, n_shingles long, set_id long, tokens array<long>, bits binary"


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, words, firsts in hashed_words(column, lower=True):
        hashes, offsets = windows(words, firsts, N)
        for i in range(len(firsts) - 1):
            own = hashes[offsets[i]:offsets[i + 1]]
            if not len(own) and firsts[i + 1] > firsts[i]:
                own = whole(words, firsts[i:i + 1], firsts[i + 1:i + 2])
            yield np.unique(own)


def _repeated(found: np.ndarray) -> pa.RecordBatch:
    """The hashes that ``found`` holds more than once, with their counts; sorts ``found`` in place."""
    found.sort()
    same = np.concatenate(([False], found[1:] == found[:-1], [False]))
    first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
    return pa.RecordBatch.from_arrays([found[first].view(np.int64), last - first + 1], ["token", "n"])


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that repeat among ``COUNTED`` consecutive ones, with their counts there."""
    held, n = np.empty(COUNTED, np.uint64), 0
    for batch in batches:
        for _, words, firsts in hashed_words(batch.column(0), lower=True):
            found = windows(words, firsts, N)[0]
            while len(found):
                part, found = np.split(found, [COUNTED - n])
                held[n:n + len(part)] = part
                n += len(part)
                if n == COUNTED:
                    yield _repeated(held)
                    n = 0
    yield _repeated(held[:n])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent shingles, at most ``COMMON_MOST``.

    They only decide in which order a text's shingles are looked at, so that passages which many
    documents share rarely make two documents candidates. The result of the join does not depend
    on this list.
    """
    counts = written(docs.select("text").mapInArrow(_count_common, "token long, n long")
                     .groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_LEAST), "common")
    least, total = COMMON_LEAST, 0
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    for level, n in sizes:  # one row for each power of two
        total += n
        if total > COMMON_MOST:
            least = 2 ** (level + 1)
            break
    found = counts.where(F.col("n") >= least).select("token").toArrow()["token"].to_numpy()
    return np.sort(found.view(np.uint64))


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of at least four bits per token; its width is a power of two, so it can be folded."""
    width = max(64, 1 << (4 * len(tokens) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(tokens & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def _make_sets(common: np.ndarray) -> Callable:
    """Reads (doc_id, row_key, text) and gives each document's set: size, identity, prefix, bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bitmaps, prefixes = [], [], [], []
            for tokens in _shingles(batch.column("text")):
                n = len(tokens)
                sizes.append(n)
                if not n:
                    ids.append(None), bitmaps.append(None), prefixes.append(tokens)
                    continue
                ids.append(int(mixed(mixed(tokens).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]))
                bitmaps.append(_bitmap(tokens).tobytes())
                # Two sets this similar share one of their first n - ceil(0.8 n) + 1 members in any common order.
                first = n - -(-PERCENT * n // 100) + 1
                if len(common):
                    at = np.searchsorted(common, tokens)
                    known = common[np.minimum(at, len(common) - 1)] == tokens
                    tokens = np.concatenate([tokens[~known], tokens[known]])
                prefixes.append(tokens[:first])
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(bitmaps, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_id", "tokens", "bits"])
    return run


def _may_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose bitmaps leave room for the overlap they need."""
    for batch in batches:
        keep = []
        columns = [batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b")]
        for n_a, n_b, a, b in zip(*columns):
            a, b = _folded([a, b])
            most = min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))
            keep.append(100 * most >= PERCENT * (n_a + n_b - most))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _folded(bitmaps: list[bytes]) -> np.ndarray:
    """The bitmaps as rows of 64-bit words, all folded to the width of the narrowest."""
    width = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8), axis=0) for b in bitmaps])


def _compare_tile(tile: pa.Table) -> pa.Table:
    """All pairs between two blocks of a tile that may be similar and aren't connected yet.

    Pairs of two members of the smaller band are left to the tile of that band.
    """
    ids, component, n, own, block = (tile[c].to_numpy() for c in ("set_id", "component", "n", "own", "block"))
    bits = _folded(tile["bits"].to_pylist())
    set_bits = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    one = np.flatnonzero(block == block.min())
    other = one if block.min() == block.max() else np.flatnonzero(block != block.min())
    if not len(other):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    common = np.zeros((len(one), len(other)), np.int64)
    for a, b in zip(bits[one].T, bits[other].T):
        common += np.bitwise_count(a[:, None] & b)
    spare = n - set_bits  # members beyond one for each bit may be shared unseen
    most = common + np.minimum(spare[one][:, None], spare[other])
    keep = (100 + PERCENT) * most >= PERCENT * (n[one][:, None] + n[other])
    keep &= (component[one][:, None] != component[other]) & (own[one][:, None] | own[other])
    i, j = np.nonzero(keep)
    a, b = ids[one[i]], ids[other[j]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _needed_sets(needed: np.ndarray) -> Callable:
    """Reads (set texts) and gives the sorted shingles of those whose set may be needed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.array(batch.column("slot").to_numpy(zero_copy_only=False), np.int64)
            batch = batch.filter(pa.array((needed[keep >> 3] >> (keep & 7).astype(np.uint8) & 1).astype(bool)))
            sets = [tokens.tobytes() for tokens in _shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(sets, pa.binary())],
                                             ["row_key", "members"])
    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sorted sets really are similar."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("members_a").to_pylist(), batch.column("members_b").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            at = np.searchsorted(a, b)
            both = np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b)
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, owners: DataFrame, keyed: DataFrame) -> DataFrame:
    """The pairs of sets (a, b) that are similar: by bitmaps first, then by exact intersection."""
    def side(name: str, table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    sized = owners.select("set_id", F.col("n_shingles").alias("n"), "bits")
    open_pairs = written(pairs.join(side("a", sized, "n", "bits"), "a").join(side("b", sized, "n", "bits"), "b")
                         .mapInArrow(_may_overlap, "a long, b long"), "open-pairs")
    ends = open_pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = written(ends.join(owners.select("set_id", "row_key"), "set_id"), "open-sets")

    slot = F.pmod("row_key", F.lit(FILTER_BITS))
    needed = np.zeros(FILTER_BITS // 8, np.uint8)
    found = wanted.groupBy(F.shiftright(slot, 3).alias("byte")).agg(  # at most a row per byte of the filter
        F.bit_or(F.expr(f"shiftleft(1, int(pmod(row_key, {FILTER_BITS}) & 7))")).alias("bits")).toArrow()
    needed[found["byte"].to_numpy()] = found["bits"].to_numpy()
    members = (keyed.select("row_key", slot.alias("slot"), "text")
               .mapInArrow(_needed_sets(needed), "row_key long, members binary")
               .join(wanted, "row_key").dropDuplicates(["set_id"]).select("set_id", "members"))
    members = written(members, "open-members")
    return written(open_pairs.join(side("a", members, "members"), "a").join(side("b", members, "members"), "b")
                   .mapInArrow(_similar, "a long, b long"), "similar-pairs")


def _in_both_bands(members: DataFrame) -> DataFrame:
    """Every member once in the tile of its own band and once, as the smaller side, in the next."""
    return members.withColumn("to", F.explode(F.array("band", F.col("band") + 1))).withColumn(
        "own", F.col("to") == F.col("band"))


def _pairs_in_small(members: DataFrame) -> DataFrame:
    """Unconnected pairs (a, b) of tiles with few members: no more for a member than a tile has."""
    left = _in_both_bands(members).select(
        "token", F.col("to").alias("band"), F.col("n").alias("n_a"), F.col("at").alias("at_a"),
        F.col("set_id").alias("a"), F.col("component").alias("component_a"))
    # A pair is similar if it shares PERCENT / (100 + PERCENT) of both sizes; no more than what follows
    # the first common shingle can be shared, so other pairs need not meet here.
    needed = f"{PERCENT} * (n + n_a) <= {100 + PERCENT}"
    return (members.join(left, ["token", "band"])
            .where("component != component_a and (n_a < n or n_a = n and a < set_id)")
            .where(f"{needed} * (n - at) and {needed} * (n_a - at_a)")
            .select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")))


def _pairs_in_large(members: DataFrame, owners: DataFrame) -> DataFrame:
    """Unconnected pairs (a, b) of tiles with many members that their bitmaps don't rule out.

    A tile is cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    blocks = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    spread = (_in_both_bands(members.join(owners.select("set_id", "bits"), "set_id"))
              .withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return spread.select("token", "to", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "set_id", "component", "n", "own", "block", "bits").groupBy(
        "token", "to", "i", "j").applyInArrow(_compare_tile, "a long, b long")


def near_duplicate_sets(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id, row_key, n_shingles, set_id, component``.

    ``row_key`` hashes id and text, ``set_id`` names the document's set of shingles (null if it has
    none) and ``component`` the sets reachable by links, by the smallest ``set_id``.

    The join is exact. Similar sets must share one of the shingles that each lists first; only
    documents that meet in such a shingle, within a band of sizes, form a tile. Their bitmaps bound
    the overlap from above, and pairs that may still reach the threshold intersect their sorted
    sets. Copies of one set count once. Neighbours in a tile are compared first; what they connect is
    not compared again, so a group of near copies costs about as many comparisons as it has members.
    """
    keyed = docs.select("doc_id", text_key().alias("row_key"), "text")
    sets = written(keyed.mapInArrow(_make_sets(common_shingles(docs)), _SETS), "shingle-sets")
    first = F.min(F.struct("row_key", "n_shingles", "bits")).alias("owner")
    owners = written(sets.where("set_id is not null").groupBy("set_id").agg(first).select("set_id", "owner.*"), "set-owners")

    by_token = Window.partitionBy("token").orderBy("set_id")
    another = [F.coalesce(f("set_id").over(by_token) != F.col("set_id"), F.lit(False)) for f in (F.lag, F.lead)]
    band = F.floor(F.log("n") / float(np.log(100 / PERCENT)) + 1e-9)
    met = written(sets.select(F.posexplode("tokens").alias("at", "token"), F.col("n_shingles").alias("n"), "set_id")
                  .withColumn("shared", another[0] | another[1]).where("shared")
                  .select("token", band.alias("band"), "n", "at", "set_id").distinct(), "shared-shingles")

    # First each member of a tile is compared with its centre: the one that meets most others over all
    # tiles, which in a group of near copies is the least edited.
    crowd = met.groupBy("token").agg(F.count("*").alias("members"))
    meets = met.join(crowd, "token").groupBy("set_id").agg(F.sum("members").alias("meets"))
    centre = (met.join(meets, "set_id").groupBy("token", "band")
              .agg(F.min(F.struct(-F.col("meets"), F.col("set_id"))).alias("centre")).select("token", "band", "centre.set_id"))
    near = (met.join(centre.withColumnRenamed("set_id", "centre"), ["token", "band"]).where("centre != set_id")
            .select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct())
    links = _links(written(near, "near-pairs"), owners, keyed)

    # ... then members that are not connected yet with each other, and with the next smaller band.
    rest = (met.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    several = (rest.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("members")).where("low < high"))
    rest = written(rest.join(several.select("token", "members"), "token"), "open-tiles")
    pairs = _pairs_in_small(rest.where(f"members <= {SMALL_TILE}")).union(
        _pairs_in_large(rest.where(f"members > {SMALL_TILE}"), owners)).distinct()
    more = _links(written(pairs, "far-pairs"), owners, keyed)
    named = components(links.union(more))
    return sets.select("doc_id", "row_key", "n_shingles", "set_id").join(
        small(written(named.withColumnRenamed("node", "set_id"), "components")), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when their sets of 5-word shingles (A-Z in lower case) share at least 80% of their
    union; ``component_id`` is the smallest id reachable by links. A text of fewer than five words
    is one shingle. Texts without words (null, empty, white space) link with nothing. Repeated rows
    and ids are kept and link like others; null ids never name a component with other ids. An empty
    table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with text_batches(docs.sparkSession):
        found = written(near_duplicate_sets(docs), "near-duplicates")
    # Documents without others in their component name it themselves.
    lowest = found.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return found.join(small(written(lowest, "component-ids")), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Texts without words stay; see :func:`similar_documents` for other odd rows.
    """
    with text_batches(docs.sparkSession):
        found = written(near_duplicate_sets(docs), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key")))
    groups = found.where("component is not null").groupBy("component").agg(
        first.alias("first"), F.count("*").alias("rows")).where("rows > 1").select("component", F.col("first.row_key").alias("kept"))
    listed = found.join(small(written(groups, "similar-groups")), "component").groupBy("row_key").agg(
        F.max((F.col("row_key") == F.col("kept")).cast("int")).alias("copies"), F.count("*").alias("rows"))
    return repeat_rows(docs, listed.where("copies != 1 or rows > 1"), text_key())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of every document in the folder."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
