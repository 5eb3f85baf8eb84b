"""Which tokens of two tokenizers cover the same bytes of each document, and how usual each pairing is."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.packing import byte_encoding
from hogarlens.llm.tables import written

PIECE_BPE = "piece_bpe_32k.model"  # tokenizer B; A is the byte-level one that packing uses
LONG = 1 << 18  # characters from which a document is aligned in several byte ranges
FAN_IN = 8  # neighbouring fragments composed at a time
SLICE = 1 << 22  # pairs of ids whose counts a task holds at a time
CACHED_WORDS = 500_000  # of each Python worker
TEXTS = 256  # whose new words are encoded together

_B_BITS = 15  # a pair of ids is a * 2^15 + b
# Both tokenizers begin a new token at white space that follows anything else. A last space stays with its
# word, because B doesn't encode an empty rest. (B has tokens that end with a carriage return.)
_BREAK = re.compile(r"(?<=\S)(?=[ \t\n].)", re.DOTALL)
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, keys binary, "
            "times binary")
_FRAGMENT = ("doc_id long, row long, place long, usable boolean, head binary, ends boolean, groups binary, n_a long, n_b long, "
             "n_groups long, keys binary, times binary, tail binary")

Token = tuple[int, int, int]  # tokenizer (0: A, 1: B), id, number of bytes


@dataclass
class Groups:
    """Closed groups in order, with their links as sorted pair keys and how often each occurs."""

    text: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    keys: np.ndarray = None
    times: np.ndarray = None

    @staticmethod
    def joined(parts: list[Groups]) -> Groups:
        parts = [p for p in parts if p.n_groups]
        keys, times = _added([p.keys for p in parts], [p.times for p in parts])
        return Groups(b";".join(p.text for p in parts), sum(p.n_a for p in parts), sum(p.n_b for p in parts),
                      sum(p.n_groups for p in parts), keys, times)


def _added(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their numbers."""
    found, at = np.unique(np.concatenate([np.zeros(0, np.uint32), *keys]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([np.zeros(0), *times]), len(found)).astype(np.int64)


@dataclass
class Fragment:
    """The alignment of a byte range of a document.

    ``head`` are the tokens up to the first place where both tokenizers end a token: they belong to a
    group that may have begun in the range before. ``groups`` are closed, and ``tail`` are the tokens
    after the last such place. Without such a place, ``groups`` is None and all tokens are in ``head``.
    """

    head: list[Token]
    groups: Groups | None
    tail: list[Token]

    def then(self, after: Fragment) -> Fragment:
        """The fragment of this range and the one after it. Any bracketing gives the same result."""
        if self.groups is None:
            return Fragment(self.head + after.head, after.groups, after.tail)
        between = self.tail + after.head
        if after.groups is None:
            return Fragment(self.head, self.groups, between)
        return Fragment(self.head, Groups.joined([self.groups, group(between), after.groups]), after.tail)

    def whole(self) -> Groups:
        """All groups of a document that begins and ends with this range."""
        return Groups.joined([group(self.head), self.groups or Groups(), group(self.tail)])


def group(tokens: list[Token]) -> Groups:
    """One group of the tokens; a pair of ids is linked where their bytes overlap."""
    if not tokens:
        return Groups()
    a, b = ([(i, n) for which, i, n in tokens if which == w] for w in (0, 1))
    keys, i, j, a_end, b_end = [], 0, 0, a[0][1] if a else 0, b[0][1] if b else 0
    while i < len(a) and j < len(b):
        keys.append(a[i][0] << _B_BITS | b[j][0])
        end = min(a_end, b_end)
        if a_end == end:
            i += 1
            a_end += a[i][1] if i < len(a) else 0
        if b_end == end:
            j += 1
            b_end += b[j][1] if j < len(b) else 0
    text = ",".join(str(i) for i, _ in a) + "|" + ",".join(str(i) for i, _ in b)
    found, times = np.unique(np.array(keys, np.uint32), return_counts=True)
    return Groups(text.encode(), len(a), len(b), 1, found, times)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]], a_at: int = 0, b_at: int = 0) -> Fragment:
    """The fragment of two streams of (id, bytes) that begin at the byte offsets ``a_at`` and ``b_at``."""
    closed, now, i, j = [], [], 0, 0
    while i < len(a) or j < len(b):
        if j == len(b) or (i < len(a) and a_at + a[i][1] <= b_at + b[j][1]):
            now.append((0, *a[i]))
            a_at, i = a_at + a[i][1], i + 1
        else:
            now.append((1, *b[j]))
            b_at, j = b_at + b[j][1], j + 1
        if a_at == b_at:
            closed.append(now)
            now = []
    if not closed:
        return Fragment(now, None, [])
    return Fragment(closed[0], Groups.joined([group(g) for g in closed[1:]]), now)


class Aligner(dict):
    """Aligns texts word by word; remembers the groups of words.

    For each word: the text of its groups, the numbers of A and B tokens and of groups, and a key for each link;
    None if B changes its bytes.
    """

    def __init__(self, tokenizer_dir: str):
        import sentencepiece
        super().__init__()
        encoding = byte_encoding(tokenizer_dir, {})
        self._a = encoding.encode_ordinary
        self._a_sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_BPE))
        self._b = model.encode
        self._b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        ids = range(max(len(self._a_sizes), len(self._b_sizes)))
        self._names = [f"{i}{mark}".encode() for i in ids for mark in ",|;"]
        self._name_sizes = np.array(list(map(len, self._names)))
        self._long = {}  # words of the texts at hand that are too long to remember

    def learn(self, texts: list[list[str]]) -> None:
        """Align the new words of some texts together, which is much faster than one by one."""
        # White space at the end of a word could join that of the next one.
        words = [w for w in set().union(*texts) if w not in self and not w[-1].isspace()]
        if len(self) + len(words) > CACHED_WORDS:
            self.clear()
            words = [w for w in set().union(*texts) if not w[-1].isspace()]
        self._long = {}
        for word, found in self._aligned(words, self._pieces(words)):
            (self if len(word) <= 64 else self._long)[word] = found

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """B's ids of words that begin at a break. B puts a space in front; before other white space it is a token."""
        found = self._b([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [ids if w[0] == " " else ids[1:] for w, ids in zip(words, found)]

    def _same_bytes(self, word: str, b: list[int]) -> bool:
        return b"".join([self._b_bytes[i] for i in b]) == word.encode()

    def ids(self, part: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers for a part that begins at a break; None if B changes its bytes."""
        b, = self._pieces([part])
        return (self._a(part), b) if self._same_bytes(part, b) else None

    def __missing__(self, word: str) -> tuple | None:
        if word not in self._long:
            (_, found), = self._aligned([word], self._pieces([word]))
            return found
        return self._long[word]

    def _aligned(self, words: list[str], pieces: list[list[int]]) -> Iterator[tuple[str, tuple | None]]:
        """The words with their groups. They are aligned as one text, in which each ends a group."""
        usable = [self._same_bytes(w, b) for w, b in zip(words, pieces)]
        yield from ((w, None) for w, ok in zip(words, usable) if not ok)
        words = list(compress(words, usable))
        if not words:
            return
        a = np.array(self._a("".join(words)))
        b = np.array(list(chain.from_iterable(compress(pieces, usable))))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        word_ends = np.cumsum([len(w.encode()) for w in words])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)  # tokens that end a group
        group_ends = a_ends[a_last]
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)

        # Between two neighbouring ends of either tokenizer lies the overlap of one pair of tokens.
        ends = np.union1d(a_ends, b_ends)
        keys = (a[np.searchsorted(a_ends, ends)] << _B_BITS | b[np.searchsorted(b_ends, ends)]).astype(np.uint32).tobytes()

        # The text lists the A tokens of a group before its B tokens.
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 3 * a + a_last
        names[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 3 * b + 2 * b_last
        text = b"".join([self._names[i] for i in names.tolist()])
        text_ends = np.cumsum(self._name_sizes[names])

        n_a, n_b, n_groups, n_links = (np.searchsorted(e, word_ends, "right") for e in (a_ends, b_ends, group_ends, ends))
        stops = [text_ends[n_a + n_b - 1], 4 * n_links]
        text_from, keys_from = ([0, *stop[:-1].tolist()] for stop in stops)
        counts = (np.diff(n, prepend=0).tolist() for n in (n_a, n_b, n_groups))
        for word, i, j, k, m, *numbers in zip(words, text_from, stops[0].tolist(), keys_from, stops[1].tolist(), *counts):
            yield word, (text[i:j - 1], *numbers, keys[k:m])

    def groups(self, words: list[str]) -> Groups | None:
        """The groups of consecutive words; None if B changes the bytes of one."""
        found = [self[w] for w in words]
        if None in found:
            return None
        if not found:
            return Groups.joined([])
        text, n_a, n_b, n_groups, keys = zip(*found)
        keys, times = np.unique(np.frombuffer(b"".join(keys), np.uint32), return_counts=True)
        return Groups(b";".join(text), sum(n_a), sum(n_b), sum(n_groups), keys, times)

    def fragment(self, part: str) -> Fragment | None:
        """The fragment of a byte range that begins at a break of the text."""
        first, *words = _BREAK.split(part)
        ids, rest = self.ids(first), self.groups(words)
        if ids is None or rest is None:
            return None
        tokens = [[(i, int(sizes[i])) for i in own] for own, sizes in zip(ids, (self._a_sizes, self._b_sizes))]
        return fragment(*tokens).then(Fragment([], rest, []))


@cache
def aligner_of(tokenizer_dir: str) -> Aligner:
    """One for each Python worker, whatever number of tasks it runs."""
    return Aligner(tokenizer_dir)


def _aligned_row(doc_id: int | None, g: Groups | None) -> tuple:
    if g is None or not g.n_groups:
        return doc_id, 0, 0, 0, 0, "", b"", b""
    return (doc_id, g.n_a, g.n_b, g.n_groups, int(g.times.sum()), hashlib.sha256(g.text).hexdigest(),
            g.keys.tobytes(), g.times.astype(np.uint32).tobytes())


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _align(tokenizer_dir: str) -> Callable:
    """Aligns whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(tokenizer_dir)
        for part in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            texts = [_BREAK.split(" " + t) if t else [] for t in part.column("text").to_pylist()]
            aligner.learn(texts)
            yield _batch([_aligned_row(i, aligner.groups(words))
                          for i, words in zip(part.column("doc_id").to_pylist(), texts)], _ALIGNED)
    return run


# -- very long documents ------------------------------------------------------------------------

def _ranges(size: int) -> Callable:
    """Cuts each text at the first break after every ``size`` characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, start, place = " " + text, 0, 0
                while start < len(text):
                    found = _BREAK.search(text, start + size)
                    stop = found.start() if found else len(text)
                    yield _batch([(doc_id, row, place, text[start:stop])], "doc_id long, row long, place long, text string")
                    start, place = stop, place + 1
                row += 1
    return run


def _packed(doc_id: int | None, row: int, place: int, f: Fragment | None) -> tuple:
    if f is None:
        return doc_id, row, place, False, b"", False, b"", 0, 0, 0, b"", b"", b""
    g = f.groups or Groups.joined([])
    return (doc_id, row, place, True, np.array(f.head, np.int64).tobytes(), f.groups is not None, g.text, g.n_a, g.n_b,
            g.n_groups, g.keys.tobytes(), g.times.astype(np.int64).tobytes(), np.array(f.tail, np.int64).tobytes())


def _unpacked(r: dict) -> Fragment | None:
    if not r["usable"]:
        return None
    head, tail = ([tuple(t) for t in np.frombuffer(r[c], np.int64).reshape(-1, 3).tolist()] for c in ("head", "tail"))
    return Fragment(head, Groups(r["groups"], r["n_a"], r["n_b"], r["n_groups"], np.frombuffer(r["keys"], np.uint32),
                                 np.frombuffer(r["times"], np.int64)) if r["ends"] else None, tail)


def _fragments(tokenizer_dir: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(tokenizer_dir)
        for batch in batches:
            for r in batch.to_pylist():
                yield _batch([_packed(r["doc_id"], r["row"], r["place"], aligner.fragment(r["text"]))], _FRAGMENT)
    return run


def _composed(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one document as one."""
    rows = table.sort_by("place").to_pylist()
    parts = [_unpacked(r) for r in rows]
    whole = None
    if None not in parts:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.then(part)
    return pa.Table.from_batches([_batch([_packed(rows[0]["doc_id"], rows[0]["row"], rows[0]["place"] // FAN_IN, whole)],
                                         _FRAGMENT)])


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = ((r["doc_id"], _unpacked(r)) for r in batch.to_pylist())
        yield _batch([_aligned_row(i, f and f.whole()) for i, f in parts], _ALIGNED)


def _aligned_in_ranges(docs: DataFrame, tokenizer_dir: str, size: int) -> DataFrame:
    """Align long texts: every range in a task of its own, then neighbours composed in a tree."""
    ranges = written(docs.mapInArrow(_ranges(size), "doc_id long, row long, place long, text string"), "text-ranges")
    last = ranges.agg(F.max("place")).first()[0] or 0
    parts = ranges.repartition("row", "place").mapInArrow(_fragments(tokenizer_dir), _FRAGMENT)
    while last > 0:
        parts = written(parts, "fragments").groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInArrow(_composed, _FRAGMENT)
        last //= FAN_IN
    return parts.mapInArrow(_closed, _ALIGNED)


# -- corpus-wide counts ----------------------------------------------------------------------------

def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the partition each pair is linked; passed on whenever there are many."""
    keys, n = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        own = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.uint32)
        keys, n = _added([keys, own], [n, np.ones(len(own))])
        if len(keys) > SLICE:
            yield _batch_of_counts(keys, n)
            keys, n = keys[:0], n[:0]
    yield _batch_of_counts(keys, n)


def _batch_of_counts(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["key", "n"])


def _look_up(keys: np.ndarray, n: np.ndarray, best: np.ndarray) -> Callable:
    """Adds the counts of the known pairs to each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for own, times in zip(batch.column("keys").to_pylist(), batch.column("times").to_pylist()):
                own, times = np.frombuffer(own, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                at, times = at[known], times[known]
                sums.append((int(times[best[at]].sum()), int((times * n[at]).sum())))
            for i, name in enumerate(("n_best", "count_sum")):
                column = np.array([s[i] for s in sums], np.int64) + batch.column(name).to_numpy()
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(column))
            yield batch
    return run


def align_documents(docs: DataFrame, tokenizer_dir: str, long: int = LONG, slice_pairs: int = SLICE) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A is the byte-level tokenizer, given a space and the text; B the piece tokenizer, which adds that space
    itself. Bytes at which tokens of both end cut them into groups; an A and a B token are linked where
    their bytes overlap. A pair of ids counts once for each document that links it. ``n_best`` are the
    links whose pair is the most usual one of its A id (ties included), ``count_sum`` adds up the counts of
    all links. ``groups_sha256`` digests the groups as ``a1,a2|b1;a3|b2``.

    Texts of more than ``long`` characters are cut into ranges that are aligned in tasks of their own; see
    :class:`Fragment` for how these are put together. Counts are looked up for ``slice_pairs`` pairs at a
    time, so memory doesn't grow with the number of pairs.

    Null and empty texts, and those whose bytes B changes, have no tokens: zeros and an empty digest.
    Repeated rows and ids count each on their own. An empty table gives an empty result. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > long
    short = docs.where(~is_long).mapInArrow(_align(tokenizer_dir), _ALIGNED)
    found = written(short.union(_aligned_in_ranges(docs.where(is_long), tokenizer_dir, long)), "aligned")
    pairs = found.select("keys").mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = written(pairs.withColumn("a", F.shiftright("key", _B_BITS)), "pair-counts")
    most = pairs.groupBy("a").agg(F.max("n").alias("most"))
    pairs = pairs.join(most, "a").select("key", "n", (F.col("n") == F.col("most")).alias("best"))
    slices = -(-pairs.count() // slice_pairs)
    counted = found.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    schema = _ALIGNED + ", n_best long, count_sum long"
    for i in range(slices):
        known = pairs.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == i).toArrow().sort_by("key")
        counted = counted.mapInArrow(_look_up(known["key"].to_numpy().astype(np.uint32), known["n"].to_numpy(),
                                              known["best"].to_numpy()), schema)
        if i < slices - 1:
            counted = written(counted, "counted-pairs")
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of every document in the folder; the tokenizer folder is ``TOKENIZER_DIR``."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
