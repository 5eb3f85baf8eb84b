"""Removing long passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hogarlens.llm.words import hashed_words, mixed, windows

LEAST = 20  # words that make a repeated passage
GRAM = 8  # words of an anchor
FILTER_BITS = 1 << 27  # of the filter that skips passages without a shared anchor
_SPAN = LEAST - GRAM + 1  # grams in a window


def _anchors(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of ``LEAST`` words: its smallest gram. Also the texts' offsets."""
    grams, offsets = windows(words, firsts, GRAM)
    least, width = grams, 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    counts = np.maximum(np.diff(offsets) - _SPAN + 1, 0)
    own = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(own[-1]) + np.repeat(offsets[:-1] - own[:-1], counts)
    return least[at], own


def _rows(keys: np.ndarray, name: str, lists: list[np.ndarray]) -> pa.RecordBatch:
    """One row per entry of ``lists``, with the key of the list."""
    values = np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, [len(x) for x in lists])), pa.array(values)],
                                      ["doc", name])


def _seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document."""
    for batch in batches:
        keys = batch.column("doc").to_numpy()
        for at, words, firsts in hashed_words(batch.column("text")):
            found, own = _anchors(words, firsts)
            yield _rows(keys[at:at + len(own) - 1], "anchor",
                        [np.unique(found[a:b]) for a, b in zip(own[:-1], own[1:])])


def _extend(shared: np.ndarray) -> Callable:
    """The distinct windows of each document whose anchor may be shared (a bit set in ``shared``).

    Where documents of one batch hold the same window, all but the first are ``settled``: they are
    known to repeat it, and get a ``place`` of their own. Elsewhere a window meets its equals in one
    ``place``, at most once for each batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy()
            docs, passages = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for at, words, firsts in hashed_words(batch.column("text")):
                found, own = _anchors(words, firsts)
                hashes, _ = windows(words, firsts, LEAST)
                slot = found & np.uint64(FILTER_BITS - 1)
                keep = (shared[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for i, (a, b) in enumerate(zip(own[:-1], own[1:])):
                    passages.append(np.unique(hashes[a:b][keep[a:b]]))
                    docs.append(np.full(len(passages[-1]), keys[at + i]))
            doc, passage = np.concatenate(docs), np.concatenate(passages)
            order = np.lexsort((doc, passage))
            doc, passage = doc[order], passage[order]
            first = np.concatenate(([0], np.flatnonzero(passage[1:] != passage[:-1]) + 1))[:len(doc)]
            settled = doc > np.repeat(doc[first], np.diff(np.append(first, len(doc))))
            place = np.where(settled, mixed(passage ^ mixed(doc.view(np.uint64))), passage)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, passage.view(np.int64), place.view(np.int64), settled)],
                                             ["doc", "passage", "place", "settled"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of every window that is listed as repeated or starts earlier in the same text."""
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        column, repeated = batch.column("text"), batch.column("repeated")
        for at, words, firsts in hashed_words(column):
            hashes, own = windows(words, firsts, LEAST)
            for i in range(len(firsts) - 1):
                n, found = int(firsts[i + 1] - firsts[i]), hashes[own[i]:own[i + 1]]
                again = np.ones(len(found), bool)
                again[np.unique(found, return_index=True)[1]] = False
                if repeated[at + i].is_valid:
                    again |= np.isin(found, repeated[at + i].values.to_numpy().view(np.uint64))
                split = (column[at + i].as_py() or "").encode().split()
                gone = 0
                if again.any():
                    edge = np.zeros(n + 1, np.int64)
                    edge[:len(again)] += again
                    edge[LEAST:LEAST + len(again)] -= again
                    keep = np.cumsum(edge[:n]) == 0
                    gone = n - int(keep.sum())
                    split = compress(split, keep.tolist())
                texts.append(b" ".join(split))
                n_words.append(n)
                n_removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each text without passages that occur earlier.

    A passage is 20 or more words in a row; it is removed where the same words also start earlier, in
    a document with a smaller id or further up in the same one. ``kept_text`` joins the remaining
    words by single spaces. What repeats is judged on the input, not on what is left of it.

    Every window of 20 words has an anchor, its smallest 8-word gram by hash. Anchors that several
    documents hold fill a bit filter, and only windows whose anchor passes it are looked at further:
    equal windows have equal anchors, so none is missed. Documents are not joined on anchors, and no
    match is extended; a longer repeat is the union of its windows. Equal windows meet by hash and are
    compared with the smallest id among them, never pair by pair; those of one batch of documents are
    compared before the shuffle, so a passage that very many documents share doesn't gather in one task.

    Null and empty texts have no words. A null id comes after all others. Rows with the same id count
    as the same document: neither repeats the other, so repeated rows get the same result. An empty
    table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    last = F.lit((1 << 63) - 1)
    keyed = docs.select("doc_id", F.coalesce("doc_id", last).alias("doc"), "text")
    texts = keyed.select("doc", "text")
    shared = (texts.mapInArrow(_seed, "doc long, anchor long").groupBy("anchor")
              .agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high"))
    slot = f"(anchor & {FILTER_BITS - 1})"
    words = shared.groupBy(F.expr(f"int({slot} >> 6)").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int({slot} & 63))")).alias("bits")).toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    handle = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _extend(handle.value)(batches)

    first = F.min("doc").over(Window.partitionBy("place"))
    repeated = (texts.mapInArrow(extend, "doc long, passage long, place long, settled boolean")
                .withColumn("first", first).where("settled or doc > first").groupBy("doc")
                .agg(F.collect_list("passage").alias("repeated")))  # no more than the document has windows
    return keyed.join(repeated, "doc", "left").select("doc_id", "text", "repeated").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document in the folder, as a digest of the kept text."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
