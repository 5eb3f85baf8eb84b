"""Packing documents into training sequences of equal length and near-equal cost."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import BATCH_TEXTS, in_order, slice_offsets, text_batches, written

LENGTH = 1024  # tokens in a sequence
END_ID = 0  # closes every document
CONTROL = {"<|endoftext|>": 50256}  # strings that are one token wherever they occur in a text
LINEAR, QUADRATIC = 1.0, 1.0 / LENGTH  # cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n
CELL = 1 << 14  # pieces that one task packs at a time

RANKS = "byte_bpe_50k.tiktoken"  # file of the tokenizer folder: the vocabulary as ranks
# How the vocabulary's texts are split before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_encoding(tokenizer_dir: str, control: dict[str, int]):
    """The byte-level tokenizer; ``control`` strings are one token each."""
    import tiktoken
    with open(os.path.join(tokenizer_dir, RANKS), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=control)


def _cut(tokenizer_dir: str, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text is encoded in one call: where many words are new, that takes half as long as a cache of words.
        encoding = byte_encoding(tokenizer_dir, CONTROL)
        for batch in batches:
            rows, ids = [], []
            for i in range(len(batch)):
                text = batch.column("text")[i].as_py() or ""
                tokens = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                n = len(tokens)
                for start in range(0, n, LENGTH):
                    piece = tokens[start:start + LENGTH]
                    rows.append((i, start, len(piece), zlib.crc32(piece), n))
                    if with_ids:
                        ids.append(piece.astype(np.uint16).tobytes())
            own, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(own)), *map(pa.array, numbers)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def token_pieces(docs: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Encode the documents and cut them every 1024 tokens: ``doc_id, start, length, ids_crc32, doc_tokens``.

    ``with_ids`` adds the token ids themselves as ``ids``, in two bytes each (the vocabulary has fewer than 65,536).
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_dir, with_ids), schema)


def assign(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; ``lengths`` descend.

    As many sequences are open from the start as the tokens need. Each piece goes to the cheapest
    one with room for it; if there is none, a new one opens.
    """
    open_now = -(-int(lengths.sum()) // LENGTH)
    by_room = [[] for _ in range(LENGTH + 1)]  # heaps of (cost, sequence)
    by_room[LENGTH] = [(0.0, s) for s in range(open_now)]
    cheapest = np.full(LENGTH + 1, np.inf)
    cheapest[LENGTH] = 0.0 if open_now else np.inf
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        room = n + int(cheapest[n:].argmin())
        if cheapest[room] == np.inf:
            room, cost, sequence = LENGTH, 0.0, open_now
            open_now += 1
        else:
            cost, sequence = heapq.heappop(by_room[room])
            cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
        sequences[i], offsets[i] = sequence, LENGTH - room
        room -= n
        heapq.heappush(by_room[room], (cost + LINEAR * n + QUADRATIC * n * n, sequence))
        cheapest[room] = by_room[room][0][0]
    return sequences, offsets


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in two bytes each as arrays of numbers."""
    for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, len(b), BATCH_TEXTS)):
        at = batch.schema.get_field_index("ids")
        ids = [np.frombuffer(b, np.uint16).astype(np.int32) for b in batch.column(at).to_pylist()]
        yield batch.set_column(at, "ids", pa.array(ids, pa.list_(pa.int32())))


def _pack_cell(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("position", ignore_index=True)
    sequences, offsets = assign(pieces["length"].to_numpy())
    return pieces.assign(sequence_id=pieces["cell"] * (CELL * 2) + sequences, offset=offsets).drop(
        columns=["cell", "position"])


def pack_documents(docs: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Pack all documents: one row per piece, with its ``sequence_id`` and ``offset`` there.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. Every document is
    its byte-level BPE ids and a closing 0, cut every 1024 tokens. ``with_ids`` adds the ids of each piece
    as ``ids``; they are joined to their places at the end, not sorted and packed with them.

    Pieces are ranked by length over the whole corpus and dealt in turn to cells of at most 16384, so
    every cell holds the same mix of lengths. A cell is packed in one task: longest piece first, each
    to the sequence with the least cost so far that has room. Attention stays within a piece, so its
    cost is linear plus quadratic in its own length.

    Null and empty texts are just the closing token. Repeated rows are packed each on its own, null
    ids too. An empty table gives an empty result. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    pieces = token_pieces(docs, tokenizer_dir, with_ids)
    if with_ids:
        pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    with text_batches(docs.sparkSession):
        encoded = written(pieces, "token-pieces")
    pieces = encoded.drop("ids")
    ordered = in_order(pieces, [F.desc("length"), F.col("doc_id"), F.col("start")], "ranked-pieces")
    offsets = slice_offsets(ordered, {"rows_before": F.lit(1)})
    cells = -(-ordered.count() // CELL)
    ranked = ordered.join(F.broadcast(offsets), "_slice").select(
        *pieces.columns, (F.col("rows_before") + F.col("_index")).alias("position"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    packed = ranked.withColumn("cell", F.col("position") % max(1, cells)).groupBy("cell").applyInPandas(
        _pack_cell, schema + ", piece long" * with_ids)
    if not with_ids:
        return packed
    return packed.join(encoded.select("piece", "ids"), "piece").drop("piece").mapInArrow(_listed, schema + ", ids array<int>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of every document in the folder; the tokenizer folder is ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
