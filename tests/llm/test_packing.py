"""Packing: exact ids, every token once, little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hogarlens.llm import packing

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up odd texts.
ODD = [None, "", " ", "  ", "a  b", "a b ", " a\n b\n\n c", "a \n b", "it's  <|endoftext|> <|endoftext|>", "é  ü x", "\n\n \n",
       "word " * 3000, "x" * 20_000, " " * 20_000, "tab\t tab \t", "1234 5,6 ... !?", "日本語 テキスト 😀 😀"]


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_hold_every_token_once(documents, reference, spark, data_root):
    rows = list(enumerate(ODD)) + [(None, "no id"), (0, "same id")]
    more = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select(
        (F.col("doc_id") + 1000).alias("doc_id"), "text")
    docs = documents(rows).select("doc_id", "text").union(more)
    want = sorted(((r.doc_id is None, r.doc_id or 0, reference(r.text)) for r in docs.collect()))
    got = packing.pack_documents(docs, TOKENIZERS).collect()
    expected = sorted((none, doc, start, len(ids), zlib.crc32(np.array(ids[start:start + 1024], "<u4").tobytes()))
                      for none, doc, ids in want for start in range(0, len(ids), 1024))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.start, r.doc_tokens, r.ids_crc32) for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_sequences_hold_their_ids(documents, reference):
    rows = [*enumerate(ODD), (None, "no id"), (0, "same id"), (0, "same id")]
    got = packing.pack_documents(documents(rows), TOKENIZERS, with_ids=True).collect()
    want = [ids[start:start + 1024] for ids in (reference(text) for _, text in rows) for start in range(0, len(ids), 1024)]
    assert sorted(r.ids for r in got) == sorted(want)
    assert all((len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) == (r.length, r.ids_crc32) for r in got)


def test_a_text_is_encoded_in_one_call(monkeypatch):
    calls = []

    class Encoding:
        def encode_to_numpy(self, text, allowed_special):
            calls.append(text)
            return np.arange(2, dtype=np.uint32)

    monkeypatch.setattr(packing, "byte_encoding", lambda *_: Encoding())
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["many new words", None]})
    (pieces,) = packing._cut("", False)(iter([batch]))
    assert calls == ["many new words", ""] and pieces.column("length").to_pylist() == [3, 3]


def test_little_padding():
    lengths = np.sort(np.random.default_rng(1).integers(1, 1025, packing.CELL))[::-1]
    sequences, _ = packing.assign(lengths)
    assert lengths.sum() / ((sequences.max() + 1) * 1024) > 0.97


def test_costs_are_balanced():
    lengths = np.array([512] * 8 + [128] * 32)
    sequences, _ = packing.assign(lengths)
    assert np.bincount(sequences, lengths.astype(float) ** 2).std() == 0


def test_no_documents(documents):
    assert packing.pack_documents(documents([(1, "a")]).where("false"), TOKENIZERS).count() == 0
