"""Token alignment against a plain version, and the laws of composing fragments."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from hogarlens.llm import alignment as al


def plain(texts, folder):
    """Whole texts through both tokenizers, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, al.PIECE_BPE))
    docs, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        if not text or b"".join(pieces) != (" " + text).encode():
            docs.append(None)
            continue
        a_ends = np.cumsum([len(a_model.id_to_token(i)) for i in a]).tolist()
        b_ends = np.cumsum([len(p) for p in pieces]).tolist()
        both = sorted(set(a_ends) & set(b_ends))
        groups = ";".join(",".join(str(i) for i, e in zip(a, a_ends) if s < e <= t) + "|" +
                          ",".join(str(i) for i, e in zip(b, b_ends) if s < e <= t) for s, t in zip([0, *both], both))
        a_of, b_of = (np.repeat(np.arange(len(ends)), np.diff([0, *ends])) for ends in (a_ends, b_ends))
        links = [(a[i], b[j]) for i, j in sorted(set(zip(a_of.tolist(), b_of.tolist())))]
        counts.update(set(links))
        docs.append((len(a), len(b), len(both), links, groups))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (*d[:3], len(d[3]), sum(counts[p] == most[p[0]] for p in d[3]), sum(counts[p] for p in d[3]),
             hashlib.sha256(d[4].encode()).hexdigest()) for d in docs]


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


# Made-up texts: white space of all kinds, control strings, characters without entries, and nothing at all.
ODD = [None, "", " ", "a", "a  b   c ", "\n x\n\n  y\t z", "no▁such", "<|endoftext|> </s> <0x0A>", "日本語 の テキスト", "é ﬁ 🙂🙂 \x00 b",
       "The cat's 12345 unbelievable-ness", "x" * 300, "word " * 40]


@pytest.mark.parametrize("long,slice_pairs", [(al.LONG, al.SLICE), (20, 100)])
def test_matches_plain_version(spark, documents, long, slice_pairs):
    texts = ODD + ["It was the best of times, it was the worst of times " * 7, *ODD[8:]]
    got = result(al.align_documents(documents(list(enumerate(texts))), os.environ["TOKENIZER_DIR"], long, slice_pairs))
    want = plain(texts, os.environ["TOKENIZER_DIR"])
    assert [got[i] for i in range(len(texts))] == want


def test_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = result(al.aligned_documents(spark, folder))
    assert [got[d.doc_id] for d in docs] == plain([d.text for d in docs], os.environ["TOKENIZER_DIR"])


def test_fragments_compose_in_any_bracketing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        # Two made-up token streams over the same bytes, cut anywhere between tokens.
        ends = [np.unique(np.append(rng.integers(1, 40, 12), 40)) for _ in range(2)]
        a, b = ([(int(i), int(n)) for i, n in zip(rng.integers(0, 9, len(e)), np.diff(np.append(0, e)))] for e in ends)
        whole = al.fragment(a, b).whole()
        places, parts = [0, *sorted(rng.integers(0, 41, 3).tolist()), 40], []
        for start, stop in zip(places, places[1:]):
            own = [[(t, int(e)) for t, e in zip(s, es) if start < e <= stop] for s, es in zip((a, b), ends)]
            at = [e.searchsorted(start, "right") for e in ends]
            offsets = [int(e[i - 1]) if i else 0 for e, i in zip(ends, at)]
            parts.append(al.fragment([t for t, _ in own[0]], [t for t, _ in own[1]], *offsets))
        w, x, y, z = parts
        for f in (w.then(x).then(y).then(z), w.then(x.then(y.then(z))), w.then(x).then(y.then(z))):
            g = f.whole()
            assert (g.text, g.n_a, g.n_b, g.n_groups) == (whole.text, whole.n_a, whole.n_b, whole.n_groups)
            assert g.keys.tolist() == whole.keys.tolist() and g.times.tolist() == whole.times.tolist()


def test_empty_table(spark, documents):
    assert al.align_documents(documents([]), os.environ["TOKENIZER_DIR"]).count() == 0
