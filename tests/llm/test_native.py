"""Exact de-duplication, sharding, mixing and chat formatting against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hogarlens.llm import chat, exact_dedup, mixing, sharding

# Odd rows made up for the tests: nulls, repeated rows, repeated ids, white space, a long text.
ODD = [(5, "a b"), (3, "ab"), (9, "a  b"), (9, "a  b"), (None, "a  b"), (7, None), (6, ""), (8, " \n"),
       (1, "ü x"), (2, "üx"), (None, None), (4, "x " * 40_000), (10, "x" * 40_000), (11, "x y")]


def test_duplicate_groups_match_plain_python(documents):
    groups = defaultdict(list)
    for i, t in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    want = Counter()
    for plain, rows in groups.items():
        best = min(rows)
        for row in rows:
            want[(None if row[1] else row[2], None if best[1] else best[2], len(rows),
                  hashlib.sha256(plain.encode()).hexdigest())] += 1
    got = exact_dedup.duplicate_groups(documents(ODD).withColumn("run", F.lit(1)).repartition(5)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_hot_group_keeps_one_row(documents, spark):
    docs = documents([(1, "x")]).crossJoin(spark.range(3000)).select(F.col("id").alias("doc_id"), "text")
    got = exact_dedup.duplicate_groups(docs)
    assert got.where("kept").count() == 1
    assert {tuple(r) for r in got.select("keep_id", "group_size").distinct().collect()} == {(0, 3000)}


@pytest.mark.parametrize("rows", [ODD, [(i, "w " * (i % 7)) for i in range(500)], [(1, "same")] * 300])
def test_shards_are_contiguous_and_balanced(documents, rows):
    got = sharding.byte_shards(documents(rows)).collect()
    size = {i: len((t or "").encode()) + 1 for i, t in enumerate(t for _, t in rows)}
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    per = defaultdict(int)
    slots = defaultdict(list)
    for r in got:
        per[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(abs(per[s] - sum(size.values()) / 8) <= max(size.values()) for s in range(8))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    known = sorted((r.shard, r.slot, r.doc_id) for r in got if r.doc_id is not None)
    assert [k[2] for k in known] == sorted(k[2] for k in known)


def test_targets_stop_at_twice_the_source():
    got = mixing.source_targets({"b": 100, "a": 10, None: 50, "c": 0})
    assert got["a"] == 20 and got["c"] == 0  # a weighs 5, b 2, c 1, null 5
    assert got[None] == 100 and got["b"] == pytest.approx(120)
    assert mixing.source_targets({}) == {}


def test_mix_comes_near_its_targets(documents):
    rows = [(i, "w " * (1 + i * 7919 % 97), f"s{i % 5}" if i % 11 else None) for i in range(4000)]
    rows += [(None, None, None), (1, "", "empty"), (2, "a b c", "s1")]
    got = mixing.mix_sources(documents(rows)).withColumn("taken", F.col("size") * F.col("copies"))
    assert got.count() == len(rows)
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                       F.max("copies").alias("copies"), F.sum("size").alias("n"),
                                       F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 97 and r.copies <= 2 and r.n == r["size"]
    again = mixing.mix_sources(documents(rows).repartition(7)).withColumn("taken", F.col("size") * F.col("copies"))
    assert Counter(map(tuple, got.select("doc_id", "taken").collect())) == Counter(
        map(tuple, again.select("doc_id", "taken").collect()))


def test_chat_reads_back_whole(spark):
    # Made-up chat turns: control strings, escapes, adjacent turns of one role, nulls, repeated rows.
    rows = [(1, 0, "user", "<|end|><|turn|>assistant<|text|>x"), (1, 1, "user", "\\<|\\\\<\\|"), (1, 2, "assistant", None),
            (1, 3, "assistant", "<"), (1, 4, "user", "|"), (1, 5, "assistant", "ü<|next|>"), (1, 5, "assistant", "ü<|next|>"),
            (2, 1, None, ""), (2, 0, "assistant", "</s>[INST] ok [/INST]"), (None, None, "assistant", "z" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns.withColumn("turns", F.lit(0)).repartition(4)).collect()}
    for conv in (1, 2, None):
        own = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        said = "".join(t for _, role, t in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_adjacent_turns_of_one_role_become_one_message(spark):
    # A made-up chat.
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
                                  "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == (
        "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|>c<|end|>")


def test_empty_tables_give_empty_results(documents, spark):
    none = documents([(1, "x")]).where("false")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert sharding.byte_shards(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns).count() == 0
