"""Conversations as training text: one string per conversation, with the parts to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of the template. Each begins with "<|", which escaping keeps out of roles and texts.
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Double every backslash and put one between "<" and "|"."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, rf"\Q{mark}\E", -1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``. A conversation's turns are sorted by ``turn``, runs
    of turns with the same role become one message, and a message reads
    ``<|turn|>role<|text|>text<|next|>text of the next turn in the run...<|end|>``.
    ``segments`` (array of ``text, learn``) joins up to ``formatted``; ``learn`` marks the texts of
    the assistant, the only ones that count in the training loss.

    A conversation is one training example, so its turns meet in one row.

    Null texts and roles are read as empty, and a null turn sorts first. Turns with the same number
    sort by role, then text; repeated rows are all kept. Turns with a null ``conv_id`` form one
    conversation. An empty table gives an empty result. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opens(i: Column) -> Column:
        """Whether the turn at index ``i`` begins a message."""
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    def message(start: Column, stop: Column) -> Column:
        run = F.slice("turns", start + 1, stop - start)
        role = run[0]["role"]

        def part(x: Column, i: Column) -> Column:
            before = F.when(i == 0, F.concat(F.lit(TURN), escape(role), F.lit(TEXT))).otherwise(F.lit(NEXT))
            return F.array(F.struct(before.alias("text"), F.lit(False).alias("learn")),
                           F.struct(escape(x["text"]).alias("text"), (role == LEARNED_ROLE).alias("learn")))
        end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
        return F.concat(F.flatten(F.transform(run, part)), end)

    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens)
    messages = F.transform("starts", lambda s, i: message(s, F.coalesce(F.get("starts", i + 1), F.size("turns"))))
    return (sorted_turns.withColumn("starts", starts)
            .select("conv_id", F.flatten(messages).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def parse_turns(formatted: Column) -> Column:
    """Read the turns back from formatted text: array of ``role, text``."""
    def turns(message: Column) -> Column:
        role_and_texts = _split(F.substring_index(message, END, 1), TEXT)
        return F.transform(_split(role_and_texts[1], NEXT), lambda text: F.struct(
            unescape(role_and_texts[0]).alias("role"), unescape(text).alias("text")))
    messages = _split(formatted, TURN)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what the formatted text and its loss mask give back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``; see
    :func:`format_conversations` for odd rows.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
