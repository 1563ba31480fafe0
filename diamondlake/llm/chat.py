"""Chat transcripts as single training strings, built and read back by Spark expressions.

A conversation's turns are collected, sorted and joined. Neighbouring turns of one role share a
message::

    <|start|>user<|text|>first<|next|>second<|end|>

Every control string begins with ``<|``. Inside roles and texts each ``<``, any backslashes and
``|`` get one backslash more, so no text can form a control string, and taking one away restores
it. The loss mask lists the code-point ranges of the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, an array of (start, length).

    Rows are ordered by ``turn``, then role and text, with nulls first; repeated rows are repeated
    turns. A null role or text is empty. Null ``conv_id`` values form one conversation. Spans count
    code points from 0. Other columns are ignored. A conversation becomes one value, so it has to
    fit into a row.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        # What stands before a turn's text, and the text itself.
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        opening = F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT))
        lead = F.when(before.isNull(), opening).when(before == turn["role"], F.lit(NEXT)) \
            .otherwise(F.concat(F.lit(END), opening))
        return F.struct(lead.alias("lead"), escape(turn["text"]).alias("text"),
                        (turn["role"] == LEARNED_ROLE).alias("learned"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"),
                 F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.char_length(p["lead"]) + F.char_length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.char_length(p["lead"])).alias("start"),
                F.char_length(p["text"]).alias("length"))))).otherwise(seen["spans"])
            .alias("spans")),
        lambda seen: seen["spans"])
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"),
                         spans.alias("loss_spans"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns (``role``, ``text``) and learned texts that the formatted strings hold.

    Returns ``conv_id``, ``turns``, ``learned`` (array of strings) and ``formatted_chars``.
    """
    messages = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        halves = F.split(F.substring(message, len(START) + 1, 1 << 30), r"<\|text\|>", -1)
        return F.transform(F.split(F.get(halves, F.lit(1)), r"<\|next\|>", -1), lambda text:
                           F.struct(unescape(F.get(halves, F.lit(0))).alias("role"),
                                    unescape(text).alias("text")))

    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", F.flatten(F.transform(messages, turns_of)).alias("turns"),
                            learned.alias("learned"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format the conversations and summarise what can be read back from each.

    ``turns_sha256`` covers role, newline, text and newline of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the texts under the loss mask. Both see the texts as they were.
    """
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_turns(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
