"""Chat transcripts as one training string each, with a loss mask over the assistant's words.

A transcript is a row of blocks, one for each run of turns by the same role::

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

Control strings inside roles and texts, those of this template and of other common ones, are
escaped by a tilde after their first character, and an escaped one by one more, so every text can
be read back exactly. All steps are native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
# Turns handled together, so that long conversations take time in proportion to their length.
GROUP = 256
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + _CONTROL, "$1$2$3")


def _groups(items: Column) -> Column:
    """An array cut into arrays of ``GROUP`` items."""
    # The sequence of no items would count down from 0 to -1.
    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
    return F.transform(firsts, lambda first: F.slice(items, first, GROUP))


def _spans_of(pieces: Column) -> Column:
    """How many characters the pieces have, and where the learned texts lie in them."""
    return F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("chars"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["chars"] + F.length(p["mark"]) + F.length(p["text"])).alias("chars"),
            F.when(p["learned"], F.concat(done["spans"], F.array(F.struct(
                (done["chars"] + F.length(p["mark"])).alias("start"), F.length(p["text"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")))


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its ``formatted`` string and ``loss_spans``.

    ``loss_spans`` lists (start, length) in code points of ``formatted``, one for each turn of
    ``learned_role``, without the template's marks. Turns follow ``turn``, ties role and text.
    Null roles and texts count as empty; turns with a null number come first. Repeated rows are
    turns of their own. Other columns are dropped. A conversation is one row, so it must fit in a
    task's memory; conversations of any number spread over all tasks.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                 F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # A piece is what a turn adds: a mark, which opens a block where the role changes, and a text.
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    pieces = F.zip_with("turns", F.slice(before, 1, F.size("turns")), lambda t, last: F.struct(
        F.when(t["role"] == last, F.lit(NEXT)).otherwise(F.concat(
            F.when(last.isNull(), F.lit("")).otherwise(F.lit(END)), F.lit(ROLE), escape(t["role"]), F.lit(TEXT))).alias("mark"),
        escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")))
    chats = chats.select("conv_id", pieces.alias("pieces"))
    # Pieces are counted group by group, as an array that grows turn by turn is copied each time.
    counted = F.transform(_groups(F.col("pieces")), _spans_of)
    starts = F.aggregate(counted, F.array(F.lit(0)), lambda at, g: F.concat(at, F.array(F.element_at(at, -1) + g["chars"])))
    spans = F.flatten(F.zip_with(counted, F.slice(starts, 1, F.size(starts) - 1), lambda g, start: F.transform(
        g["spans"], lambda s: F.struct((s["start"] + start).alias("start"), s["length"].alias("length")))))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return chats.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"), spans.alias("loss_spans"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    blocks = F.split(F.regexp_replace(formatted, r"<\|end\|>$", ""), r"<\|end\|>", -1)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.get(F.split(b, r"<\|text\|>", 2), F.lit(1)), r"<\|next\|>", -1),
        lambda t: F.struct(unescape(F.substr(F.substring_index(b, TEXT, 1), F.lit(len(ROLE) + 1))).alias("role"),
                           unescape(t).alias("text")))))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    # A character's place is counted from the start of its string, so each group of spans is cut out first.
    parts = F.transform(_groups(loss_spans), lambda g: F.struct(g.alias("spans"), g[0]["start"].alias("start"), F.substr(
        formatted, g[0]["start"] + 1, F.element_at(g, -1)["start"] + F.element_at(g, -1)["length"] - g[0]["start"]).alias("text")))
    return F.array_join(F.transform(parts, lambda p: F.array_join(F.transform(p["spans"], lambda s: unescape(
        F.substr(p["text"], s["start"] - p["start"] + 1, s["length"]))), "")), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of the turns and the learned text, read back from its string."""
    back = chats.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
