"""Conversations as training text, with a mask of what the model learns from.

A conversation becomes one string of blocks, one for each run of turns by the same role::

    <|role|>user<|text|>first text<|more|>next text of the same role<|end|>

each block ending in a line feed. Inside roles and texts a backslash is doubled and ``<|`` becomes
``<\\|``, so no text can form a mark and the format reads back exactly. Everything is built from
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROLE, TEXT, MORE, END = "<|role|>", "<|text|>", "<|more|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(col: Column) -> Column:
    return F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(col: Column) -> Column:
    return F.regexp_replace(col, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` to ``(conv_id, formatted, loss_spans)``.

    Turns are ordered by number, then role and text, with NULL numbers first; a repeated row is a
    repeated turn. A NULL role or text reads as empty. ``loss_spans`` holds the start (from 0) and
    length, in characters of ``formatted``, of each assistant text. Other columns are ignored."""
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        mark = (F.when(i == 0, F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT)))
                .when(before == turn["role"], F.lit(MORE))
                .otherwise(F.concat(F.lit(END + ROLE), escape(turn["role"]), F.lit(TEXT))))
        return F.struct(mark.alias("mark"), escape(turn["text"]).alias("text"),
                        (turn["role"] == LEARNED_ROLE).alias("learned"))

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["mark"])
        length = F.length(p["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"),
                        F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.expr("named_struct('at', 0, 'spans', cast(array() AS array<struct<start:int,length:int>>))")
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"),
                         F.aggregate("pieces", none, advance, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    blocks = F.split(F.substr(formatted, F.lit(1), F.length(formatted) - len(END)), r"<\|end\|>\n", -1)
    split = F.transform(blocks, lambda block: F.split(block, r"<\|role\|>|<\|text\|>|<\|more\|>", -1))

    def turns_of(parts: Column) -> Column:  # an empty text, the role, then the texts
        return F.transform(F.slice(parts, F.lit(3), F.size(parts) - 2),
                           lambda t: F.struct(unescape(parts[1]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(split, turns_of))


def read_learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order.

    They are cut from the text in UTF-32, where every character takes four bytes and is found without
    counting from the start. A byte order mark ahead of each keeps one inside the text from being read as such."""
    mark = F.unhex(F.lit("0000FEFF"))

    def cut(wide: Column) -> Column:
        return F.transform(loss_spans, lambda s: unescape(F.decode(
            F.concat(mark, F.substr(wide, s["start"] * 4 + 1, s["length"] * 4)), "UTF-32")))

    return F.flatten(F.transform(F.array(F.encode(formatted, "UTF-32")), cut))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, to compare with the source."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
