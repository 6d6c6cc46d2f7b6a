"""Chat formatting: conversations to training text with a loss mask.

The turns of a conversation are collected as structs, sorted, and laid out as
one string.  Adjacent turns of one role share a block::

    <|start|>user\\nfirst text<|next|>second text<|end|><|start|>assistant\\n...

Control strings that occur inside a text or role are escaped, so that a text
can neither close its own block nor smuggle in a marker, and so that
:func:`parse_chats` gives back every turn exactly.  Everything is built-in Spark
expressions.

Defined cases: a null text counts as empty, a null role as the empty role; a
null turn number sorts first; turns that share a number are ordered by role,
then text, and repeated rows stay repeated turns.  A conversation becomes one
output row, so its whole text must fit into one string (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|start|>", "<|next|>", "<|end|>"

#: Strings that must not survive inside a text: this template's markers all
#: begin with ``<|``; the others are control strings of common chat models.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: What replaces the first character of a control string; a backslash in the
#: text itself becomes ``\0``, so every backslash of the output starts a code.
ESCAPES = {"<": "\\1", "[": "\\2"}


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\0"))
    for control in CONTROL_STRINGS:
        out = F.replace(out, F.lit(control), F.lit(ESCAPES[control[0]] + control[1:]))
    return out


def unescape(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(char))
    return F.replace(text, F.lit("\\0"), F.lit("\\"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_segments(block: Column, loss_role: str) -> Column:
    """Header, texts with separators between them, and end marker of one block."""
    silent = F.lit(False)
    texts = F.transform(block["texts"], lambda text, i: F.array(
        _segment(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), silent),
        _segment(text, block["role"] == loss_role)))
    # A role is a single line: its own line breaks get a code as well.
    header = F.concat(F.lit(START), F.replace(escape(block["role"]), F.lit("\n"), F.lit("\\3")), F.lit("\n"))
    return F.concat(F.array(_segment(header, silent)), F.flatten(texts), F.array(_segment(F.lit(END), silent)))


def _loss_spans(segments: Column) -> Column:
    """Start and length, in code points, of every segment under the loss mask."""
    spans = F.array().cast("array<struct<start: bigint, chars: bigint>>")

    def step(state: Column, segment: Column) -> Column:
        chars = F.length(segment["text"]).cast("long")
        span = F.struct(state["at"].alias("start"), chars.alias("chars"))
        return F.struct(
            (state["at"] + chars).alias("at"),
            F.when(segment["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), spans.alias("spans"))
    return F.aggregate(segments, start, step, lambda state: state["spans"])


def format_chats(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``conversations`` has the columns conv_id, turn, role and text; others are
    ignored.  ``loss_spans`` marks the texts of ``loss_role`` inside
    ``formatted``, each once and without markers.
    """
    turns = (
        conversations
        .select("conv_id", F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).alias("one"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    )
    opens = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    blocks = F.transform("opens", lambda first, k: F.struct(
        F.get("turns", first - 1)["role"].alias("role"),
        F.transform(
            F.slice("turns", first, F.coalesce(F.get("opens", k + 1), F.size("turns") + 1) - first),
            lambda turn: escape(turn["text"])).alias("texts")))
    return (
        turns
        .withColumn("opens", opens)
        .withColumn("blocks", blocks)
        .withColumn("segments", F.flatten(F.transform("blocks", lambda b: _block_segments(b, loss_role))))
        .select("conv_id",
                F.array_join("segments.text", "").alias("formatted"),
                _loss_spans(F.col("segments")).alias("loss_spans"))
    )


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``loss_texts``."""
    blocks = F.slice(F.split("formatted", r"<\|start\|>"), 2, F.length("formatted") + 1)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(
            unescape(F.replace(role, F.lit("\\3"), F.lit("\n"))).alias("role"), unescape(text).alias("text")))

    return formatted.withColumns({
        "turns": F.flatten(F.transform(blocks, turns_of)),
        "loss_texts": F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", (s["start"] + 1).cast("int"), s["chars"].cast("int")))),
    })


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe each by digests of what reads back.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask.
    """
    back = parse_chats(format_chats(conversations))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.withColumn("loss", F.array_join("loss_texts", "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
