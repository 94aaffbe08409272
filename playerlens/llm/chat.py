"""Chat formatting by prefix-target expansion.

A conversation becomes one training example per assistant turn: all turns
before it are the context, and only that reply is under the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn reads ``### role: text </turn>`` and a newline.
OPEN, BREAK, CLOSE = "### ", ": ", " </turn>\n"
#: Control strings inside roles and texts, and what stands for them. The backslash comes first.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Replace control strings, so that a text can't open or close a turn."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _escaped_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(":"), F.lit("\\c"))


def expand_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Training examples: conversation id, ``target``, ``whole``, ``formatted``, ``loss_start`` and ``loss_end``.

    ``target`` is the position of the trained turn, from 1. ``whole`` marks the
    one example of each conversation that holds all of its turns.
    ``loss_start`` and ``loss_end`` are character positions in ``formatted``
    (from 0, end past the last) around the escaped reply, without its marks.
    Turns that follow the last reply, or a conversation without one, give one
    more example without a target (null) and with an empty mask, so nothing is
    lost. Turns are ordered by number, null numbers last, and by role and text
    among equals. A null role or text counts as empty. Rows with a null id
    form one conversation. Other columns are not looked at.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    row = F.struct(F.col(turn_col).isNull().alias("late"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    marked = talks.select(
        "conv",
        F.transform("turns", lambda t: F.concat(F.lit(OPEN), _escaped_role(t["role"]), F.lit(BREAK), escape(t["text"]), F.lit(CLOSE))).alias("lines"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("lengths"),
        F.expr(f"filter(transform(turns, (t, i) -> if(t.role = '{TRAINED_ROLE}', i + 1, null)), i -> i is not null)").alias("replies"))
    rest = F.when(F.coalesce(F.try_element_at("replies", F.lit(-1)), F.lit(0)) < F.size("lines"), F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>"))
    examples = marked.select("conv", "lines", "lengths", F.explode(F.concat("replies", rest)).alias("target"))
    formatted = F.array_join(F.slice("lines", F.lit(1), F.coalesce("target", F.size("lines"))), "")
    end = F.when(F.col("target").isNull(), F.length("formatted")).otherwise(F.length("formatted") - len(CLOSE))
    size = F.when(F.col("target").isNull(), 0).otherwise(F.element_at("lengths", F.col("target")))
    return (examples.withColumn("formatted", formatted)
            .select(F.col("conv").alias(conv_col), "target", "formatted", (end - size).alias("loss_start"), end.alias("loss_end"),
                    (F.coalesce("target", F.size("lines")) == F.size("lines")).alias("whole")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted example as ``array<struct<role, text>>``, with escapes undone."""
    lines = F.split(formatted, CLOSE.replace("\n", "\\n"))
    cut = len(OPEN) + 1
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line: F.struct(
        unescape(F.replace(F.substr(F.substring_index(line, BREAK, 1), F.lit(cut)), F.lit("\\c"), F.lit(":"))).alias("role"),
        unescape(F.substr(line, F.length(F.substring_index(line, BREAK, 1)) + len(BREAK) + 1)).alias("text")))


def trained_text(formatted: Column | str = "formatted", start: Column | str = "loss_start", end: Column | str = "loss_end") -> Column:
    """What the loss mask of an example covers, with escapes undone."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return unescape(F.substr(formatted, start + 1, end - start))


def conversation_digest(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold, read back from the formatted text.

    ``turns_sha256`` covers role, newline, text and newline of every turn, from
    the example that holds them all; ``loss_sha256`` covers all trained text
    in order. Only replies and counts are shuffled, never the contexts.
    """
    reply = F.when(F.col("target").isNotNull(), F.struct("target", trained_text().alias("reply")))
    turns = parse_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = F.when(F.col("whole"), F.struct(F.size(turns).cast("bigint").alias("n"), F.sha2(said, 256).alias("sha")))
    found = examples.groupBy(conv_col).agg(
        F.max(whole).alias("whole"), F.array_sort(F.collect_list(reply)).alias("replies"),
        F.sum(F.length("formatted").cast("bigint")).alias("formatted_chars"))
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return found.select(conv_col, F.col("whole.n").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
                        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
