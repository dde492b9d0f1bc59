"""Formatting conversations for training, with a round trip through a parser.

A formatted conversation is a sentence of a small grammar: for each turn a start mark, the
role, a separator, the text and an end mark.  A turn is first written as it is and parsed
again.  If the parser doesn't give back the same role and text, as with texts that hold a
control string of this or another template, the turn is escaped, after which it does.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that a model may take for control tokens: an opening sign, then the rest.
CONTROL = r"(?:<(?:\|[a-z_]+\|>|/?s>)|\[/?INST\]|<</?SYS>>)"
_PARTS = r"([<\[])({})(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash, besides any that are there, after the opening sign of each control string."""
    return F.regexp_replace(text, _PARTS.format(r"\\*"), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of each place where :func:`escape` put one."""
    return F.regexp_replace(text, _PARTS.format(r"\\+").replace(r"(\\+)", r"\\(\\*)"), "$1$2$3")


def pieces_of(formatted: Column) -> Column:
    """What control strings cut a formatted conversation into."""
    return F.split(formatted, CONTROL, -1)


def parse(formatted: Column, pieces: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text); null if it isn't one.

    Control strings have to be the three marks of a turn again and again, with nothing between an
    end mark and the next start mark.  ``pieces`` is a column with the result of :func:`pieces_of`,
    so that a conversation is cut once and not again for each of its turns.
    """
    marks = F.array_join(F.regexp_extract_all(formatted, F.lit(f"({CONTROL})"), F.lit(1)), "")
    turns = F.floor(F.size(pieces) / 3).cast("int")
    one = lambda i: F.struct(unescape(F.get(pieces, 3 * i + 1)).alias("role"), unescape(F.get(pieces, 3 * i + 2)).alias("text"))
    every = F.when(turns == 0, F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(turns, F.lit(1)) - 1), one))
    return F.when(marks == F.repeat(F.lit(START + SEPARATOR + END), turns), every)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), in the order of ``turn``.

    Returns conv_id, ``formatted``, and ``loss_spans``: where in it, in characters, the texts
    of the role to learn from begin and how long they are.  Null roles and texts are empty
    ones.  Turns of the same number follow each other by role and text, repeated ones stay,
    and a null number comes first.  Rows with a null conv_id make up one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    write = lambda role, text: F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))
    rows = rows.withColumn("plain", write(F.col("role"), F.col("text"))).withColumn("pieces", pieces_of(F.col("plain")))
    rows = rows.withColumn("back", parse(F.col("plain"), F.col("pieces")))
    back = F.col("back")
    same = F.coalesce((F.size(back) == 1) & (back[0]["role"] == F.col("role")) & (back[0]["text"] == F.col("text")), F.lit(False))
    rows = rows.withColumn("same", same)
    clean = lambda c: F.when(F.col("same"), F.col(c)).otherwise(escape(F.col(c)))
    rows = rows.select("conv_id", "turn", "role", "text", clean("role").alias("shown_role"), clean("text").alias("shown"))
    rows = rows.withColumn("line", write(F.col("shown_role"), F.col("shown")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum(F.length("line").cast("long")).over(order))
    span = F.struct((F.col("upto") - len(END) - F.length("shown")).alias("start"), F.length("shown").cast("long").alias("length"))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("upto", "line"))), lambda x: x["line"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation from what can be read back from the result."""
    done = format_conversations(turns).withColumn("pieces", pieces_of(F.col("formatted"))).withColumn("turns", parse(F.col("formatted"), F.col("pieces")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    done = done.withColumn("learned", F.array_join(learned, ""))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
