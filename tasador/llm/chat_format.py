"""Conversations as training texts, with a mask of what the model should learn.

A turn reads ``### role: content</turn>`` and a line feed. Content consists of
typed parts. A visitor per type turns each part into text: text is escaped,
and an image, audio or document becomes a placeholder such as ``<image 2.1>``
(first part of the turn at position 2), whose reference and expanded token
count are recorded. In texts a backslash follows every backslash, ``<`` and
``#`` (in roles every colon too), which breaks up whatever could pass for a
mark; ``parse_turns`` takes them out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.text_columns import bound, computed_once, starts_from_lengths

PART = "struct<kind:string,text:string,ref:string,n_tokens:long>"
OPEN, END = "### ", "</turn>\n"
SPECIAL = r"([\\<#])"
ATTACHMENTS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPECIAL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL + r"\\", "$1")


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(f"array<{PART}>")


def _visit(part: Column, place: Column) -> Column:
    """A part as text; parts of unknown kinds count as text."""
    marked = F.concat(F.lit("<"), part["kind"], F.lit(" "), place, F.lit(">"))
    return F.when(part["kind"].isin(*ATTACHMENTS), marked).otherwise(escape(part["text"]))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and ``parts`` (an array of ``PART``).

    Returns conv_id, n_turns, ``formatted``, ``loss`` (place of each turn of
    the role ``learn``, start and length of its content in code points) and
    ``attachments`` (placeholder, kind, ref, n_tokens in order). Turns go by
    ``turn``, ties by role and content; every row counts, repeated ones too. A
    null role or text is empty, and null conversation ids form one
    conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts"))
    place = lambda i, j: F.concat_ws(".", (i + 1).cast("string"), (j + 1).cast("string"))
    rendered = lambda t, i: F.struct(
        t["role"].alias("role"),
        F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit(":"), F.lit(":\\")), F.lit(": ")).alias("head"),
        F.array_join(F.transform(t["parts"], lambda p, j: _visit(p, place(i, j))), "").alias("body"),
        F.filter(F.transform(t["parts"], lambda p, j: F.struct(place(i, j).alias("place"), p["kind"].alias("kind"), p["ref"].alias("ref"),
                                                               p["n_tokens"].alias("n_tokens"))),
                 lambda p: p["kind"].isin(*ATTACHMENTS)).alias("attached"))
    out = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))
    out = out.select("conv_id", F.transform("t", rendered).alias("t"))
    length = lambda x: (F.length(x["head"]) + F.length(x["body"]) + len(END)).cast("long")
    out = out.withColumn("starts", computed_once(starts_from_lengths(F.transform("t", length))))
    loss = F.transform("t", lambda x, i: F.struct(
        x["role"].alias("role"), i.alias("turn"), (F.get("starts", i) + F.length(x["head"])).alias("start"), F.length(x["body"]).cast("long").alias("length")))
    return out.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(loss, lambda x: x["role"] == learn), lambda x: F.struct(x["turn"], x["start"], x["length"])).alias("loss"),
        F.flatten(F.transform("t", lambda x: x["attached"])).alias("attachments"))


def parse_turns(formatted: Column) -> Column:
    """(role, text) of each turn of a formatted conversation, unescaped; placeholders stay as they are."""
    def turn(t: Column) -> Column:
        head = F.substring_index(t, ": ", 1)
        role = F.replace(head.substr(F.lit(len(OPEN) + 1), F.length(head)), F.lit(":\\"), F.lit(":"))
        return F.struct(unescape(role).alias("role"), unescape(t.substr(F.length(head) + 3, F.length(t))).alias("text"))

    turns = F.split(formatted, END, -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    turns = F.split(formatted, END, -1)
    starts = starts_from_lengths(F.transform(turns, lambda t: (F.length(t) + len(END)).cast("long")))

    def masked(parts: Column) -> Column:
        # Cutting within a turn spares a walk through all text before it.
        place = lambda x: (x["start"] - F.get(parts["starts"], x["turn"]) + 1).cast("int")
        return F.array_join(F.transform(loss, lambda x: unescape(F.get(parts["turns"], x["turn"]).substr(place(x), x["length"].cast("int")))), "")

    return bound(F.struct(turns.alias("turns"), starts.alias("starts")), masked)
