r"""Chat records of many layouts as training text, with a mask of what a model learns from.

Collections store chats as messages, as prompt and answer, as instruction,
input and output, or as one row a turn.  A record's layout is told by its
fingerprint, a hash of the nested field paths that it fills, which selects a
mapping to ``(role, text)`` turns.  Tables that mix layouts, as
``spark.read.json`` gives for files of different origin, are mapped row by row.

The template puts ``<turn role>`` before a text and ``</turn>`` with a line
feed after it.  Texts hold no such marks: ``<``, ``>`` and ``\`` are written
as ``\l``, ``\g`` and ``\\``.
"""

from __future__ import annotations

import re
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
PIECES = "array<struct<text: string, loss: boolean>>"


class Layout(NamedTuple):
    """The field paths of a layout, those of them that may be null, and its turns in SQL."""

    paths: str
    turns: str
    nullable: str = ""


def _said(**texts: str) -> str:
    """SQL for one turn of each named role."""
    return "array(" + ", ".join(f"named_struct('role', '{role}', 'text', {text})" for role, text in texts.items()) + ")"


LAYOUTS = (
    Layout("messages[].role messages[].content", "transform(messages, x -> struct(x.role, x.content))"),
    Layout("conversations[].from conversations[].value", "transform(conversations, x -> struct(x.from, x.value))"),
    Layout("instruction output", _said(user="instruction", assistant="output")),
    Layout("instruction input output", _said(user=r"concat(instruction, '\n\n', input)", assistant="output")),
    Layout("prompt completion", _said(user="prompt", assistant="completion")),
    Layout("prompt response", _said(user="prompt", assistant="response")),
    Layout("system prompt response", _said(system="system", user="prompt", assistant="response")),
    Layout("question answer", _said(user="question", assistant="answer")),
    Layout("role text", "array(struct(role, text))", nullable="role text"),
)

# Other names of the roles in public collections.
ROLES = {"human": "user", "gpt": "assistant"}

ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}


def field_paths(schema: T.StructType) -> set[str]:
    """The leaf paths of a schema: ``a.b`` for nested fields, ``a[].b`` for those of array elements."""

    def walk(prefix: str, kind: T.DataType) -> set[str]:
        if isinstance(kind, T.ArrayType):
            return walk(prefix + "[]", kind.elementType)
        if isinstance(kind, T.StructType):
            return {p for f in kind.fields for p in walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType)}
        return {prefix}

    return walk("", schema)


def _fingerprint(paths: list[Column]) -> Column:
    """The hash of the paths that are not null."""
    return F.xxhash64(F.array_join(F.array(*paths), "\n"))


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record of a table, as an array of ``(role, text)``.

    Only fields that some layout knows count, so a table may have any others.
    An array counts as filled if it is not null.  Null roles and texts become
    empty.  A record that fits no layout has a null array.
    """
    present = field_paths(records.schema)
    usable = [x for x in LAYOUTS if set(x.paths.split()) <= present]
    known = sorted({p for x in usable for p in x.paths.split()})
    found = _fingerprint([F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in known])
    turns = F.lit(None).cast(TURNS)
    for layout in usable:
        nullable = layout.nullable.split()
        for missing in (set(x) for n in range(len(nullable) + 1) for x in combinations(nullable, n)):
            filled = [F.lit(p) for p in known if p in layout.paths.split() and p not in missing]
            turns = F.when(found == _fingerprint(filled), F.expr(layout.turns).cast(TURNS)).otherwise(turns)

    def clean(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        for other, name in ROLES.items():
            role = F.when(role == other, name).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    return F.transform(turns, clean)


def _escaped(text: Column) -> Column:
    for mark, written in ESCAPES.items():
        text = F.replace(text, F.lit(mark), F.lit(written))
    return text


def format_chats(records: DataFrame, key: str = "conv_id", order: str | None = "turn") -> DataFrame:
    """One training text for each ``key``: ``(key, formatted, mask)``.

    ``mask`` splits ``formatted`` into stretches of ``chars`` code points and
    says for each whether a model learns from it (``loss``); these are the
    texts of assistant turns.  Records with the same key, null included, are
    joined by ``order``, those without one first and ties by role and text, so
    the order of the input doesn't matter.  A key whose records fit no layout
    gets an empty text.  A chat is one row and has to fit in a task.
    """
    pieces = F.transform(
        canonical_turns(records),
        lambda turn: F.array(
            F.struct(F.concat(F.lit("<turn "), _escaped(turn["role"]), F.lit(">")).alias("text"), F.lit(False).alias("loss")),
            F.struct(_escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("loss")),
        ),
    )
    place = F.col(order) if order else F.lit(0)
    rendered = records.select(F.col(key), place.alias("chat order"), F.coalesce(F.flatten(pieces), F.array().cast(PIECES)).alias("chat pieces"))
    whole = rendered.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("chat order", "chat pieces"))).alias("chat parts"))
    whole = whole.select(key, F.flatten(F.col("chat parts")["chat pieces"]).alias("chat pieces"))
    return whole.select(
        key,
        F.array_join(F.col("chat pieces")["text"], "").alias("formatted"),
        F.transform("chat pieces", lambda p: F.struct(F.length(p["text"]).alias("chars"), p["loss"].alias("loss"))).alias("mask"),
    )


def _plain(text: str) -> str:
    written = {w[1]: mark for mark, w in ESCAPES.items()}
    return re.sub(r"\\(.)", lambda m: written[m[1]], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted chat."""
    return [(_plain(role), _plain(text)) for role, text in re.findall(r"<turn ([^>]*)>([^<]*)</turn>\n", formatted)]


def read_learned(formatted: str, mask: list[dict]) -> str:
    """All text under the loss mask, unescaped."""
    out, at = [], 0
    for part in mask:
        end = at + part["chars"]
        if part["loss"]:
            out.append(_plain(formatted[at:end]))
        at = end
    return "".join(out)


def read_back(chats: DataFrame) -> DataFrame:
    """Formatted chats with their ``turns`` and the ``learned`` text, both read from ``formatted`` and ``mask``."""

    @F.pandas_udf(f"turns {TURNS}, learned string")
    def read(formatted: pd.Series, mask: pd.Series) -> pd.DataFrame:
        turns = [[{"role": r, "text": t} for r, t in read_turns(x)] for x in formatted]
        return pd.DataFrame({"turns": turns, "learned": [read_learned(x, m) for x, m in zip(formatted, mask)]})

    return chats.withColumn("read", read("formatted", "mask")).select("*", "read.turns", "read.learned").drop("read")
