"""Repair of chat conversations: the cheapest edits that make the roles follow the role grammar.

    conversation: nothing | dialogue | system dialogue
    dialogue:     pair | dialogue pair
    pair:         user assistant

A generalised LR parser reads the turns of a conversation.  Every turn may be
kept, given another role or deleted, and missing turns may be inserted, so
the parser follows many stacks at once.  Stacks share their lower part, and
those with equal tops, which accept the same continuations, are merged into
the one with the smallest cost and, among equals, the least edit letters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\x0b\f\r"

# Role initials that the parser may shift on each stack top; "D" is a finished dialogue, "" the bottom.
_SHIFTS = {"": "su", "s": "u", "u": "a", "D": "u"}
_COMPLETE = ("", "D")


class Path(NamedTuple):
    """A way to read the turns so far.

    ``order`` ranks its edits up to the last turn among all paths' and
    ``piece`` holds those since.  A finished piece is any number of inserts
    and one other edit, so none begins another, and comparing rank and piece
    is comparing whole edit strings.
    """

    cost: int
    order: int
    piece: str
    stack: tuple[str, ...]
    trail: tuple | None


def _shift(stack: tuple[str, ...], role: str) -> tuple[str, ...] | None:
    """The stack after one more turn, with finished pairs reduced to a dialogue; None if the role can't follow."""
    if role not in _SHIFTS[stack[-1]]:
        return None
    if role != "a":
        return (*stack, role)
    below = stack[:-1]
    return below if below[-1] == "D" else (*below, "D")


def _merge(tops: dict[str, Path], paths: Iterable[Path]) -> list[Path]:
    """Add paths to the stack tops; returns those that are the best of their top so far."""
    better = []
    for path in paths:
        best = tops.get(path.stack[-1])
        if best is None or path[:3] < best[:3]:
            tops[path.stack[-1]] = path
            better.append(path)
    return better


def _insert(tops: dict[str, Path]) -> None:
    """Extend the tops by every number of inserted turns that pays."""
    todo = list(tops.values())
    while todo:
        path = todo.pop()
        grown = ((_shift(path.stack, role), role) for role in "ua")
        todo += _merge(tops, [path._replace(cost=path.cost + INSERT, piece=path.piece + "I", stack=s) for s, _ in grown if s])


def _read(path: Path, turn: str) -> Iterable[Path]:
    """The path after deleting, keeping or re-roling a turn."""
    yield path._replace(cost=path.cost + DELETE, piece=path.piece + "D")
    if turn == "-":
        return
    cost = path.cost + TRUNCATED * turn.isupper()
    if kept := _shift(path.stack, turn.lower()):
        yield path._replace(cost=cost, piece=path.piece + "K", stack=kept)
    for role in "ua":
        if changed := _shift(path.stack, role):
            yield path._replace(cost=cost + REROLE, piece=path.piece + "R", stack=changed)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair; ties go to the ASCII-least letters.

    Each turn is one character: the initial of its role (``s``, ``u``,
    ``a``, or ``?`` for any other), in upper case if its text is cut off, or
    ``-`` if it must go.
    """
    tops = {"": Path(0, 0, "", ("",), None)}
    for turn in turns:
        _insert(tops)
        read: dict[str, Path] = {}
        for path in tops.values():
            _merge(read, _read(path, turn))
        ranked = sorted(read.values(), key=lambda p: (p.order, p.piece))
        tops = {p.stack[-1]: p._replace(order=k, piece="", trail=(p.trail, p.piece)) for k, p in enumerate(ranked)}
    _insert(tops)
    best = min((tops[t] for t in _COMPLETE if t in tops), key=lambda p: p[:3])
    pieces, trail = [best.piece], best.trail
    while trail:
        trail, piece = trail
        pieces.append(piece)
    return best.cost, "".join(reversed(pieces))


def _apply(turns: str, edits: str) -> tuple[list[int], list[str | None]]:
    """The turn that each repaired turn comes from (-1: inserted), and its new role (None: unchanged)."""
    rows, roles = [], []
    at = spoken = 0
    for edit in edits:
        if edit != "D":
            rows.append(-1 if edit == "I" else at)
            roles.append(None if edit == "K" else ("user", "assistant")[spoken % 2])
            spoken += edit != "K" or turns[at].lower() != "s"
        at += edit != "I"
    return rows, roles


def _repair(codes: pd.Series) -> pd.DataFrame:
    found = [(*cheapest_edits(x), x) for x in codes]
    return pd.DataFrame([(cost, edits, *_apply(x, edits)) for cost, edits, x in found], columns=["cost", "audit", "rows", "roles"])


def repair(conversations: DataFrame) -> DataFrame:
    """Repair every conversation of ``conversations (conv_id, turn, role, text)``.

    Returns one row per ``conv_id`` (null ids are one conversation):

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, a role and text seen earlier, a text that doesn't end in ``.!?``;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits, one letter each;
    * ``repaired``: the turns after them, an array of ``(role, text)``.

    Turns are taken by number, those without one first; equal numbers by role
    and text, so the order of the input doesn't matter.  Null roles and texts
    count as empty.  Other columns are ignored.  A conversation is one row of
    the result, so its texts have to fit in a task; they stay in the JVM, and
    Python sees one character for each turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    turns = turns.withColumn("copy", F.row_number().over(same))

    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    # A cut-off turn of an unknown role is the letter X, as "?" has no upper case.
    code = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.translate(F.upper(known), "?", "X")).otherwise(known)
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", initial.alias("initial"), code.alias("code")))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )

    n = F.size("turns")
    initials = F.col("turns.initial")
    pairs = F.zip_with(F.slice(initials, F.lit(1), n - 1), F.slice(initials, F.lit(2), n - 1), lambda a, b: F.concat(a, b))
    edit = F.pandas_udf(_repair, "cost long, audit string, rows array<int>, roles array<string>")
    done = whole.withColumn("edit", edit(F.array_join("turns.code", "")))
    repaired = F.transform(
        "edit.rows",
        lambda row, k: F.struct(
            F.coalesce(F.get("edit.roles", k), F.get("turns", row)["role"]).alias("role"),
            F.coalesce(F.get("turns", row)["text"], F.lit("")).alias("text"),
        ),
    )
    return done.select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "edit.cost",
        "edit.audit",
        repaired.alias("repaired"),
    )
