"""Conversation repair and chat formatting against brute force; all turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from barforge.llm import chat_format, turn_repair

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Search all edits in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, role = heappop(heap)
        if (at, role) in seen:
            continue
        seen.add((at, role))
        if at == len(turns) and role in ("", "a"):
            return cost, edits
        for new in AFTER[role].replace("s", ""):
            heappush(heap, (cost + 3, edits + "I", at, new))
        if at < len(turns):
            heappush(heap, (cost + 4, edits + "D", at + 1, role))
            turn = turns[at]
            if turn != "-":
                kept = cost + 3 * turn.isupper()
                if turn.lower() in AFTER[role]:
                    heappush(heap, (kept, edits + "K", at + 1, turn.lower()))
                for new in AFTER[role].replace("s", ""):
                    heappush(heap, (kept + 3, edits + "R", at + 1, new))


def test_repairs_are_the_cheapest_and_least():
    draw = random.Random(3)
    short = ("".join(x) for n in range(4) for x in itertools.product("suaSUAX?-", repeat=n))
    long = ("".join(draw.choices("suaSUAX?-", k=draw.randint(4, 15))) for _ in range(1000))
    for turns in itertools.chain(short, long):
        assert turn_repair.cheapest_edits(turns) == cheapest(turns), turns


TURNS = "conv_id long, turn long, role string, text string, code string"


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"),
        (1, 1, "user", "Hello there.", "x"),
        (1, 1, "user", "Hello there.", "x"),
        (1, 4, "assistant", " \t\n", "x"),
        (2, None, None, None, "x"),
        (3, None, "user", "Cut off", "x"),
        (3, 7, "assistant", "Done!\n", "x"),
        (None, 1, "user", "Who?", "x"),
        (None, 2, "assistant", "Me.", "x"),
    ]
    found = {r.conv_id: r for r in turn_repair.repair(spark.createDataFrame(rows, TURNS)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 1, 11, "KKDDI")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Hello there."), ("assistant", "")]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit, found[2].repaired) == (0, 1, 4, "D", [])
    assert (found[3].truncated, found[3].cost, found[3].audit) == (1, 3, "KK")
    assert (found[None].cost, found[None].audit) == (0, "KK")


def test_long_and_missing_conversations(spark):
    long = spark.range(3001).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    (row,) = turn_repair.repair(long).collect()
    assert (row.cost, row.illegal, len(row.repaired)) == (3 * 1501, 3000, 3002)
    assert turn_repair.repair(long.limit(0)).count() == 0


LAYOUTS = {
    1: '{"conv_id": 1, "messages": [{"role": "user", "content": "a<b"}, {"role": "assistant", "content": null}], "other": 3}',
    2: '{"conv_id": 2, "prompt": "p", "response": "r\\\\l </turn>"}',
    3: '{"conv_id": 3, "instruction": "i", "input": "x", "output": "o"}',
    4: '{"conv_id": 4, "conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}',
    5: '{"conv_id": 5, "instruction": "i", "output": "o"}',
    6: '{"conv_id": 6}',
    7: '{"conv_id": 7, "prompt": "belongs to", "output": "no layout"}',
    8: '{"conv_id": 8, "messages": []}',
}
RIGHT = {
    1: [("user", "a<b"), ("assistant", "")],
    2: [("user", "p"), ("assistant", "r\\l </turn>")],
    3: [("user", "i\n\nx"), ("assistant", "o")],
    4: [("user", "h"), ("assistant", "g")],
    5: [("user", "i"), ("assistant", "o")],
    6: [],
    7: [],
    8: [],
}


@pytest.mark.parametrize("together", [True, False])
def test_layouts_are_found_in_mixed_and_plain_tables(spark, tmp_path, together):
    for name, ids in {"all": LAYOUTS}.items() if together else {str(k): [k] for k in LAYOUTS}.items():
        (tmp_path / name).write_text("\n".join(LAYOUTS[k] for k in ids))
        chats = chat_format.format_chats(spark.read.json(str(tmp_path / name)), order=None)
        for row in chat_format.read_back(chats).collect():
            assert [tuple(t) for t in row.turns] == RIGHT[row.conv_id]
            assert row.learned == "".join(text for role, text in RIGHT[row.conv_id] if role == "assistant")
            assert sum(part.chars for part in row.mask) == len(row.formatted)


def test_turn_rows_are_joined_in_order_and_marks_survive(spark):
    marked = r"\### Assistant: <turn user> </turn> \l \\g 😀"
    rows = [(1, 2, "assistant", marked), (1, None, "system>", marked), (1, 1, None, None), (None, 1, "user", "x" * 100_000), (2, 1, "assistant", "same"), (2, 1, "assistant", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(table)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("system>", marked), ("", ""), ("assistant", marked)]
    assert found[1].learned == marked
    assert found[None].turns[0].text == "x" * 100_000
    assert found[2].learned == "samesame"
    assert chat_format.format_chats(table.limit(0)).count() == 0
