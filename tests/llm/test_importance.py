"""Importance resampling against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from barforge.llm import checksums, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(x.encode()) % 10_000 for x in grams]


def _texts() -> list[str | None]:
    draw = random.Random(5)
    plain = [" ".join(draw.choices(["Alpha", "beta", "naïve", "İX", "42", "x-y", "c'est"], k=draw.randint(0, 60))) for _ in range(60)]
    return [None, "", " .\n", "one", "a " + "z" * 70_000 + " b " + "y" * 300, *plain, *plain[:9]]


def test_substring_checksums():
    data = np.random.default_rng(1).bytes(200_000)
    cuts = [(0, 0), (0, 1), (5, 260), (5, 261), (3, 200_000), (199_999, 200_000), (70_000, 140_000)]
    before, through = (np.array([crc32(data[:x]) for x in side], np.uint32) for side in zip(*cuts))
    found = checksums.substring(before, through, np.array([b - a for a, b in cuts]))
    assert found.tolist() == [crc32(data[a:b]) for a, b in cuts]
    assert checksums.append_byte(before, 32).tolist() == [crc32(data[:a] + b" ") for a, _ in cuts]


def test_drawn_documents_match_plain_counting(spark):
    ids = [None, *range(100, 100 + len(_texts()) - 1)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, _texts())], "doc_id long, text string, weight int")
    target = spark.createDataFrame([("beta naïve beta",), (None,), ("Alpha 42",)], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in importance.resample(docs, target, percent=30).collect()}

    features = {i: _features(t) for i, t in zip(ids, _texts())}
    corpus, wanted = Counter(), Counter()
    for _, grams in features.values():
        corpus.update(grams)
    for row in target.collect():
        wanted.update(_features(row.text)[1])
    a, b = corpus.total() + 10_000, wanted.total() + 10_000
    right = {}
    for i, (_, grams) in features.items():
        weight = sum(math.floor(1000 * math.log((wanted[g] + 1) * a / ((corpus[g] + 1) * b))) for g in grams)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        right[i] = (len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long_enough = sorted((i for i, (n, _) in features.items() if n >= 20), key=lambda i: (-right[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(long_enough[: 30 * len(long_enough) // 100])}
    assert len(rank) > 5
    assert found == {i: (*values, rank.get(i)) for i, values in right.items()}


def test_documents_like_the_target_are_drawn_first(spark):
    draw = random.Random(2)

    def text(words: list[str]) -> str:
        return " ".join(draw.choices(words, k=40))

    rows = [(k, text(["sea", "ship", "wave"] if k % 10 == 0 else ["tax", "law", "court"])) for k in range(300)]
    target = spark.createDataFrame([(text(["sea", "ship", "wave"]),) for _ in range(20)], "text string")
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null")
    assert drawn.count() == 15
    assert drawn.where("doc_id % 10 <> 0").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0)).collect()[0]["rank"] is None
