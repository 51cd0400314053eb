"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by hashed runs of one to three words.  How much more
frequent a bucket is in the target than in the corpus is its gain; a
document's weight is the sum over its features.  Adding Gumbel noise to the
weights and taking the largest draws documents without replacement, in
proportion to their likeness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.checksums import append_byte, substring
from barforge.llm.store import keep
from barforge.llm.texts import map_texts, runs

LONGEST = 3

# ASCII letters in lower case, digits and all bytes from 128 on are parts of words; the rest separates them.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_WEIGHED = T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])


class Features(NamedTuple):
    """The hashed features of some texts, and how many words each text has."""

    bucket: np.ndarray
    text: np.ndarray
    n_words: np.ndarray


def features(texts: list[str | None], buckets: int) -> Features:
    """The bucket of every run of one to ``LONGEST`` words, repeats included.

    Each text is scanned once, with single spaces between its words, keeping
    the running CRC-32 at the end of every word.  The checksum of any run of
    words then follows from two of them.
    """
    words = [(x or "").encode("utf-8", "replace").translate(_WORDS).split() for x in texts]
    counts = np.array([len(x) for x in words], np.int64)
    spaced = b"".join(b" " + w + b"\n" for x in words for w in x).split(b"\n")[:-1]
    length = np.fromiter(map(len, spaced), np.int64, len(spaced))
    # The checksum may run on through all texts, as whatever stands before a run of words cancels out.
    running = np.fromiter(accumulate(spaced, lambda crc, w: crc32(w, crc), initial=0), np.uint32, len(spaced) + 1)
    before, through = append_byte(running[:-1], 32), running[1:]
    end = np.cumsum(length)
    start, text = end - length + 1, np.repeat(np.arange(len(words)), counts)
    found, owner = [], []
    for n in range(1, LONGEST + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)
        last = first + n - 1
        found.append(substring(before[first], through[last], end[last] - start[first]) % np.uint32(buckets))
        owner.append(text[first])
    return Features(np.concatenate(found).astype(np.int64), np.concatenate(owner), counts)


def bucket_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, n)``: how many features of all texts fall into each bucket; one row a bucket and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for first, last in runs(batch.column(0)):
                part = batch.column(0).slice(first, last - first).to_pylist()
                total += np.bincount(features(part, buckets).bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    texts = docs.select(F.col("text").cast("string"))
    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of its smoothed frequency ratio, rounded down.

    The counts cover all texts of both tables.  The driver receives one
    number a bucket.
    """

    def collect(df: DataFrame) -> np.ndarray:
        out = np.zeros(buckets, np.int64)
        for row in bucket_counts(df, buckets).collect():
            out[row["bucket"]] = row["n"]
        return out

    corpus, wanted = collect(docs), collect(target)
    a, b = float(corpus.sum() + buckets), float(wanted.sum() + buckets)
    ratios = ((t + 1.0) * a / ((s + 1.0) * b) for s, t in zip(corpus.tolist(), wanted.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of every document with ``n_words``, ``n_features`` and its ``weight``.

    Null and empty texts have no features and weight 0.  A column of
    ``columns`` that has the name of a new one is replaced.
    """

    def score(column: pa.Array, _: pa.RecordBatch) -> list:
        found = features(column.to_pylist(), len(gains))
        n = len(column)
        # Float64 holds these sums exactly: they stay far below 2 ** 53.
        weight = np.bincount(found.text, gains[found.bucket], n)
        return [found.n_words, np.bincount(found.text, minlength=n), weight.astype(np.int64)]

    return map_texts(docs, "text", columns, _WEIGHED, lambda: score)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the ``percent`` per cent of ``docs (doc_id, text)`` drawn for their likeness to ``target (text)``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row.
    ``score`` is the weight plus Gumbel noise from a hash of ``seed`` and
    ``doc_id``; of the rows with at least ``min_words`` words, the share with
    the highest scores is drawn and ranked from 1, ties by the smaller
    ``doc_id``.  Rows not drawn have a null rank.  Null texts count as empty,
    a null ``doc_id`` is hashed as an empty one, repeated rows are drawn
    separately, and other columns are ignored.
    """
    weighed = weigh(docs, bucket_gains(docs, target), ["doc_id"])
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = weighed.withColumn("score", (F.col("weight") + noise).cast("long")).withColumn("long_enough", F.col("n_words") >= min_words)

    # Rows are numbered by score without a window over all of them: each range of scores
    # numbers its own, and a table with one row a range says how many come before.
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = keep(scored).repartitionByRange(int(ranges), *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    dealt = keep(dealt.select("*", F.shiftright(place, 33).alias("range"), place.bitwiseAND((1 << 33) - 1).alias("place")))
    sizes = dealt.groupBy("range").agg(F.count("*").alias("size"), F.count_if("long_enough").alias("enough"))
    everything, earlier = Window.partitionBy(), Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"), F.floor(F.sum("enough").over(everything) * percent / 100).alias("wanted")
    )
    rank = F.col("offset") + F.col("place") + 1
    return dealt.join(F.broadcast(offsets), "range").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("wanted"), rank).cast("long").alias("rank")
    )
