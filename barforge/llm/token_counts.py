"""Exact histogram of encoded lengths, and what every context limit would keep."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.bpe import encoder
from barforge.llm.texts import map_texts


def token_lengths(docs: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """Add ``length``, the number of tokens of each text; null texts have none."""

    def make():
        bpe = encoder(ranks)
        return lambda column, _: [pa.array(np.diff(bpe.encode(column)[1]), pa.int64())]

    return map_texts(docs, "text", keep, T.StructType([T.StructField("length", T.LongType())]), make)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, with totals for a context limit of that many tokens.

    ``n_documents`` have exactly this length; ``n_longer`` and
    ``tokens_longer`` are suffix sums over greater lengths.
    ``tokens_kept`` is the total if every text is cut at this length, and
    ``share_within`` the share of texts that fit whole, so the first row
    with a share of at least q is the q-quantile.  Texts are counted before
    the shuffle; the suffix sums run over the histogram, whose size the
    longest text bounds.  An empty table gives no rows.
    """
    counted = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_documents"))
    after = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    n, tokens = F.col("n_documents"), F.col("n_documents") * F.col("length")
    return (
        counted.withColumn("n_longer", F.coalesce(F.sum(n).over(after), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum(tokens).over(after), F.lit(0)))
        .withColumn("tokens_kept", F.sum(tokens).over(whole) - F.col("tokens_longer") + F.col("n_longer") * F.col("length"))
        .withColumn("share_within", (F.sum(n).over(whole) - F.col("n_longer")) / F.sum(n).over(whole))
    )
