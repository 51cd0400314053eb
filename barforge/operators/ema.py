"""Exponential moving averages over whole series, computed in blocks.

The recursion ``y[0] = x[0]``, ``y[i] = q * y[i-1] + a * x[i]`` with
``a = 2 / (span + 1)`` and ``q = 1 - a`` (no warm-up, no bias correction)
depends on the whole history, but every step is an affine map, so it can be
evaluated as a prefix scan:

1. Inside block ``b`` (rows ``S_b .. S_b + m_b - 1``) the scan from a zero
   start is ``z_j = a * q^j * sum_{t<=j} q^-t * x_t``: one running sum over
   an ordered window, kept inside the JVM.
2. The value entering block ``b`` is
   ``C_b = q^S_b * x_0 + sum_{c<b} q^(S_b - S_{c+1}) * z_last(c)``.
   Blocks before the last are full, so the exponent only depends on the
   block distance; terms further back than ``horizon_rows(q)`` rows
   underflow to zero in double precision and are left out, which makes the
   carry a bounded fan-out of the per-block summaries followed by a grouped
   sum (no per-series sequential pass).
3. ``y = z_j + q^(j+1) * C_b``.

The result does not depend on the block size beyond floating-point
rounding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.sequence import BLOCK, DEFAULT_BLOCK_ROWS, HOME, INDEX, block_window, blocked, reuse
from barforge.spec import SERIES_KEY

# Largest exponent magnitude kept for q^-j inside a block (e^600 leaves room
# for values up to about 1e40 times the block's growth factor).
_MAX_LOG_GROWTH = 600.0
# A factor q^d with d * ln(1/q) beyond this is below the smallest double.
_UNDERFLOW_LOG = 745.2


def horizon_rows(span: int) -> int:
    """Rows after which an EMA of this span no longer feels a value."""
    q = 1.0 - 2.0 / (span + 1)
    return int(math.ceil(_UNDERFLOW_LOG / -math.log(q)))


def with_ema(
    df: DataFrame,
    specs: Sequence[tuple[str, int, str]],
    key: Sequence[str] = SERIES_KEY,
    index: str = INDEX,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add one EMA column per ``(input, span, output)`` in ``specs``.

    ``df`` holds one row per series position, numbered densely by ``index``
    from 0; inputs must be non-NULL.
    """
    key = list(key)
    blk, pos = "_eb", "_ej"
    rows = df.withColumn(blk, F.floor(F.col(index) / block_rows).cast("bigint")).withColumn(
        pos, F.col(index) - F.col(blk) * block_rows
    )
    w = Window.partitionBy(*key, blk).orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    params = []
    for x, span, out in specs:
        a = 2.0 / (span + 1)
        q = 1.0 - a
        if block_rows * -math.log(q) > _MAX_LOG_GROWTH:
            raise ValueError(f"block of {block_rows} rows is too long for an EMA of span {span}")
        params.append((x, span, out, a, q))
        rows = rows.withColumn(
            f"_z_{out}",
            F.lit(a) * F.pow(F.lit(q), F.col(pos)) * F.sum(F.pow(F.lit(q), -F.col(pos)) * F.col(x)).over(w),
        )

    # One summary row per block: last local value; the first input of the
    # series sits in block 0.
    rows = reuse(rows)
    summary = rows.groupBy(*key, blk).agg(
        *[F.max_by(f"_z_{out}", index).alias(f"_zl_{out}") for _, _, out, _, _ in params],
        *[F.min_by(x, index).alias(f"_x0_{out}") for x, _, out, _, _ in params],
    )
    seeds = summary.where(F.col(blk) == 0).select(*key, *[f"_x0_{out}" for _, _, out, _, _ in params])
    fan = max(int(math.ceil(horizon_rows(span) / block_rows)) + 1 for _, span, _, _, _ in params)
    contrib = (
        summary.select(*key, blk, *[f"_zl_{out}" for _, _, out, _, _ in params],
                       F.explode(F.sequence(F.lit(1), F.lit(fan))).alias("_k"))
        .withColumn("_tb", F.col(blk) + F.col("_k"))
        .groupBy(*key, F.col("_tb").alias(blk))
        .agg(*[
            F.sum(F.pow(F.lit(q), (F.col("_k") - 1) * block_rows) * F.col(f"_zl_{out}")).alias(f"_cs_{out}")
            for _, _, out, _, q in params
        ])
    )
    carries = (
        summary.select(*key, blk)
        .join(seeds, on=key, how="inner")
        .join(contrib, on=key + [blk], how="left")
        .select(*key, blk, *[
            (F.pow(F.lit(q), F.col(blk) * block_rows) * F.col(f"_x0_{out}")
             + F.coalesce(F.col(f"_cs_{out}"), F.lit(0.0))).alias(f"_c_{out}")
            for _, _, out, _, q in params
        ])
    )
    out_df = rows.join(carries, on=key + [blk], how="inner")
    for _, _, out, _, q in params:
        out_df = out_df.withColumn(
            out, F.col(f"_z_{out}") + F.pow(F.lit(q), F.col(pos) + 1) * F.col(f"_c_{out}")
        )
    drop = [blk, pos] + [c for _, _, out, _, _ in params for c in (f"_z_{out}", f"_c_{out}")]
    return out_df.drop(*drop)


def _fan(summary: DataFrame, key: list[str], blk: str, cols: list[tuple[str, float]], block_rows: int,
         fan: int) -> DataFrame:
    """Per target block, ``sum_k q^((k-1)B) * value`` over the ``fan`` blocks before it."""
    exploded = summary.select(*key, blk, *[c for c, _ in cols],
                              F.explode(F.sequence(F.lit(1), F.lit(fan))).alias("_k"))
    return exploded.groupBy(*key, (F.col(blk) + F.col("_k")).alias(blk)).agg(*[
        F.sum(F.pow(F.lit(q), (F.col("_k") - 1) * block_rows) * F.col(c)).alias(f"_f{c}") for c, q in cols
    ])


def with_macd(
    df: DataFrame,
    x: str = "close",
    key: Sequence[str] = SERIES_KEY,
    index: str = INDEX,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """EMA12, EMA26, MACD and MACD_signal of ``x`` in one blocked pass.

    Inside a block the signal's scan of MACD splits into the scan of the
    local difference ``z12 - z26`` (a second running sum on the same window)
    plus terms in the EMA12 and EMA26 carries with closed forms
    ``g(j) = a9 * q * (q^(j+1) - q9^(j+1)) / (q - q9)``.  So all three carries
    follow from one per-block summary, and a single join brings them back;
    the signal starts at the first MACD, which is 0.
    """
    key = list(key)
    a12, a26, a9 = 2.0 / 13, 2.0 / 27, 2.0 / 10
    q12, q26, q9 = 1 - a12, 1 - a26, 1 - a9
    if block_rows * -math.log(q9) > _MAX_LOG_GROWTH:
        raise ValueError(f"block of {block_rows} rows is too long for an EMA of span 9")
    blk, pos = "_eb", "_ej"
    j = F.col(pos)
    rows = df.withColumn(blk, F.floor(F.col(index) / block_rows).cast("bigint")).withColumn(
        pos, F.col(index) - F.col(blk) * block_rows)
    w = Window.partitionBy(*key, blk).orderBy(index).rowsBetween(Window.unboundedPreceding, 0)

    def local(q: float, a: float, v) -> F.Column:
        return F.lit(a) * F.pow(F.lit(q), j) * F.sum(F.pow(F.lit(q), -j) * v).over(w)

    def g(q: float, jj) -> F.Column:
        return F.lit(a9 * q / (q - q9)) * (F.pow(F.lit(q), jj + 1) - F.pow(F.lit(q9), jj + 1))

    rows = rows.withColumn("_z12", local(q12, a12, F.col(x))).withColumn("_z26", local(q26, a26, F.col(x)))
    rows = reuse(rows.withColumn("_sd", local(q9, a9, F.col("_z12") - F.col("_z26"))))
    summary = rows.groupBy(*key, blk).agg(
        F.max_by("_z12", index).alias("zl12"), F.max_by("_z26", index).alias("zl26"),
        F.max_by("_sd", index).alias("sdl"), F.max(pos).alias("jl"), F.min_by(x, index).alias("x0"),
    )
    summary = reuse(summary)
    seeds = summary.where(F.col(blk) == 0).select(*key, F.col("x0").alias("_x0"))
    fan_ema = int(math.ceil(horizon_rows(26) / block_rows)) + 1
    fan_sig = int(math.ceil(horizon_rows(9) / block_rows)) + 1
    f1 = _fan(summary, key, blk, [("zl12", q12), ("zl26", q26)], block_rows, fan_ema)
    start = F.col(blk) * block_rows
    c = (summary.join(seeds, on=key, how="inner").join(f1, on=key + [blk], how="left")
         .withColumn("C12", F.pow(F.lit(q12), start) * F.col("_x0") + F.coalesce(F.col("_fzl12"), F.lit(0.0)))
         .withColumn("C26", F.pow(F.lit(q26), start) * F.col("_x0") + F.coalesce(F.col("_fzl26"), F.lit(0.0)))
         .withColumn("z9", F.col("sdl") + F.col("C12") * g(q12, F.col("jl")) - F.col("C26") * g(q26, F.col("jl"))))
    c = reuse(c.select(*key, blk, "C12", "C26", "z9"))
    f2 = _fan(c, key, blk, [("z9", q9)], block_rows, fan_sig)
    carries = c.join(f2, on=key + [blk], how="left").select(
        *key, blk, "C12", "C26", F.coalesce(F.col("_fz9"), F.lit(0.0)).alias("C9"))
    out = rows.join(carries, on=key + [blk], how="inner")
    e12 = F.col("_z12") + F.pow(F.lit(q12), j + 1) * F.col("C12")
    e26 = F.col("_z26") + F.pow(F.lit(q26), j + 1) * F.col("C26")
    sig = (F.col("_sd") + F.col("C12") * g(q12, j) - F.col("C26") * g(q26, j)
           + F.pow(F.lit(q9), j + 1) * F.col("C9"))
    return (out.withColumn("EMA12", e12).withColumn("EMA26", e26)
            .withColumn("MACD", F.col("EMA12") - F.col("EMA26")).withColumn("MACD_signal", sig)
            .drop(blk, pos, "_z12", "_z26", "_sd", "C12", "C26", "C9"))


def with_restarted_macd(df: DataFrame, history_rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """EMA12, EMA26, MACD and MACD_signal of ``close``, restarted for every row ``history_rows - 1`` rows back.

    Each block sees the ``history_rows`` rows before it and nothing older.
    A running sum ``z`` from the block's first row on holds every EMA that
    starts inside the block: with ``k`` the first of a row's last ``m`` rows,
    ``y = z + q^m * (x_k - z_(k-1))``.  The signal follows in the same way
    from the running sum of ``z12 - z26``.
    """
    a9 = 2.0 / 10
    q12, q26, q9 = 1 - 2.0 / 13, 1 - 2.0 / 27, 1 - a9
    if (block_rows + history_rows) * -math.log(q9) > _MAX_LOG_GROWTH:
        raise ValueError(f"a block of {block_rows} rows after {history_rows} others is too long for an EMA of span 9")
    i, block = F.col(INDEX), block_window()
    j = i - F.greatest(F.col(BLOCK) * block_rows - history_rows, F.lit(0))
    m = F.least(i + 1, F.lit(history_rows))

    def scan(q: float, x: F.Column) -> F.Column:
        return (1 - q) * F.pow(F.lit(q), j) * F.sum(F.pow(F.lit(q), -j) * x).over(block.rowsBetween(Window.unboundedPreceding, 0))

    def before(name: str) -> F.Column:
        return F.lag(name, history_rows, 0.0).over(block)

    def faded(q: float) -> F.Column:
        return a9 * q / (q - q9) * (F.pow(F.lit(q), m) - F.pow(F.lit(q9), m))

    rows = blocked(df, before=history_rows, block_rows=block_rows)
    rows = rows.withColumns({"_z12": scan(q12, F.col("close")), "_z26": scan(q26, F.col("close"))})
    rows = rows.withColumn("_sd", scan(q9, F.col("_z12") - F.col("_z26")))
    start = F.first("close").over(block.rowsBetween(1 - history_rows, 0))
    rows = rows.withColumns({"_d12": start - before("_z12"), "_d26": start - before("_z26"), "_s0": before("_sd")}).where(HOME)
    d12, d26 = F.col("_d12"), F.col("_d26")
    ema12, ema26 = F.col("_z12") + F.pow(F.lit(q12), m) * d12, F.col("_z26") + F.pow(F.lit(q26), m) * d26
    signal = F.col("_sd") - F.pow(F.lit(q9), m) * F.col("_s0") + faded(q12) * d12 - faded(q26) * d26
    rows = rows.withColumns({"EMA12": ema12, "EMA26": ema26, "MACD": ema12 - ema26, "MACD_signal": signal})
    return rows.drop(BLOCK, HOME, "_z12", "_z26", "_sd", "_d12", "_d26", "_s0")
