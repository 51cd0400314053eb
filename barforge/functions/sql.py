"""Helpers that write the cross-check SQL (DuckDB dialect) used to test queries.

The SQL restates each query's definition in plain window and group-by
terms over the raw tables, as an independent statement of what the Spark
operators must return.
"""

from __future__ import annotations

SERIES = "symbol, interval_name"


def div(a: str, b: str) -> str:
    """Ratio that is NULL when the denominator is zero or NULL."""
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) END)"


def frame(n: int, order: str = "ts", part: str = SERIES) -> str:
    return f"(PARTITION BY {part} ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def roll(fn: str, x: str, n: int, order: str = "ts", part: str = SERIES) -> str:
    """Aggregate over the current and n-1 previous rows, NULL unless all n are non-NULL."""
    f = frame(n, order, part)
    return f"(CASE WHEN count({x}) OVER {f} = {n} THEN {fn}({x}) OVER {f} END)"


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def step(interval: str = "interval_name") -> str:
    return f"(CASE {interval} WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 END)"


def ema(x: str, span: int, order: str = "ts", part: str = SERIES) -> str:
    """EMA with y0 = x0 and y = (1 - a) y_prev + a x, a = 2 / (span + 1)."""
    a = 2.0 / (span + 1)
    q = 1.0 - a
    return (f"list_reduce(list({x}) OVER (PARTITION BY {part} ORDER BY {order} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"lambda acc, v: acc * {q!r} + v * {a!r})")
