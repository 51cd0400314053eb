"""Column expressions shared by the operators (all built-in Spark functions)."""

from barforge.functions.columns import (
    finite,
    finite_or_null,
    interval_seconds,
    roll,
    safe_div,
    all_finite,
)

__all__ = ["finite", "finite_or_null", "interval_seconds", "roll", "safe_div", "all_finite"]
