"""How far the values of two tables differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.spec import BAR_KEY, SERIES_KEY

TOLERANCE = 1e-6


def compare_tables(stored: DataFrame, computed: DataFrame, columns: Sequence[str], tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each series of ``stored`` and column, counted over the bars of both tables in one pass.

    Both tables have one row for each ``(symbol, interval_name, ts)``.
    ``no_bar`` counts stored rows without a computed one.  Of the others,
    ``compared`` have both values, ``stored_only`` and ``computed_only`` one.
    ``differing`` are compared values further apart than ``tolerance`` times
    the larger one, and ``max_abs_diff`` is the largest distance.
    """
    left = stored.select(*BAR_KEY, *(F.col(c).cast("double").alias(f"stored {c}") for c in columns))
    right = computed.select(*BAR_KEY, F.lit(True).alias("matched"), *(F.col(c).cast("double").alias(f"computed {c}") for c in columns))
    both = left.join(right, list(BAR_KEY), "left")
    matched = F.col("matched").isNotNull()

    def counts(c: str) -> dict[str, Column]:
        a, b = F.col(f"stored {c}"), F.col(f"computed {c}")
        distance = F.abs(a - b)
        return {
            "compared": F.count_if(a.isNotNull() & b.isNotNull()),
            "stored_only": F.count_if(matched & a.isNotNull() & b.isNull()),
            "computed_only": F.count_if(a.isNull() & b.isNotNull()),
            "differing": F.count_if(distance > tolerance * F.greatest(F.abs(a), F.abs(b))),
            "max_abs_diff": F.max(distance),
        }

    made = {c: counts(c) for c in columns}
    names = ["compared", "stored_only", "computed_only", "differing", "max_abs_diff"]
    wide = both.groupBy(*SERIES_KEY).agg(
        F.count_if(~matched).alias("no_bar"), *(value.alias(f"{name} {c}") for c, values in made.items() for name, value in values.items())
    )
    rows = F.array(*(F.struct(F.lit(c).alias("feature"), *(F.col(f"{name} {c}").alias(name) for name in names)) for c in columns))
    return wide.select(*SERIES_KEY, "no_bar", F.explode(rows).alias("x")).select(*SERIES_KEY, "x.feature", "no_bar", *(f"x.{name}" for name in names))
