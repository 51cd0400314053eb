"""Fold statistics without copying rows into folds.

Walk-forward training sets are nested, so a row belongs to up to five of
them.  Instead of copying it, each row gets the string of its roles, one
letter for each fold.  Rows with the same roles form a segment, and a series
has at most two segments a fold and one more.  Statistics are computed once for
each segment, and the few results are then combined for every fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.folds import LABELLED_COUNT, LABELLED_INDEX, cv_ready
from barforge.spec import FOLD_GAP, N_FOLDS, SERIES_KEY

ROLES = "roles"
_LETTERS = {"r": "train", "t": "test"}


def with_roles(rows: DataFrame, k: int = N_FOLDS, gap: int = FOLD_GAP) -> DataFrame:
    """Labelled rows of series that have folds, with ``roles``: for each fold r (train), t (test) or - (neither)."""
    i, n = F.col(LABELLED_INDEX), F.col(LABELLED_COUNT)
    size = F.floor(n / (k + 1))
    letters = []
    for fold in range(1, k + 1):
        start = n - (k - fold + 1) * size
        letters.append(F.when((i >= start) & (i < start + size), "t").when(i < start - gap, "r").otherwise("-"))
    return rows.where(cv_ready(n, k, gap)).withColumn(ROLES, F.concat(*letters))


def test_fold() -> Column:
    """The fold that a row is tested in, null if none; test sets don't overlap."""
    return F.nullif(F.instr(ROLES, "t"), F.lit(0)).cast("int")


def tested(rows: DataFrame) -> DataFrame:
    """The labelled rows that some fold tests, with that ``fold``."""
    return with_roles(rows).withColumn("fold", test_fold()).where("fold is not null").drop(ROLES)


def to_folds(segments: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """One row for each ``fold`` and ``role`` that a segment takes part in."""
    folds = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: F.substring(ROLES, f, F.lit(1)) != "-")
    placed = segments.withColumn("fold", F.explode(folds))
    letter = F.substring(ROLES, F.col("fold"), F.lit(1))
    role = F.when(letter == "r", _LETTERS["r"]).otherwise(_LETTERS["t"])
    return placed.withColumn("role", role).drop(ROLES)


def fold_extents(rows: DataFrame) -> DataFrame:
    """Training and test time bounds and sizes of every fold."""
    parts = with_roles(rows).groupBy(*SERIES_KEY, ROLES).agg(F.min("iso").alias("from"), F.max("iso").alias("to"), F.count("*").alias("size"))
    parts = to_folds(parts)

    def of(role: str, how, name: str) -> Column:
        return how(F.when(F.col("role") == role, F.col(name)))

    return parts.groupBy(*SERIES_KEY, "fold").agg(
        *(of(role, how, name).alias(f"{role}_{name}") for role in ("train", "test") for name, how in (("from", F.min), ("to", F.max))),
        *(F.coalesce(of(role, F.sum, "size"), F.lit(0)).alias(f"{role}_size") for role in ("train", "test")),
    )


def segment_moments(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``moment`` of every feature in every segment: count, mean, squared deviation from it, and both extremes."""
    wide = rows.groupBy(*SERIES_KEY, ROLES).agg(
        F.count("*").alias("n"),
        *(f(F.col(x).cast("double")).alias(f"{name} {x}") for x in features for name, f in _MOMENTS.items()),
    )
    stacked = F.array(
        *(
            F.struct(
                F.lit(x).alias("feature"),
                F.struct(
                    "n",
                    F.col(f"mean {x}").alias("mean"),
                    (F.col(f"variance {x}") * F.col("n")).alias("spread"),
                    F.col(f"low {x}").alias("low"),
                    F.col(f"high {x}").alias("high"),
                ).alias("moment"),
            )
            for x in features
        )
    )
    return wide.select(*SERIES_KEY, ROLES, F.explode(stacked).alias("x")).select(*SERIES_KEY, ROLES, "x.feature", "x.moment")


_MOMENTS = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}


def combined(moments: Column) -> tuple[Column, Column]:
    """Mean and population deviation of all rows behind an array of moments, null if it is empty.

    Squared deviations add up once each segment's distance to the common mean
    is counted in.  Equal values have a deviation of exactly 0.
    """

    def total(value) -> Column:
        return F.aggregate(moments, F.lit(0.0), lambda sum_, m: sum_ + value(m))

    n = total(lambda m: m["n"].cast("double"))
    mean = total(lambda m: m["n"] * m["mean"]) / F.nullif(n, F.lit(0.0))
    low, high = F.array_min(F.transform(moments, lambda m: m["low"])), F.array_max(F.transform(moments, lambda m: m["high"]))
    spread = total(lambda m: m["spread"] + m["n"] * (m["mean"] - mean) * (m["mean"] - mean))
    return F.when(low == high, low).otherwise(mean), F.when(low == high, 0.0).otherwise(F.sqrt(spread / F.nullif(n, F.lit(0.0))))


def fold_moments(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and deviation of every feature over the training and the test rows of every fold."""
    parts = to_folds(segment_moments(rows, features))

    def of(role: str) -> Column:
        return F.collect_list(F.when(F.col("role") == role, F.col("moment")))

    both = parts.groupBy(*SERIES_KEY, "fold", "feature").agg(of("train").alias("train"), of("test").alias("test"))
    (train_mean, train_std), (test_mean, test_std) = combined(F.col("train")), combined(F.col("test"))
    return both.select(
        *SERIES_KEY,
        "fold",
        "feature",
        train_mean.alias("train_mean"),
        train_std.alias("train_std"),
        test_mean.alias("test_mean"),
        test_std.alias("test_std"),
    )


def feature_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """How far each feature's test rows lie from its training rows, in training deviations, and how much wider they spread."""
    scale = F.nullif(F.col("train_std"), F.lit(0.0))
    return fold_moments(rows, features).select(
        "*", ((F.col("test_mean") - F.col("train_mean")) / scale).alias("mean_shift"), (F.col("test_std") / scale).alias("std_ratio")
    )
