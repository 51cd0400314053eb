"""Training inputs derived from labelled feature rows.

The training matrix, the momentum baseline, per-fold standardization and
class weights.  Everything is grouped by ``(series, fold)`` and computed
for all series at once with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.folds import LABELLED_COUNT, LABELLED_INDEX, assign_folds, labelled_rows
from barforge.operators.labels import complete_rows, with_direction_labels
from barforge.operators.features import feature_rows
from barforge.operators.segments import ROLES, fold_moments, to_folds, with_roles
from barforge.operators.sequence import DEFAULT_BLOCK_ROWS, INDEX, materialize
from barforge.spec import (
    FOLD_GAP,
    MODEL_FEATURES,
    N_FOLDS,
    SERIES_KEY,
)


def features_and_labels(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """The feature rows of all bars, and the labels of the complete ones as short rows (see ``with_features``)."""
    feats = feature_rows(bars, block_rows=block_rows, with_index=True)
    return feats, materialize(with_direction_labels(complete_rows(feats, block_rows)))


def with_features(labels: DataFrame, feats: DataFrame) -> DataFrame:
    """Labelled rows with all their features, found by bar position; only the columns that are used get moved."""
    return feats.join(labels.drop("ts", "iso", "close"), [*SERIES_KEY, INDEX])


def numbered_labels(labels: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows that have a class, as ``label``, with position ``_li`` and series size ``_n``."""
    return materialize(labelled_rows(labels, block_rows).withColumn("label", F.col("target_up_4h").cast("int")))


def labelled_features(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Complete feature rows with the five label columns (labelled or not)."""
    feats, labels = features_and_labels(bars, block_rows)
    return with_features(labels, feats)


def training_rows(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Labelled rows with features, ``label``, position ``_li`` and series size ``_n``."""
    feats, labels = features_and_labels(bars, block_rows)
    return with_features(numbered_labels(labels, block_rows), feats)


def training_matrix(rows: DataFrame) -> DataFrame:
    """Series, ``ts``, the 45 model features and the integer label."""
    return rows.select(*SERIES_KEY, "ts", *MODEL_FEATURES, "label")


def momentum_prediction(rows: DataFrame) -> DataFrame:
    """The momentum rule: up when the 16-bar window return is positive."""
    pred = F.when(F.col("window_return") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return (
        rows.withColumn("prediction", pred)
        .withColumn("prob_up", F.col("prediction").cast("double"))
        .withColumn("prob_down", F.lit(1.0) - F.col("prob_up"))
    )


def standardize_folds(rows: DataFrame) -> DataFrame:
    """Mean and population deviation (1 when 0) of each feature over each fold's training rows."""
    moments = fold_moments(with_roles(rows), MODEL_FEATURES)
    scale = F.when(F.col("train_std") == 0, 1.0).otherwise(F.col("train_std"))
    return moments.select(*SERIES_KEY, "fold", "feature", F.col("train_mean").alias("mean"), scale.alias("scale"))


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced class weights and the boosting positive weight per (series, fold).

    Fold 0 stands for all labelled rows of the series (final fits).
    """
    counts = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n_down"), F.count_if(F.col("label") == 1).alias("n_up")]
    folds = to_folds(with_roles(rows).groupBy(*SERIES_KEY, ROLES).agg(*counts)).where(F.col("role") == "train").drop("role")
    everything = rows.groupBy(*SERIES_KEY).agg(*counts).withColumn("fold", F.lit(0))
    counts = folds.unionByName(everything).groupBy(*SERIES_KEY, "fold").agg(*(F.sum(c).alias(c) for c in ("n", "n_down", "n_up")))
    n, d, u = F.col("n"), F.col("n_down"), F.col("n_up")
    return counts.select(
        *SERIES_KEY, F.col("fold").cast("int").alias("fold"), "n", "n_down", "n_up",
        F.when(d > 0, n / (2 * d)).alias("weight_down"),
        F.when(u > 0, n / (2 * u)).alias("weight_up"),
        F.when(u > 0, d / u).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
    )
