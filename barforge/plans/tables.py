"""Access to a folder of input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from barforge.session import checkpoint_dir, ensure_utc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "barforge", f"{purpose}-{uuid.uuid4().hex}")
