"""Row numbering and blocked windows for long series.

A window partitioned by series alone puts a whole series into one task, so a
series holding a large share of the rows would stall a job.  These helpers
split every series into blocks of a bounded number of rows:

* ``with_row_index`` numbers the rows of each series densely (0, 1, 2, ...)
  in time order without a per-series window: rows are counted per coarse
  bucket of bounded size, the bucket counts (a summary ``rows / bucket``
  times smaller than the data) get a running sum, and a row's index is its
  bucket's offset plus its rank inside the bucket.
* ``blocked`` cuts each series into blocks of ``block_rows`` consecutive
  rows and copies the ``before`` rows preceding a block (and the ``after``
  rows following it) into that block, so a window over
  ``(series, block)`` sees every row a trailing or leading frame needs.
  Copies are flagged and dropped after the window step.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import interval_seconds
from barforge.session import checkpoint_dir
from barforge.spec import SERIES_KEY

DEFAULT_BLOCK_ROWS = 2048
INDEX = "_i"
BLOCK = "_blk"
HOME = "_home"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from what was written.

    Later stages start from a small plan with real sizes, read only the
    columns they need, and survive lost executors.  The files are removed
    when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/kept-{uuid4()}"
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for a second use in the same plan (memory, spilling to disk).

    The offset and lookahead joins read their input twice; without this the
    whole upstream plan would run once per read.  Lost blocks are recomputed
    from lineage, so executor loss is survived.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Deal the groups of ``key`` over many more tasks than there are cores.

    Groups that take long to process then don't queue behind each other
    while other cores are idle.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *key)


def with_row_index(
    df: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    order: str = "ts",
    bucket: Column | None = None,
    index: str = INDEX,
    bucket_rows: int = DEFAULT_BLOCK_ROWS,
    total: str | None = None,
) -> DataFrame:
    """Add ``index``: the 0-based position of each row in its series by ``order``.

    With ``total`` the series' row count is added under that name too; it is
    summed on the bucket summary and joined on ``(series, bucket)`` like the
    offsets, so no join on the series key alone is needed.

    ``bucket`` must be a non-decreasing function of ``order`` within a series
    whose groups hold a bounded number of rows.  By default it is the bar
    open time divided into spans of ``bucket_rows`` bar lengths, which holds
    at most ``bucket_rows`` bars because open times are unique per series.
    Ties in ``order`` are not allowed.
    """
    key = list(key)
    if bucket is None:
        bucket = F.floor(F.col(order) / (interval_seconds("interval_name") * F.lit(bucket_rows)))
    b = "_bucket"
    tagged = reuse(df.withColumn(b, bucket.cast("bigint")))
    counts = tagged.groupBy(*key, b).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *key, b,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy(*key)).cast("bigint").alias(total)] if total else []),
    )
    joined = tagged.join(offsets, on=key + [b], how="inner")
    rank = F.row_number().over(Window.partitionBy(*key, b).orderBy(order))
    return joined.withColumn(index, (F.col("_offset") + rank - 1).cast("bigint")).drop(b, "_offset")


def blocked(
    df: DataFrame,
    before: int = 0,
    after: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    index: str = INDEX,
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` indices, with overlap copies.

    Adds ``_blk`` (the block a copy belongs to) and ``_home`` (true on the
    one copy that lies in the row's own block).  Row ``i`` is copied into
    every block that starts within its next ``before`` rows, and into every
    block that ends within its previous ``after`` rows, so each block sees
    the ``before`` rows preceding it and the ``after`` rows following it.
    With ``before, after <= block_rows`` a row has at most three copies.
    """
    i = F.col(index)
    home = F.floor(i / block_rows)
    first = F.greatest(F.floor((i - after) / block_rows), F.lit(0)).cast("bigint")
    last = F.floor((i + before) / block_rows).cast("bigint")
    return (
        df.withColumn(BLOCK, F.explode(F.sequence(first, last)))
        .withColumn(HOME, F.col(BLOCK) == home)
    )


def block_window(key: Sequence[str] = SERIES_KEY, index: str = INDEX):
    """The window over one block of one series, in row order."""
    return Window.partitionBy(*key, BLOCK).orderBy(index)
