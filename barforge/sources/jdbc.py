"""Batch writes of feature rows into a relational database table over JDBC.

NaN and infinities become NULL and timestamps are written as zone-less UTC
values.  Rows go first into a staging table with Spark's JDBC writer
(batched inserts from every task); one statement then merges the staging
table into the target inside the database, so the target sees the batch
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions import finite_or_null


def database_ready(df: DataFrame) -> DataFrame:
    """NaN and infinities as NULL; timestamps as zone-less UTC."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def write_staging(df: DataFrame, url: str, staging_table: str, properties: dict, batch_size: int = 10000) -> None:
    """Replace ``staging_table`` with ``df`` (batched inserts)."""
    (database_ready(df).write.mode("overwrite").option("batchsize", batch_size)
     .option("truncate", "true").jdbc(url, staging_table, properties=properties))


def run_statement(spark, url: str, statement: str, properties: dict) -> int:
    """Run one SQL statement in the database from the Spark driver; returns the update count."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        n = stmt.executeUpdate(statement)
        conn.commit()
        return n
    finally:
        conn.close()


def merge_statement(target: str, staging: str, key: list[str], columns: list[str]) -> str:
    """A standard SQL MERGE of ``staging`` into ``target`` on ``key`` (incoming NULLs overwrite)."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def write_features_database(df: DataFrame, url: str, target: str, properties: dict,
                            key: tuple[str, ...] = ("symbol", "interval_name", "ts"),
                            staging: str | None = None, batch_size: int = 10000) -> int:
    """Stage ``df`` and merge it into ``target``; returns the merged row count."""
    staging = staging or f"{target}_staging"
    write_staging(df, url, staging, properties, batch_size)
    return run_statement(df.sparkSession, url, merge_statement(target, staging, list(key), df.columns), properties)
