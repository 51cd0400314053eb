"""Continuous OHLCV bars from a trade-print stream.

Prints are validated as in the batch job, duplicates are dropped within
the watermark, and bars are a windowed aggregation in append mode: a bar
is emitted once the watermark (largest event time seen minus the allowed
lateness) passes its end, and prints arriving later than that are dropped.
The file sink plus the checkpoint make the job restartable without lost or
repeated bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.functions import finite
from barforge.spec import INTERVAL_SECONDS

BAR_OUTPUT = ("symbol", "interval_name", "ts", "iso", "open", "high", "low", "close", "volume", "trades")


def tick_bar_stream(ticks: DataFrame, interval_name: str = "15m", lateness: str = "1 hour") -> DataFrame:
    """The streaming bar DataFrame for a stream of trade prints."""
    step = INTERVAL_SECONDS[interval_name]
    valid = ticks.where(finite("price") & (F.col("price") > 0) & finite("qty") & (F.col("qty") > 0))
    deduped = valid.withWatermark("trade_time", lateness).dropDuplicatesWithinWatermark(["symbol", "trade_id"])
    order = F.struct("trade_time", "trade_id")
    bars = deduped.groupBy("symbol", F.window("trade_time", f"{step} seconds").alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
    )
    return bars.select(
        "symbol", F.lit(interval_name).alias("interval_name"),
        F.unix_seconds(F.col("w.start")).cast("bigint").alias("ts"),
        F.col("w.start").alias("iso"),
        "open", "high", "low", "close", "volume", "trades",
    )


def start_tick_bars(ticks: DataFrame, bar_path: str, checkpoint_path: str, interval_name: str = "15m",
                    lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Start writing closed bars to the Parquet bar table at ``bar_path``.

    With ``available_now`` the query processes what is available and stops;
    otherwise it runs until stopped.  Restarting with the same checkpoint
    continues where the last run committed.
    """
    writer = (tick_bar_stream(ticks, interval_name, lateness).writeStream.format("parquet")
              .option("path", bar_path).option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
