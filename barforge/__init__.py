"""barforge: bar features, direction labels and walk-forward model evaluation on Spark.

The library turns trade prints, landed candles or raw paged API responses
into OHLCV bars, derives rolling statistics and technical indicators, keeps
them in an idempotent feature store, labels future moves, and compares a
momentum rule with MLlib classifiers by walk-forward validation, for any
number of series at once.
"""

__version__ = "0.1.0"
