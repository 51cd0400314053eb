"""Shared constants: series keys, bar lengths and the feature-table contract."""

from __future__ import annotations

# A series is one instrument at one bar length.
SERIES_KEY = ("symbol", "interval_name")
BAR_KEY = SERIES_KEY + ("ts",)

# Bar lengths in seconds, by interval name.
INTERVAL_SECONDS = {"15m": 900, "1h": 3600, "4h": 14400}

# Seconds of the units that interval names end with.
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}

# Raw bar columns, in the order they are stored.
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "interval_name", "ts", "iso", "open", "high", "low",
               "close", "volume", "trades")

# The 46 columns of the feature table, in contract order: time, six raw
# values and 39 derived features.
FEATURE_COLUMNS = (
    "iso", "open", "high", "low", "close", "volume", "trades",
    "candle_return", "candle_range_pct", "candle_body_pct", "up_candle", "close_return_1",
    "window_open", "window_high", "window_low", "window_close", "window_return",
    "window_range", "window_body_size",
    "window_volume_sum", "window_volume_mean", "window_volume_std", "volume_change",
    "volume_ratio_16",
    "mean_15m_return", "std_15m_return", "max_15m_return", "min_15m_return",
    "up_candle_ratio", "close_position",
    "volatility_16", "volatility_32",
    "MA7", "MA25", "MA99", "EMA12", "EMA26", "MACD", "MACD_signal", "RSI",
    "BB_upper", "BB_lower", "BB_width",
    "distance_ma7", "distance_ma25", "distance_ma99",
)

# Model inputs: every contract column but the time stamp (45 columns).
MODEL_FEATURES = tuple(c for c in FEATURE_COLUMNS if c != "iso")

# Integer-typed contract columns; every other feature is a double.
LONG_FEATURES = ("trades",)
INT_FEATURES = ("up_candle",)

# Label columns appended by the direction labeller.
LABEL_COLUMNS = ("future_time", "future_close_4h", "valid_future_window",
                 "future_return_4h", "target_up_4h")

# Defaults of the feature and training jobs.
WINDOW_BARS = 16          # feature window, current bar included
HORIZON_BARS = 16         # label horizon
DEAD_ZONE = 0.0015        # |forward return| at or below this is unlabelled
N_FOLDS = 5
FOLD_GAP = 16             # labelled rows between training and test
RANDOM_SEED = 42
LOOKBACK_DAYS = 730       # fetch lookback
RETENTION_DAYS = 365
RETENTION_ROWS = 35040    # 365 days of 15-minute bars
LONGEST_LOOKBACK = 98     # previous rows needed by the widest window (MA99)

# Model names as they appear in reports.
BASELINE_MODEL = "Random Walk"
LOGISTIC_MODEL = "Logistic Regression"
FOREST_MODEL = "Random Forest"
BOOSTED_MODEL = "XGBoost"
CLASSIFIERS = (LOGISTIC_MODEL, FOREST_MODEL, BOOSTED_MODEL)

# Class names: 1 = up ("tăng"), 0 = down ("giảm").
UP_TEXT = "TĂNG"
DOWN_TEXT = "GIẢM"
BASELINE_NOTE = "Baseline hard prediction"
MODEL_NOTE = "ML model"

# The ten evaluation metrics, in report order.
METRIC_COLUMNS = ("accuracy", "balanced_accuracy", "macro_f1", "roc_auc",
                  "precision_giam", "recall_giam", "f1_giam",
                  "precision_tang", "recall_tang", "f1_tang")
EXTENT_COLUMNS = ("train_from", "train_to", "test_from", "test_to",
                  "train_size", "test_size")


def feature_type(name: str) -> str:
    """Spark SQL type of a contract column."""
    if name in ("symbol", "interval_name"):
        return "string"
    if name in ("ts",) + LONG_FEATURES:
        return "bigint"
    if name == "iso":
        return "timestamp"
    if name in INT_FEATURES:
        return "int"
    return "double"
