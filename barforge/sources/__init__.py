"""Readers and writers: landed candles, raw API pages, trade prints, the feature store."""
