"""A Spark data source that fetches bars from a paged exchange API.

``spark.read.format("kline_pages_api")`` returns landed-page rows (the
schema of the landed page table), fetched in parallel: the requested
inclusive millisecond range of every symbol is cut into chunks of
``chunk_bars`` bar lengths and each (symbol, chunk) is one input partition.
Inside a partition, pages of up to ``page_size`` bars are requested; the
next request starts at the last open time plus 1 ms, and an empty page or
the end of the chunk ends the scan.  Error responses are retried with
back-off up to ``max_retries`` and then fail the task (so Spark retries it
elsewhere), instead of silently yielding a partial history.

The transport is pluggable: option ``transport`` names a factory
``module:function`` that receives the read options and returns a callable
``(symbol, interval, start_ms, end_ms, limit) -> (http_status, body_text)``;
the default (``http_transport``) issues HTTP GETs against option
``base_url``.  A 200 response whose body is not valid JSON (a truncated
transfer) is retried like an error.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from barforge.spec import INTERVAL_SECONDS

PAGE_COLUMNS = ("page_id bigint, symbol string, interval_name string, start_ms bigint, end_ms bigint, "
                "fetched_at timestamp, http_status int, body string")


def http_transport(options: dict):
    """A transport that GETs ``base_url?symbol=..&interval=..&startTime=..&endTime=..&limit=..``."""
    base_url = options["base_url"]

    def get(symbol: str, interval: str, start_ms: int, end_ms: int, limit: int) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"symbol": symbol, "interval": interval, "startTime": start_ms,
                                        "endTime": end_ms, "limit": limit})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=30) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
    return get


def _load_transport(options: dict):
    spec = options.get("transport")
    if spec:
        module, func = spec.split(":")
        return getattr(importlib.import_module(module), func)(options)
    return http_transport(options)


class KlinePagePartition(InputPartition):
    def __init__(self, index: int, symbol: str, start_ms: int, end_ms: int):
        super().__init__(index)
        self.symbol, self.start_ms, self.end_ms = symbol, start_ms, end_ms


class KlinePageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.symbols = [s for s in options["symbols"].split(",") if s]
        self.interval = options.get("interval", "15m")
        self.start_ms = int(options["start_ms"])
        self.end_ms = int(options["end_ms"])
        self.page_size = int(options.get("page_size", 1000))
        self.chunk_bars = int(options.get("chunk_bars", 50000))
        self.max_retries = int(options.get("max_retries", 5))
        self.backoff = float(options.get("backoff_seconds", 0.5))

    def partitions(self):
        step_ms = INTERVAL_SECONDS[self.interval] * 1000
        span = step_ms * self.chunk_bars
        parts, k = [], 0
        for sym in self.symbols:
            lo = self.start_ms
            while lo <= self.end_ms:
                hi = min(lo + span - 1, self.end_ms)
                parts.append(KlinePagePartition(k, sym, lo, hi))
                k += 1
                lo = hi + 1
        return parts

    def read(self, partition: KlinePagePartition):
        fetch = _load_transport(self.options)
        start, seq = partition.start_ms, 0
        base_id = partition.value * 1_000_000
        while start <= partition.end_ms:
            bars = None
            for attempt in range(self.max_retries + 1):
                status, body = fetch(partition.symbol, self.interval, start, partition.end_ms, self.page_size)
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield (base_id + seq, partition.symbol, self.interval, start, partition.end_ms, fetched,
                       int(status), body)
                seq += 1
                if status == 200 and body is not None:
                    try:
                        bars = json.loads(body)
                        break
                    except ValueError:
                        pass
                if attempt == self.max_retries:
                    raise RuntimeError(f"page {partition.symbol} {start} failed with status {status}")
                time.sleep(self.backoff * (2 ** attempt))
            if not bars:
                return
            start = int(bars[-1][0]) + 1


class KlinePageSource(DataSource):
    """Landed-page rows fetched from a paged bar API (see module notes)."""

    @classmethod
    def name(cls) -> str:
        return "kline_pages_api"

    def schema(self) -> str:
        return PAGE_COLUMNS

    def reader(self, schema) -> DataSourceReader:
        return KlinePageReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("kline_pages_api")`` available in this session."""
    spark.dataSource.register(KlinePageSource)
