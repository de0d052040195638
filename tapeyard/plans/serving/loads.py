"""Jobs that load historical data from a store, for a single range or a batch of requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeyard.operators.ranges import fetch_ranges
from tapeyard.plans.workspace import store_with_data
from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.history import History


def load_bars(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    series: Sequence[str] = ("000001", "XB", "1h"),
    start: str = "2024-10-28 10:00",
    end: str = "2024-11-04 10:00",
) -> DataFrame:
    """Load one bar series over an inclusive range, in chronological order with row numbers."""
    return _reader(Snapshot(spark, folder), BARS, root).load(
        series, start, end, numbered=True
    )


def load_ticks(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    series: Sequence[str] = ("000001", "XB"),
    start: str = "2024-10-28T01:30:00+00:00",
    end: str = "2024-11-04T01:30:00+00:00",
) -> DataFrame:
    """Load one instrument's full-depth ticks over an inclusive range, in chronological order with row numbers."""
    return _reader(Snapshot(spark, folder), TICKS, root).load(
        series, start, end, numbered=True
    )


def load_many_bars(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load bars for all requests in one job, returning a separately numbered set of rows per request."""
    snapshot = Snapshot(spark, folder)
    return _reader(snapshot, BARS, root).load_many(snapshot.load_requests(BARS))


def load_many_ticks(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load ticks for all requests in one job, returning a separately numbered set of rows per request."""
    snapshot = Snapshot(spark, folder)
    return _reader(snapshot, TICKS, root).load_many(snapshot.load_requests(TICKS))


def load_bars_with_warmup(
    spark: SparkSession, folder: str, warmup: int = 30
) -> DataFrame:
    """Load bars for all requests, each preceded by the warm-up bars needed to initialize a strategy's indicators."""
    snapshot = Snapshot(spark, folder)
    requests = snapshot.load_requests(BARS).select(
        "request_id", *BARS.series, "start_dt", "end_dt"
    )
    return fetch_ranges(snapshot.data(BARS), requests, BARS.series, warmup)


def _reader(snapshot: Snapshot, kind: RecordKind, root: str | None) -> History:
    """Write the snapshot's records to a store and reopen it read-only, as a sweep worker would."""
    return store_with_data(snapshot, kind, root).reopened(read_only=True)[kind]
