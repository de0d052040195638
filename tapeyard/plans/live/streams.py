"""Jobs that replay the snapshot's feeds as streams, in several micro-batches and with a restart.

`period` is the partition granularity of a new table: "hour", "day", "month" or "year". A correction rewrites its
partition, so use "hour" for high-volume feeds.
"""

from __future__ import annotations

from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tapeyard.plans.workspace import resolve_output_folder, run_once, store_as_found
from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.sources.snapshot import Snapshot
from tapeyard.streaming.batches import play_back
from tapeyard.streaming.boards import LiveOverview, QuoteBoard, RecordingSpans
from tapeyard.streaming.live_table import LiveTable
from tapeyard.streaming.minutes import LiveBarCheck, LiveMinuteBars
from tapeyard.streaming.recorder import Recorder

_Table = TypeVar("_Table", bound=LiveTable)


def stream_bars(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Stream the bar feed into the bar table, including late bars and corrections, and return the table."""
    return _record(Snapshot(spark, folder), BARS, root, period)


def stream_ticks(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Stream the tick feed into the tick table, including late ticks and corrections, and return the table."""
    return _record(Snapshot(spark, folder), TICKS, root, period)


def _record(
    snapshot: Snapshot, kind: RecordKind, root: str | None, period: str | None = None
) -> DataFrame:
    history = store_as_found(snapshot, kind, root, period)[kind]
    recorder = Recorder(
        history, snapshot.exchange_codes, snapshot.name_of(f"{kind.name}_feed")
    )
    inbox = history.root / "inboxes" / recorder.name
    run_once(
        history.root,
        recorder.name,
        partial(play_back, recorder.follow, inbox, snapshot.feed(kind)),
    )
    return history.read()


def stream_tick_overview(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Update the tick overview incrementally from the tick feed in append mode, without reading stored ticks."""
    snapshot = Snapshot(spark, folder)
    overview = _open_live_table(LiveOverview, snapshot, root, period)
    overview.start_from(snapshot.overview(TICKS))
    start_query = partial(overview.follow, exchanges=snapshot.exchange_codes)
    play_back(start_query, overview.folder / "inbox", snapshot.feed(TICKS))
    return overview.read()


def stream_latest_quotes(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of the latest quote for each instrument."""
    return _run_tick_stream(QuoteBoard, Snapshot(spark, folder), root)


def stream_recording_spans(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Sessionize the tick feed, splitting on gaps of over five minutes, to detect outages."""
    return _run_tick_stream(RecordingSpans, Snapshot(spark, folder), root, period)


def stream_minute_bars(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Build one-minute bars from the tick feed, updating them as late ticks and corrections arrive."""
    return _run_tick_stream(LiveMinuteBars, Snapshot(spark, folder), root, period)


def stream_tick_bar_check(
    spark: SparkSession, folder: str, root: str | None = None, period: str | None = None
) -> DataFrame:
    """Reconcile the bar feed's minute bars against the tick feed while streaming both."""
    snapshot = Snapshot(spark, folder)
    check = _open_live_table(LiveBarCheck, snapshot, root, period)
    play_back(
        check.follow, check.folder / "inbox", snapshot.feed(BARS), snapshot.feed(TICKS)
    )
    return check.read()


def _open_live_table(
    table_cls: type[_Table],
    snapshot: Snapshot,
    root: str | None,
    period: str | None = None,
) -> _Table:
    folder = resolve_output_folder(snapshot.spark, root)
    return table_cls(
        folder, snapshot.zone, snapshot.buckets_for("tick_feed"), period or "day"
    )


def _run_tick_stream(
    table_cls: type[LiveTable],
    snapshot: Snapshot,
    root: str | None,
    period: str | None = None,
) -> DataFrame:
    table = _open_live_table(table_cls, snapshot, root, period)
    play_back(table.follow, table.folder / "inbox", snapshot.feed(TICKS))
    return table.read()
