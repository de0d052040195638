"""Pre-ingestion checks and reports on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeyard.operators.feed_reports import (
    batch_summaries,
    summarize_late_arrivals,
    build_positional_overview,
    preview_upsert,
)
from tapeyard.operators.keyed import union_bars_and_ticks, union_all
from tapeyard.operators.validation import (
    to_store_time,
    find_missing_values,
    refused_batches,
    split_rejected_batches,
)
from tapeyard.records import BARS, KINDS, TICKS, RecordKind
from tapeyard.sources.snapshot import Snapshot


def check_required_bars(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing required values in each row of the bar feed."""
    return find_missing_values(Snapshot(spark, folder).feed(BARS), BARS)


def check_required_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing required values in each row of the tick feed."""
    return find_missing_values(Snapshot(spark, folder).feed(TICKS), TICKS)


def refused_save_calls(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches in both feeds that fail validation, each with its first invalid row and rejection reason."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        refused_batches(snapshot.feed(kind), kind, snapshot.exchange_codes).select(
            lit(kind.name).alias("kind"), "*"
        )
        for kind in KINDS
    )


def summarize_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise both feeds per batch and series to detect unsorted rows, duplicates and mixed-series batches."""
    snapshot = Snapshot(spark, folder)
    summaries = union_bars_and_ticks(
        lambda kind: batch_summaries(
            to_store_time(snapshot.feed(kind), snapshot.zone), kind
        )
    )
    return summaries.selectExpr("kind", "batch_id", "* EXCEPT (kind, batch_id)")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late and duplicate ticks per instrument. Both cause drift in an incrementally updated overview."""
    return summarize_late_arrivals(
        to_store_time(Snapshot(spark, folder).feed(TICKS), "UTC"), TICKS
    )


def preview_tick_save(spark: SparkSession, folder: str) -> DataFrame:
    """Show per series what upserting the tick feed would insert, update, deduplicate or erase. Nothing is written."""
    snapshot = Snapshot(spark, folder)
    feed = snapshot.feed(TICKS)
    accepted, _ = split_rejected_batches(
        feed, refused_batches(feed, TICKS, snapshot.exchange_codes)
    )
    return preview_upsert(
        snapshot.data(TICKS), to_store_time(accepted, snapshot.zone), TICKS
    )


def overview_call_by_call(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tick overview that results from the feed, assuming each batch is a single sorted series."""
    return _compute_positional_overview(Snapshot(spark, folder), TICKS)


def bar_overview_call_by_call(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bar overview that results from the feed, assuming each batch is a single sorted series."""
    return _compute_positional_overview(Snapshot(spark, folder), BARS)


def _compute_positional_overview(snapshot: Snapshot, kind: RecordKind) -> DataFrame:
    feed = to_store_time(snapshot.feed(kind), snapshot.zone)
    return build_positional_overview(
        snapshot.data(kind), snapshot.overview(kind), feed, kind
    )
