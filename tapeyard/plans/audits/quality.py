"""Data quality and completeness checks for stored bars and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeyard.operators.calendar import missing_minutes, compute_session_coverage
from tapeyard.operators.quality import (
    find_bar_violations,
    find_price_spikes,
    reconcile,
    find_tick_violations,
)
from tapeyard.records import BARS, TICKS
from tapeyard.sources.snapshot import Snapshot


def bar_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars with invalid prices, quantities or timestamps."""
    return find_bar_violations(Snapshot(spark, folder).data(BARS))


def tick_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored ticks with missing prices, crossed or unsorted order books, or trades outside the price limits."""
    return find_tick_violations(Snapshot(spark, folder).data(TICKS))


def tick_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated trade price outliers by comparing each tick with the median of its neighbours."""
    return find_price_spikes(Snapshot(spark, folder).data(TICKS))


def reconcile_ticks_with_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each stored minute bar against the ticks recorded in that minute."""
    snapshot = Snapshot(spark, folder)
    return reconcile(snapshot.data(TICKS), snapshot.data(BARS))


def minute_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing trading minutes in each minute bar series as ranges to backfill."""
    snapshot = Snapshot(spark, folder)
    return missing_minutes(
        snapshot.data(BARS).filter(col("interval") == "1m"), snapshot.sessions()
    )


def session_tick_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report trading session coverage and the number of out-of-session ticks per instrument."""
    snapshot = Snapshot(spark, folder)
    return compute_session_coverage(snapshot.data(TICKS), snapshot.sessions())
