"""Inventory reports and metadata consistency checks for the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeyard.operators.inventory import build_catalog, rollup_row_counts
from tapeyard.operators.keyed import union_bars_and_ticks, union_all
from tapeyard.operators.overview import detect_drift
from tapeyard.operators.validation import get_allowed_codes, find_unknown_codes
from tapeyard.records import BARS, KINDS, TICKS
from tapeyard.sources.snapshot import Snapshot


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts of stored bars and ticks per series, exchange and table."""
    snapshot = Snapshot(spark, folder)
    return rollup_row_counts(snapshot.data(BARS), snapshot.data(TICKS))


def instrument_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the bar intervals, ticks and time range available per instrument, based on the stored data."""
    snapshot = Snapshot(spark, folder)
    return build_catalog(snapshot.data(BARS), snapshot.data(TICKS))


def overview_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the bar and tick overviews with the stored data and report the series that need repair."""
    snapshot = Snapshot(spark, folder)
    return union_bars_and_ticks(
        lambda kind: detect_drift(
            snapshot.overview(kind), snapshot.data(kind), kind.series
        )
    )


def check_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown exchange and interval codes in feeds, data and overviews, which readers would fail to decode."""
    snapshot = Snapshot(spark, folder)
    table_readers = {
        "feed": snapshot.feed,
        "data": snapshot.data,
        "overview": snapshot.overview,
    }
    return union_all(
        find_unknown_codes(
            read_table(kind), get_allowed_codes(kind, snapshot.exchange_codes)
        ).select(lit(f"{kind.name}_{table}").alias("table_name"), "*")
        for table, read_table in table_readers.items()
        for kind in KINDS
    )
