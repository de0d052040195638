"""Jobs that prepare parameter sweeps: request coverage, read plans and per-sweep extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeyard.operators.keyed import union_bars_and_ticks
from tapeyard.operators.sweeps import (
    compute_request_coverage,
    build_read_plan,
    build_replay_order,
)
from tapeyard.plans.workspace import resolve_output_folder
from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.sources.extracts import SweepExtracts
from tapeyard.sources.snapshot import Snapshot

_PRICE_COLUMN_BY_KIND = {BARS: "close_price", TICKS: "last_price"}
_SHARDS_PER_BUCKET = 8


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the stored data covers each load request fully, partially or not at all."""
    snapshot = Snapshot(spark, folder)
    return compute_request_coverage(
        _read_stored_events(snapshot), snapshot.load_requests()
    )


def merge_request_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping load requests into disjoint read ranges, and return them with their sizes."""
    snapshot = Snapshot(spark, folder)
    return build_read_plan(_read_stored_events(snapshot), snapshot.load_requests())


def sweep_replay_order(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write one time-ordered extract of the requested bars and ticks per sweep, and return all extracts."""
    snapshot = Snapshot(spark, folder)
    extracts = SweepExtracts(resolve_output_folder(spark, root))
    num_shards = _SHARDS_PER_BUCKET * snapshot.buckets_for("bar_data", "tick_data")
    extracts.write(
        build_replay_order(_read_stored_events(snapshot), snapshot.load_requests()),
        num_shards,
    )
    return extracts.read()


def _read_stored_events(snapshot: Snapshot) -> DataFrame:
    def select_events(kind: RecordKind) -> DataFrame:
        return snapshot.data(kind).select(
            *kind.key, col(_PRICE_COLUMN_BY_KIND[kind]).alias("price"), "volume"
        )

    return union_bars_and_ticks(select_events)
