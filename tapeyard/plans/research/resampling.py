"""Jobs that resample ticks and bars to longer intervals and save the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeyard.operators.resample import (
    build_hour_bars,
    build_minute_bars,
    build_trading_day_bars,
)
from tapeyard.plans.workspace import open_store
from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.sources.files import materialize
from tapeyard.sources.snapshot import Snapshot


def ticks_to_minute_bars(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build one-minute bars from the stored ticks, save them, and return them with their tick counts."""
    snapshot = Snapshot(spark, folder)
    return _save_resampled_bars(
        snapshot, TICKS, build_minute_bars(snapshot.data(TICKS)), root
    )


def minute_to_hour_bars(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build hourly bars from the stored minute bars, save them, and return them with their minute counts."""
    snapshot = Snapshot(spark, folder)
    return _save_resampled_bars(
        snapshot, BARS, build_hour_bars(snapshot.data(BARS)), root
    )


def minute_to_trading_day_bars(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build, save and return daily bars, assigning night sessions to the next trading day."""
    snapshot = Snapshot(spark, folder)
    return _save_resampled_bars(
        snapshot,
        BARS,
        build_trading_day_bars(snapshot.data(BARS), snapshot.sessions()),
        root,
    )


def _save_resampled_bars(
    snapshot: Snapshot, source_kind: RecordKind, bars: DataFrame, root: str | None
) -> DataFrame:
    bars = materialize(bars)
    open_store(snapshot, root, f"{source_kind.name}_data").bars.commit(bars)
    return bars
