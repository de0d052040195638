"""Approximate load and latency metrics for recorder operations and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeyard.operators.keyed import union_all
from tapeyard.operators.sketches import (
    active_instruments,
    busiest_instruments,
    latency_quantiles,
)
from tapeyard.records import INSTRUMENT_KEY, KINDS, TICKS
from tapeyard.sources.snapshot import Snapshot


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail latency between exchange and recorder, per exchange and date."""
    return latency_quantiles(Snapshot(spark, folder).data(TICKS))


def approx_active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct instruments with bars or ticks on each exchange, per date and trailing week."""
    snapshot = Snapshot(spark, folder)
    return active_instruments(
        union_all(
            snapshot.data(kind).select(*INSTRUMENT_KEY, "datetime") for kind in KINDS
        )
    )


def approx_busiest_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find the instruments that account for roughly 1 percent or more of their exchange's tick feed."""
    return busiest_instruments(Snapshot(spark, folder).feed(TICKS))
