"""Indicators, panels and summaries computed from stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeyard.operators.daily import (
    build_close_panel,
    summarize_risk,
    build_continuous_futures,
    find_top_movers,
)
from tapeyard.operators.indicators import compute_rolling_indicators, smoothed
from tapeyard.operators.intraday import compute_volume_profile
from tapeyard.records import BARS
from tapeyard.sources.snapshot import Snapshot


def rolling_bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar moving average, volatility bands and price channel for every bar."""
    return compute_rolling_indicators(Snapshot(spark, folder).data(BARS))


def smoothed_bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exponential moving average, average true range and RSI over each series' full history."""
    return smoothed(Snapshot(spark, folder).data(BARS))


def aligned_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align daily closes to each exchange's trading calendar, forward-filling missing values."""
    snapshot = Snapshot(spark, folder)
    return build_close_panel(snapshot.data(BARS), snapshot.sessions())


def continuous_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Build one continuous, back-adjusted daily series per product from individual futures contracts."""
    return build_continuous_futures(Snapshot(spark, folder).data(BARS))


def series_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise growth, volatility and maximum drawdown for each daily series."""
    return summarize_risk(Snapshot(spark, folder).data(BARS))


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten gainers and losers per exchange and day."""
    return find_top_movers(Snapshot(spark, folder).data(BARS))


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's volume distribution over 30-minute intervals in exchange local time."""
    snapshot = Snapshot(spark, folder)
    return compute_volume_profile(
        snapshot.data(BARS), snapshot.exchanges(), snapshot.zone
    )
