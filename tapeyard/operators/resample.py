"""Resample ticks and minute bars into longer-interval bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by

from tapeyard.functions.clock import HOUR, MINUTE, floor_to_interval
from tapeyard.functions.prices import is_positive, is_non_negative
from tapeyard.operators.calendar import filter_to_sessions
from tapeyard.operators.timeline import Timeline
from tapeyard.records import BAR_PRICES, BARS, INSTRUMENT_KEY

_ADDITIVE_COLUMNS = ["volume", "turnover"]


def ohlc_aggs(
    open_col: str, high_col: str, low_col: str, close_col: str
) -> list[Column]:
    """Return OHLC aggregate expressions over the given columns."""
    price_aggs = [
        min_by(open_col, "datetime"),
        F.max(high_col),
        F.min(low_col),
        max_by(close_col, "datetime"),
    ]
    return [agg.alias(name) for agg, name in zip(price_aggs, BAR_PRICES)]


def tick_ohlc_aggs() -> list[Column]:
    """Return OHLC aggregate expressions over the ticks' `last_price`."""
    return ohlc_aggs("last_price", "last_price", "last_price", "last_price")


def cumulative_delta(name: str) -> Column:
    """Return the increase in a cumulative column since `previous_<name>`, or 0 on the first row or a reset."""
    return expr(f"greatest({name} - previous_{name}, 0D)")


def build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks into one bar per non-empty clock minute, with a `tick_count`.

    Tick volume and turnover are cumulative, so each bar sums the deltas between consecutive ticks.
    """
    valid_ticks = ticks.filter(
        is_positive("last_price") & is_non_negative(*_ADDITIVE_COLUMNS)
    )
    tick_deltas = (
        Timeline.of(valid_ticks, INSTRUMENT_KEY)
        .previous(*_ADDITIVE_COLUMNS)
        .withColumns({name: cumulative_delta(name) for name in _ADDITIVE_COLUMNS})
    )
    return _aggregate_bars(
        tick_deltas,
        floor_to_interval("datetime", MINUTE),
        "1m",
        tick_ohlc_aggs(),
        "tick_count",
    )


def build_hour_bars(bars: DataFrame) -> DataFrame:
    """Aggregate valid minute bars into one bar per non-empty clock hour, with a `minute_count`."""
    return _aggregate_bars(
        _filter_valid_minute_bars(bars),
        floor_to_interval("datetime", HOUR),
        "1h",
        ohlc_aggs(*BAR_PRICES),
        "minute_count",
    )


def build_trading_day_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate valid in-session minute bars into one bar per trading day, including the previous evening's sessions."""
    session_bars = filter_to_sessions(_filter_valid_minute_bars(bars), sessions)
    return _aggregate_bars(
        session_bars,
        col("trading_day").cast("timestamp_ntz"),
        "d",
        ohlc_aggs(*BAR_PRICES),
        "minute_count",
    )


def _filter_valid_minute_bars(bars: DataFrame) -> DataFrame:
    return bars.filter(
        (col("interval") == "1m")
        & is_positive(*BAR_PRICES)
        & is_non_negative(*_ADDITIVE_COLUMNS)
    )


def _aggregate_bars(
    df: DataFrame,
    bar_start: Column,
    interval: str,
    price_aggs: list[Column],
    count_col: str,
) -> DataFrame:
    bars = df.groupBy(*INSTRUMENT_KEY, bar_start.alias("start")).agg(
        *price_aggs,
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        max_by("open_interest", "datetime").alias("open_interest"),
        count("*").alias(count_col),
    )
    return bars.withColumns(
        {"datetime": col("start"), "interval": lit(interval)}
    ).select(*BARS.columns, count_col)
