"""Point-in-time quotes and daily statistics computed from stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tapeyard.functions.clock import HOUR, MINUTE, add_micros
from tapeyard.operators.asof import asof_join
from tapeyard.operators.calendar import get_close_snapshots
from tapeyard.operators.intraday import compute_book_liquidity, compute_trade_statistics
from tapeyard.records import BARS, INSTRUMENT_KEY, TICKS, TOP_OF_BOOK
from tapeyard.sources.snapshot import Snapshot

_QUOTE_COLUMNS = ["last_price", *TOP_OF_BOOK]


def session_close_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's latest quote as of every session close, if it was at most one day old."""
    snapshot = Snapshot(spark, folder)
    return get_close_snapshots(
        snapshot.data(TICKS),
        snapshot.sessions(),
        [*_QUOTE_COLUMNS, "volume", "open_interest"],
    )


def quotes_at_bar_close(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each minute and hourly bar to the latest quote at its close, with a five-minute tolerance."""
    snapshot = Snapshot(spark, folder)
    interval = col("interval")
    bars = (
        snapshot.data(BARS)
        .filter(interval.isin("1m", "1h"))
        .select(*BARS.key, "close_price")
    )
    bar_end = add_micros("datetime", when(interval == "1m", MINUTE).otherwise(HOUR))
    quotes = snapshot.data(TICKS).select(
        *INSTRUMENT_KEY, col("datetime").alias("tick_dt"), *_QUOTE_COLUMNS
    )
    return asof_join(
        bars, bar_end, quotes, "tick_dt", INSTRUMENT_KEY, max_age=5 * MINUTE
    )


def daily_book_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-weighted spread and five-level depth per instrument and date, for estimating trading costs."""
    return compute_book_liquidity(Snapshot(spark, folder).data(TICKS))


def daily_trade_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume, average price, buying and selling pressure and realised volatility per instrument and date."""
    return compute_trade_statistics(Snapshot(spark, folder).data(TICKS))
