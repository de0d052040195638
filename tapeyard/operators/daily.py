"""Research tables built from daily bars: aligned panels, continuous futures, risk metrics and rankings.

Time-ordered window partitions here hold at most one row per calendar date, so their size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    product,
    regexp_extract,
    row_number,
    sequence,
    stddev_samp,
    struct,
)

from tapeyard.functions.clock import DAY, date_of, is_aligned_to_interval, to_micros
from tapeyard.functions.prices import is_positive, is_non_negative
from tapeyard.operators.keyed import lookup_join
from tapeyard.operators.timeline import Timeline, max_before
from tapeyard.records import INSTRUMENT_KEY

# Futures symbol format: product code followed by the expiry year and month (YYMM).
_FUTURES_SYMBOL_PATTERN = r"\A([A-Za-z]+)[0-9]{4}\z"


def filter_priced_daily_bars(bars: DataFrame) -> DataFrame:
    """Return daily bars with a positive close price."""
    return bars.filter((col("interval") == "d") & is_positive("close_price"))


def filter_regular_daily_bars(bars: DataFrame) -> DataFrame:
    """Return priced daily bars timestamped at midnight, giving at most one per instrument and `trading_day`."""
    return (
        filter_priced_daily_bars(bars)
        .filter(is_aligned_to_interval("datetime", DAY))
        .withColumn("trading_day", date_of("datetime"))
    )


def compute_daily_moves(bars: DataFrame) -> DataFrame:
    """Return each regular daily close with its `previous_close`, excluding each instrument's first bar."""
    previous_close = lag("close_price").over(
        Window.partitionBy(INSTRUMENT_KEY).orderBy("trading_day")
    )
    closes = filter_regular_daily_bars(bars).select(
        *INSTRUMENT_KEY,
        "trading_day",
        "close_price",
        previous_close.alias("previous_close"),
    )
    return closes.filter("previous_close IS NOT NULL")


def build_close_panel(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return a close for every trading day from an instrument's first bar to its last, forward-filling gaps."""
    closes = (
        filter_priced_daily_bars(bars)
        .groupBy(*INSTRUMENT_KEY, date_of("datetime").alias("bar_date"))
        .agg(
            max_by("close_price", "datetime").alias("close_price"),
            F.max("datetime").alias("source_dt"),
        )
    )
    next_date = lead("bar_date").over(
        Window.partitionBy(INSTRUMENT_KEY).orderBy("bar_date")
    )
    fill_ranges = closes.withColumn(
        "held_until", coalesce(date_sub(next_date, 1), "bar_date")
    )
    filled_closes = fill_ranges.withColumn(
        "trading_day", explode(sequence("bar_date", "held_until"))
    )
    panel = lookup_join(
        filled_closes, sessions, ["exchange", "trading_day"], "left_semi"
    )
    is_filled = expr("bar_date < trading_day AS is_filled")
    return panel.select(
        *INSTRUMENT_KEY, "trading_day", "close_price", "source_dt", is_filled
    )


def build_continuous_futures(bars: DataFrame) -> DataFrame:
    """Build a continuous daily series per futures product from the contract with the highest open interest.

    At each roll, all earlier closes are back-adjusted by the two contracts' price ratio on the previous trading
    day, so `adjusted_close` has no roll gaps and ends at the unadjusted price.
    """
    product_key = ["exchange", "product"]
    contracts = filter_regular_daily_bars(bars).filter(
        is_non_negative("open_interest") & col("symbol").rlike(_FUTURES_SYMBOL_PATTERN)
    )
    dominant_contract = F.min(struct(-col("open_interest"), "symbol", "close_price"))
    dominant_closes = (
        contracts.groupBy(
            "exchange",
            regexp_extract("symbol", _FUTURES_SYMBOL_PATTERN, 1).alias("product"),
            "trading_day",
        )
        .agg(dominant_contract.alias("leader"))
        .select(*product_key, "trading_day", "leader.symbol", "leader.close_price")
    )
    product_window = Window.partitionBy(product_key)
    previous_row = lag(struct("trading_day", "symbol", "close_price")).over(
        product_window.orderBy("trading_day")
    )
    with_roll_flags = dominant_closes.withColumn("before", previous_row).withColumns(
        {
            "day_before": col("before.trading_day"),
            "is_roll": expr("coalesce(symbol != before.symbol, false)"),
        }
    )
    previous_closes = contracts.selectExpr(
        *INSTRUMENT_KEY, "trading_day AS day_before", "close_price AS own_close_before"
    )
    roll_ratio = expr("IF(is_roll, own_close_before / before.close_price, NULL)")
    later_days_window = product_window.orderBy(desc("trading_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjusted_close = col("close_price") * coalesce(
        product(roll_ratio).over(later_days_window), lit(1.0)
    )
    joined = with_roll_flags.join(
        previous_closes, [*INSTRUMENT_KEY, "day_before"], "left"
    )
    return joined.select(
        *dominant_closes.columns, "is_roll", adjusted_close.alias("adjusted_close")
    )


def summarize_risk(bars: DataFrame) -> DataFrame:
    """Compute growth, daily log return volatility and maximum drawdown with its dates for each instrument."""
    close = col("close_price")
    negated_time = (-to_micros("datetime")).alias("earliness")
    # Structs compare field by field, so the maximum is the highest close, with ties broken by earliest time.
    peak_candidate = struct("close_price", negated_time, "datetime")
    history = Timeline.of(filter_priced_daily_bars(bars), INSTRUMENT_KEY).running(
        earlier_peak=max_before(peak_candidate),
        before=max_before(struct("datetime", "close_price")),
    )
    peak = greatest(peak_candidate, "earlier_peak")
    drawdown = (1 - close / peak["close_price"]).alias("drawdown")
    summary = history.groupBy(INSTRUMENT_KEY).agg(
        count("*").alias("bar_count"),
        (max_by(close, "datetime") / min_by(close, "datetime")).alias("growth"),
        stddev_samp(log(close / col("before.close_price"))).alias("volatility"),
        F.max(
            struct(
                drawdown, negated_time, peak["datetime"].alias("peak_dt"), "datetime"
            )
        ).alias("worst"),
    )
    return summary.selectExpr(
        "* EXCEPT (worst)",
        "worst.drawdown AS max_drawdown",
        "IF(worst.drawdown > 0, worst.peak_dt, NULL) AS peak_dt",
        "IF(worst.drawdown > 0, worst.datetime, NULL) AS trough_dt",
    )


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers ("up") and losers ("down") per exchange and day, breaking ties by symbol.

    Spark also applies the limit on `place` before the shuffle, so no task receives an exchange's full day of rows.
    """
    moves = compute_daily_moves(bars).withColumn(
        "close_ratio", expr("close_price / previous_close")
    )
    movers = moves.filter("close_ratio != 1").withColumn(
        "side", expr("IF(close_ratio > 1, 'up', 'down')")
    )
    partition_cols = ["exchange", "trading_day", "side"]
    sort_key = expr("IF(side = 'up', -close_ratio, close_ratio)")
    rank_window = Window.partitionBy(partition_cols).orderBy(sort_key, "symbol")
    ranked = movers.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        *partition_cols, "place", "symbol", "close_price", "close_ratio"
    )
