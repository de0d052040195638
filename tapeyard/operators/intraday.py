"""Intraday trading metrics: liquidity, order flow and volume by time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from tapeyard.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    convert_zone,
    date_of,
    micros_between,
    to_micros,
)
from tapeyard.functions.prices import (
    book_depth,
    is_positive,
    is_non_negative,
    has_valid_quote,
    relative_spread,
)
from tapeyard.operators.keyed import lookup_join
from tapeyard.operators.resample import cumulative_delta
from tapeyard.operators.timeline import Timeline
from tapeyard.records import INSTRUMENT_KEY, TICKS


def compute_book_liquidity(
    ticks: DataFrame, max_quote_seconds: float = 60.0
) -> DataFrame:
    """Compute time-weighted relative spread and book depth per instrument and date.

    Quotes are weighted by time until the next tick, capped at `max_quote_seconds` to discount trading breaks.
    """
    spread = when(has_valid_quote(), relative_spread())
    metrics = {
        "relative_spread": spread,
        "bid_depth": book_depth("bid"),
        "ask_depth": book_depth("ask"),
    }
    # Reduce the 20 order book columns to three metrics before the shuffle.
    quotes = ticks.withColumns(metrics).select(*TICKS.key, *metrics)
    weight = least(
        micros_between("datetime", "next_datetime") / SECOND, lit(max_quote_seconds)
    )
    return (
        Timeline.of(quotes, INSTRUMENT_KEY)
        .following("datetime")
        .filter("relative_spread IS NOT NULL")
        .withColumn("weight", weight)
        .groupBy(*INSTRUMENT_KEY, date_of("datetime").alias("tick_date"))
        .agg(
            count("*").alias("quote_count"),
            F.sum("weight").alias("quoted_seconds"),
            *(
                expr(f"sum(weight * {name}) / sum(weight) AS {name}")
                for name in metrics
            ),
        )
    )


def compute_trade_statistics(ticks: DataFrame) -> DataFrame:
    """Compute traded volume, VWAP, buy and sell volume, and realized volatility per instrument and date.

    A trade at or above the previous ask is a buy. Otherwise, a trade at or below the previous bid is a sell.
    """
    daily_key = [*INSTRUMENT_KEY, "tick_date"]
    valid_ticks = ticks.filter(
        is_positive("last_price") & is_non_negative("volume")
    ).withColumn("tick_date", date_of("datetime"))
    lagged_ticks = Timeline.of(valid_ticks, daily_key).previous(
        "volume", "last_price", "bid_price_1", "ask_price_1"
    )
    trade_size = cumulative_delta("volume")
    is_buy = is_positive("previous_ask_price_1") & expr(
        "last_price >= previous_ask_price_1"
    )
    is_sell = (
        ~is_buy
        & is_positive("previous_bid_price_1")
        & expr("last_price <= previous_bid_price_1")
    )

    def sum_or_zero(value: Column) -> Column:
        return F.sum(coalesce(value, lit(0.0)))

    return lagged_ticks.groupBy(daily_key).agg(
        count("*").alias("tick_count"),
        sum_or_zero(trade_size).alias("traded_volume"),
        try_divide(
            sum_or_zero(trade_size * col("last_price")), sum_or_zero(trade_size)
        ).alias("vwap"),
        sum_or_zero(when(is_buy, trade_size)).alias("buy_volume"),
        sum_or_zero(when(is_sell, trade_size)).alias("sell_volume"),
        sqrt(sum_or_zero(expr("pow(ln(last_price / previous_last_price), 2)"))).alias(
            "realized_volatility"
        ),
    )


def compute_volume_profile(
    bars: DataFrame, exchanges: DataFrame, store_zone: str
) -> DataFrame:
    """Aggregate minute bar volume per instrument and half-hour slot in the exchange's local time."""
    minute_bars = bars.filter((col("interval") == "1m") & is_non_negative("volume"))
    with_time_zone = lookup_join(
        minute_bars, exchanges.dropna(subset="time_zone"), ["exchange"]
    )
    time_of_day = pmod(
        to_micros(convert_zone("datetime", store_zone, col("time_zone"))), lit(DAY)
    )
    slots = with_time_zone.groupBy(
        *INSTRUMENT_KEY, floor(time_of_day / (30 * MINUTE)).alias("half_hour")
    ).agg(count("*").alias("bar_count"), F.sum("volume").alias("volume"))
    slot_label = expr(
        "format_string('%02d:%02d', half_hour DIV 2, half_hour % 2 * 30) AS slot"
    )
    # Window partitions stay small because each instrument has at most 48 slots.
    volume_share = try_divide(
        "volume", F.sum("volume").over(Window.partitionBy(INSTRUMENT_KEY))
    )
    return slots.select(
        *INSTRUMENT_KEY,
        slot_label,
        "bar_count",
        "volume",
        volume_share.alias("volume_share"),
    )
