"""Technical indicators for every bar of every series, computed without look-ahead."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tapeyard.functions.prices import is_positive
from tapeyard.operators.timeline import Timeline, max_before, sum_before
from tapeyard.records import BARS

_PRICE_COLUMNS = ["high_price", "low_price", "close_price"]
# Terms within a chunk are scaled by at most exp(_MAX_SCALING), well below the overflow limit of a double.
_MAX_SCALING = 400


def _build_price_timeline(bars: DataFrame) -> Timeline:
    return Timeline.of(
        bars.filter(is_positive(*_PRICE_COLUMNS)).select(*BARS.key, *_PRICE_COLUMNS),
        BARS.series,
    )


def compute_rolling_indicators(
    bars: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the close-to-close ratio, plus the SMA, Bollinger Bands and price channel over `period` bars."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, 0)
        return {
            "close_ratio": col("close_price") / lag("close_price").over(window),
            "is_full": row_number().over(window) >= period,
            "mean": avg("close_price").over(rolling_window),
            "band": num_stddevs * stddev_pop("close_price").over(rolling_window),
            "high": F.max("high_price").over(rolling_window),
            "low": F.min("low_price").over(rolling_window),
        }

    indicator_exprs = {
        f"sma_{period}": "mean",
        "band_upper": "mean + band",
        "band_lower": "mean - band",
        "channel_high": "high",
        "channel_low": "low",
    }
    full_window_exprs = (
        f"IF(is_full, {expr}, NULL) AS {name}" for name, expr in indicator_exprs.items()
    )
    rolling_stats = _build_price_timeline(bars).sliding(
        build_rolling_stats, before=max(period - 1, 1)
    )
    return rolling_stats.select(
        *BARS.key, "close_ratio", *map(F.expr, full_window_exprs)
    )


def smoothed(
    bars: DataFrame, ema_period: int = 20, wilder_period: int = 14
) -> DataFrame:
    """Compute the exponential moving average, average true range and RSI over each series' full history."""
    timeline = _build_price_timeline(bars)
    lagged_bars = timeline.running(
        earlier=sum_before(lit(1)), before=max_before(struct("datetime", "close_price"))
    )
    derived_exprs = [
        "earlier + 1 AS position",
        "before.close_price AS previous_close_price",
    ]
    timeline = timeline.then(
        lagged_bars.selectExpr("* EXCEPT (earlier, before)", *derived_exprs)
    )

    ema_col = f"ema_{ema_period}"
    atr_col = f"atr_{wilder_period}"
    wilder_alpha = 1 / wilder_period
    true_range_cols = ["high_price", "low_price", "previous_close_price"]
    change = col("close_price") - col("previous_close_price")
    # Output column -> (input value, smoothing factor, start position).
    smoothing_specs = {
        ema_col: (col("close_price"), 2 / (ema_period + 1), 1),
        atr_col: (
            greatest(*true_range_cols) - least(*true_range_cols),
            wilder_alpha,
            1,
        ),
        "gain": (greatest(change, lit(0.0)), wilder_alpha, 2),
        "loss": (greatest(-change, lit(0.0)), wilder_alpha, 2),
    }
    terms = {
        name: (
            when(col("position") <= start, value).otherwise(alpha * value),
            1 - alpha,
        )
        for name, (value, alpha, start) in smoothing_specs.items()
    }
    timeline = timeline.then(compute_decayed_sums(timeline.rows, BARS.series, terms))

    # Gain and loss decay to 0/0 over a long flat period, so forward-fill RSI from the last price change.
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    rsi_at_change = when(change != 0, struct("position", rsi.alias("strength")))
    filled_rsi = coalesce(rsi_at_change, "last_move")["strength"].alias(
        f"rsi_{wilder_period}"
    )
    return timeline.running(last_move=max_before(rsi_at_change)).select(
        *BARS.key, ema_col, atr_col, filled_rsi
    )


def compute_decayed_sums(
    df: DataFrame, series_cols: list[str], terms: dict[str, tuple[Column, float]]
) -> DataFrame:
    """Solve `y[n] = term[n] + decay * y[n - 1]` in `position` order for each `name: (term, decay)`.

    The recurrence is linear, so each series can be split into chunks. Within a chunk, `y` is a running sum of
    terms scaled by powers of the decay, plus the decayed final values of earlier chunks. Each final value is
    propagated to later chunks until its weight underflows a double.
    """
    decays = [decay for _, decay in terms.values()]
    if not all(0 < decay < 1 for decay in decays):
        raise ValueError("every decay must lie between 0 and 1, exclusive")
    chunk_size = max(1, int(_MAX_SCALING / -math.log(min(decays))))
    max_carry_chunks = (
        math.ceil(math.log(sys.float_info.min) / (chunk_size * math.log(max(decays))))
        + 1
    )

    offset = F.expr(f"(position - 1) % {chunk_size}")
    chunk_key = [*series_cols, "_chunk"]
    scaled = df.withColumn(
        "_chunk", F.expr(f"(position - 1) DIV {chunk_size}")
    ).withColumns(
        {name: term * F.pow(decay, -offset) for name, (term, decay) in terms.items()}
    )
    chunk_totals = scaled.groupBy(chunk_key).agg(
        *(F.sum(name).alias(name) for name in terms)
    )
    carryover_aggs = [
        F.sum(
            col(name)
            * decay**chunk_size
            * F.pow(decay, (col("_ahead") - 1) * chunk_size)
        ).alias(name)
        for name, (_, decay) in terms.items()
    ]
    carryover = (
        chunk_totals.withColumn(
            "_ahead", explode(sequence(lit(1), lit(max_carry_chunks)))
        )
        .groupBy(*series_cols, (col("_chunk") + col("_ahead")).alias("_chunk"))
        .agg(struct(carryover_aggs).alias("_inherited"))
    )
    cumulative_window = (
        Window.partitionBy(chunk_key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    decayed_sums = {
        name: (
            coalesce(col("_inherited")[name], lit(0.0))
            + F.sum(name).over(cumulative_window)
        )
        * F.pow(decay, offset)
        for name, (_, decay) in terms.items()
    }
    return (
        scaled.join(carryover, chunk_key, "left")
        .withColumns(decayed_sums)
        .select(*df.columns, *terms)
    )
