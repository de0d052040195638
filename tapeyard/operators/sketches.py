"""Operational statistics from mergeable sketches, computed in one pass with fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
    xxhash64,
)

from tapeyard.functions.clock import date_of, micros_between
from tapeyard.records import INSTRUMENT_KEY

_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Tracking this many symbols keeps the count error well under 0.1 percent of the exchange's rows.
_TRACKED_SYMBOLS = 10_000


def latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Summarise recording latency per exchange and date: exact count, min and max, and approximate quantiles."""
    latency = micros_between("datetime", "localtime")
    daily_stats = (
        ticks.filter(isnotnull("localtime"))
        .groupBy("exchange", date_of("datetime").alias("tick_date"))
        .agg(
            count("*").alias("tick_count"),
            F.min(latency).alias("min_us"),
            F.max(latency).alias("max_us"),
            percentile_approx(latency, list(_QUANTILES.values()), _RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    # Clamp to the exact min and max: the sketch uses doubles, so a very large latency could round past them.
    estimates = (
        f"least(greatest(quantiles[{i}], min_us), max_us) AS {name}"
        for i, name in enumerate(_QUANTILES)
    )
    return daily_stats.selectExpr("* EXCEPT (quantiles)", *estimates)


def active_instruments(df: DataFrame) -> DataFrame:
    """Count rows per exchange and date, and estimate distinct symbols for that day and the trailing week."""
    # Hash the symbol first: the sketch ignores empty strings, but a symbol can be empty.
    symbol_sketch = hll_sketch_agg(xxhash64("symbol"), _REGISTER_BITS)
    daily_stats = df.groupBy("exchange", date_of("datetime").alias("data_date")).agg(
        count("*").alias("row_count"), symbol_sketch.alias("symbols")
    )
    week_window = (
        Window.partitionBy("exchange")
        .orderBy(unix_date("data_date"))
        .rangeBetween(-6, 0)
    )
    sketches = {
        "active_day": col("symbols"),
        "active_week": hll_union_agg("symbols").over(week_window),
    }
    return daily_stats.withColumns(
        {name: hll_sketch_estimate(sketch) for name, sketch in sketches.items()}
    ).drop("symbols")


def busiest_instruments(df: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the symbols estimated to account for at least `min_share` of their exchange's rows.

    With the default, symbols above 1 percent are always included and symbols below 0.5 percent never are.
    """
    top_k = expr(
        f"approx_top_k(symbol, {int(2 / min_share)}, {_TRACKED_SYMBOLS}) AS busiest"
    )
    exchange_stats = (
        df.dropna(subset=INSTRUMENT_KEY)
        .groupBy("exchange")
        .agg(top_k, count("*").alias("exchange_rows"))
    )
    symbol_counts = exchange_stats.selectExpr(
        "exchange", "exchange_rows", "inline(busiest) AS (symbol, estimated_rows)"
    )
    heavy_hitters = symbol_counts.filter(
        col("estimated_rows") >= min_share * col("exchange_rows")
    )
    return heavy_hitters.select(*INSTRUMENT_KEY, "estimated_rows", "exchange_rows")
