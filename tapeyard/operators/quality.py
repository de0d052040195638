"""Data quality checks for records that satisfy the store's constraints but contain invalid values."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnull,
    lag,
    least,
    sort_array,
    when,
)

from tapeyard.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to_interval,
    is_aligned_to_interval,
)
from tapeyard.functions.prices import any_of, is_positive, is_non_negative
from tapeyard.operators.keyed import lookup_join
from tapeyard.operators.overview import describe_series
from tapeyard.operators.timeline import Timeline
from tapeyard.records import (
    BAR_PRICES,
    BARS,
    BOOK_LEVELS,
    INSTRUMENT_KEY,
    TICKS,
    TOTALS,
)

# Required alignment of bar start times for each interval.
_INTERVAL_ALIGNMENT_MICROS = {"1m": MINUTE, "1h": HOUR, "d": DAY, "w": DAY}


def _find_rule_violations(
    df: DataFrame, key_cols: list[str], rules: dict[str, Column]
) -> DataFrame:
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return df.select(*key_cols, explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated `rule`."""
    out_of_range_sql = "least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price"
    misalignment_checks = (
        (col("interval") == interval) & ~is_aligned_to_interval("datetime", alignment)
        for interval, alignment in _INTERVAL_ALIGNMENT_MICROS.items()
    )
    rules = {
        "bad_price": ~is_positive(*BAR_PRICES),
        "bad_quantity": ~is_non_negative(*TOTALS),
        "bad_range": is_positive(*BAR_PRICES) & F.expr(out_of_range_sql),
        "off_grid": any_of(misalignment_checks),
    }
    return _find_rule_violations(bars, BARS.key, rules)


def find_tick_violations(ticks: DataFrame) -> DataFrame:
    """Return one row per tick and violated `rule`. Prices are compared only when both are present."""
    violation_op_by_side = {"bid": ">=", "ask": "<="}
    price_cols = [
        "last_price",
        "limit_up",
        "limit_down",
        *(f"{side}_price_{n}" for side in violation_op_by_side for n in BOOK_LEVELS),
    ]
    quantity_cols = [
        *TOTALS,
        "last_volume",
        *(f"{side}_volume_{n}" for side in violation_op_by_side for n in BOOK_LEVELS),
    ]
    # Normalize missing prices to null so that comparisons against them are never true.
    normalized_ticks = ticks.select(
        *TICKS.key,
        *(when(is_positive(name), col(name)).alias(name) for name in price_cols),
        least(*quantity_cols).alias("least_quantity"),
        greatest(*quantity_cols).alias("greatest_quantity"),
    )
    level_order_checks = (
        f"{side}_price_{next_level} {op} {side}_price_{level}"
        for side, op in violation_op_by_side.items()
        for level, next_level in pairwise(BOOK_LEVELS)
    )
    rules = {
        "no_last_price": F.expr("last_price IS NULL"),
        "missing_side": F.expr("bid_price_1 IS NULL OR ask_price_1 IS NULL"),
        "crossed": F.expr("bid_price_1 >= ask_price_1"),
        "level_order": F.expr(" OR ".join(level_order_checks)),
        "beyond_limit": F.expr("last_price > limit_up OR last_price < limit_down"),
        "bad_quantity": ~is_non_negative("least_quantity", "greatest_quantity"),
    }
    return _find_rule_violations(normalized_ticks, TICKS.key, rules)


def find_price_spikes(
    ticks: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Return ticks whose trade price differs from their neighbours' median by more than a factor of `max_ratio`.

    The neighbours are up to `window_radius` priced ticks on each side. For an even count, the lower median is used.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        prices = [
            lag("last_price", offset).over(window)
            for offset in range(-window_radius, window_radius + 1)
            if offset
        ]
        neighbour_count = (
            count("*").over(window.rowsBetween(-window_radius, window_radius)) - 1
        )
        return {
            "highest_first": sort_array(array(prices), asc=False),
            "neighbour_count": neighbour_count.cast("int"),
        }

    priced_ticks = ticks.filter(is_positive("last_price")).select(
        *TICKS.key, "last_price"
    )
    price = col("last_price")
    median = col("median_price")
    return (
        Timeline.of(priced_ticks, INSTRUMENT_KEY)
        .sliding(build_neighbour_columns, before=window_radius, after=window_radius)
        .filter(col("neighbour_count") >= min_neighbours)
        .withColumn(
            "median_price", F.expr("get(highest_first, int(neighbour_count DIV 2))")
        )
        .select(*priced_ticks.columns, "median_price", "neighbour_count")
        .filter((price > max_ratio * median) | (median > max_ratio * price))
    )


def tick_price_range_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the priced tick count and the minimum and maximum trade price."""
    return {
        "tick_count": count("last_price"),
        "tick_low": F.min("last_price"),
        "tick_high": F.max("last_price"),
    }


def reconcile(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Check each minute's tick prices against its bar's low and high, within the instrument's minute bar history."""
    minute_bars = bars.filter(col("interval") == "1m")
    tick_stats = (
        ticks.filter(is_positive("last_price"))
        .groupBy(
            *INSTRUMENT_KEY, floor_to_interval("datetime", MINUTE).alias("minute_start")
        )
        .agg(*(expr.alias(name) for name, expr in tick_price_range_aggs().items()))
    )
    bar_coverage = describe_series(minute_bars, INSTRUMENT_KEY)
    expected_minutes = lookup_join(tick_stats, bar_coverage, INSTRUMENT_KEY).filter(
        "minute_start BETWEEN start_dt AND end_dt"
    )
    bar_ranges = minute_bars.selectExpr(
        *INSTRUMENT_KEY,
        "datetime AS minute_start",
        "low_price AS bar_low",
        "high_price AS bar_high",
    )
    status = (
        when(isnull("bar_low"), "no_bar")
        .when(~is_positive("bar_low", "bar_high"), "bad_bar")
        .when(F.expr("tick_low < bar_low OR tick_high > bar_high"), "outside")
        .otherwise("ok")
    )
    joined = expected_minutes.select(tick_stats.columns).join(
        bar_ranges, [*INSTRUMENT_KEY, "minute_start"], "left"
    )
    return joined.withColumn("status", status)
