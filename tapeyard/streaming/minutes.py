"""Live tables with one row per instrument and minute: bars built from ticks, and bars validated against ticks.

A correction can retract the price that was a minute's high, so these results cannot be aggregated incrementally.
Each micro-batch is logged, and the affected minutes are recomputed from the log and upserted.
A minute with no valid trade price is written with a `tick_count` of 0 and filtered out on read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tapeyard.functions.clock import MINUTE, floor_to_interval, add_micros
from tapeyard.functions.prices import is_positive
from tapeyard.operators.quality import tick_price_range_aggs
from tapeyard.operators.resample import tick_ohlc_aggs
from tapeyard.records import BAR_PRICES, INSTRUMENT_KEY, TICKS
from tapeyard.session import run_concurrently
from tapeyard.sources.files import staged
from tapeyard.sources.table import Table
from tapeyard.streaming.feed_log import get_distinct_minutes
from tapeyard.streaming.live_table import LiveTable

_BAR_RANGE_COLUMNS = ["low_price", "high_price"]


class LiveMinuteBars(LiveTable):
    """One-minute OHLC bars of the trade price, recomputed whenever a late tick or a correction arrives."""

    logged = {"log": ["last_price", "volume"]}

    @cached_property
    def table(self) -> Table:
        return self._by_time(
            "bars",
            dict.fromkeys([*BAR_PRICES, "day_volume"], "double")
            | {"tick_count": "bigint"},
        )

    def follow(self, ticks: DataFrame) -> DataStreamWriter:
        return self._writer(self._keyed(ticks, "last_price", "volume"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log = self.logs["log"]
        minutes = get_distinct_minutes(batch)
        bounds, _ = run_concurrently(
            self.spark,
            lambda: self.table.extent_of(minutes, MINUTE),
            lambda: log.append(batch, batch_id),
        )
        masked_cols = {
            name: when(is_positive("last_price"), col(name))
            for name in ("datetime", "last_price")
        }
        totals = [
            max_by("volume", "datetime").alias("day_volume"),
            count("last_price").alias("tick_count"),
        ]
        ticks = log.current_in(minutes, bounds).withColumns(masked_cols)
        bars = ticks.groupBy(*INSTRUMENT_KEY, "minute").agg(*tick_ohlc_aggs(), *totals)
        with staged(bars.withColumnRenamed("minute", "datetime")) as updates:
            self.table.upsert(updates, bounds.partitions)

    def read(self) -> DataFrame:
        return self.table.read().filter("tick_count > 0")


class LiveBarCheck(LiveTable):
    """Checks that each minute bar's low-high range contains the tick feed's trade prices for that minute."""

    logged = {"bar_log": _BAR_RANGE_COLUMNS, "tick_log": ["last_price"]}

    @cached_property
    def table(self) -> Table:
        stats_cols = {
            "tick_count": "bigint",
            "tick_low": "double",
            "tick_high": "double",
        }
        return self._by_time(
            "checks", {"bar_seq": "bigint"} | stats_cols | {"agrees": "boolean"}
        )

    def follow(self, bars: DataFrame, ticks: DataFrame) -> DataStreamWriter:
        """Union both streams into one query, so the table has a single writer and either feed may run ahead."""
        bars = self._keyed(
            bars.filter(col("interval") == "1m"), *_BAR_RANGE_COLUMNS
        ).withColumn("is_bar", lit(True))
        ticks = self._keyed(ticks, "last_price").withColumn("is_bar", lit(False))
        return self._writer(bars.unionByName(ticks, allowMissingColumns=True))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bar_log = self.logs["bar_log"]
        tick_log = self.logs["tick_log"]
        # A bar that is not aligned to a minute boundary overlaps the next minute.
        bar_minutes = get_distinct_minutes(batch, -1)
        tick_minutes = get_distinct_minutes(batch, -1, 1)
        bounds, *_ = run_concurrently(
            self.spark,
            lambda: self.table.extent_of(tick_minutes, MINUTE),
            lambda: bar_log.append(batch.filter("is_bar"), batch_id),
            lambda: tick_log.append(batch.filter("NOT is_bar"), batch_id),
        )
        bars = bar_log.current_in(bar_minutes, bounds)
        ticks = tick_log.current_in(tick_minutes, bounds).filter(
            is_positive("last_price")
        )
        with staged(_check_bars_against_ticks(bars, ticks)) as updates:
            self.table.upsert(updates, bounds.partitions)

    def read(self) -> DataFrame:
        return self.table.read().filter("tick_count > 0")


def _check_bars_against_ticks(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare each bar with the ticks in the 60 seconds from its start, without a range join.

    That interval covers the rest of one clock minute and the beginning of the next. Start and end markers for the
    bar are sorted in with the ticks of those minutes, and each takes the running aggregates for its part.
    """
    bar = struct("datetime", col("seq").alias("bar_seq"), *_BAR_RANGE_COLUMNS).alias(
        "bar"
    )
    endpoints = stack(
        lit(2), lit(True), "datetime", lit(False), add_micros("datetime", MINUTE)
    )
    markers = bars.select(*INSTRUMENT_KEY, bar, endpoints.alias("is_start", "moment"))
    trades = ticks.selectExpr(*INSTRUMENT_KEY, "datetime AS moment", "last_price")
    events = markers.unionByName(trades, allowMissingColumns=True).withColumn(
        "minute", floor_to_interval("moment", MINUTE)
    )

    # Keys are unique here, so window partition size is bounded by the number of microseconds in a minute.
    window = Window.partitionBy(*INSTRUMENT_KEY, "minute").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # A marker's null price sorts it before a tick with the same timestamp: starts are inclusive, ends exclusive.
    before = window.orderBy("moment", "last_price")
    after = window.orderBy(desc("moment"), desc("last_price"))
    aggs = tick_price_range_aggs()
    is_start = col("is_start")
    partial_stats = events.withColumns(
        {
            name: when(is_start, agg.over(after)).otherwise(agg.over(before))
            for name, agg in aggs.items()
        }
    )
    is_in_range = is_positive(*_BAR_RANGE_COLUMNS) & expr(
        "low_price <= tick_low AND tick_high <= high_price"
    )
    return (
        partial_stats.filter("bar IS NOT NULL")
        .select("*", "bar.*")
        .groupBy(*TICKS.key, "bar_seq", *_BAR_RANGE_COLUMNS)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.min("tick_low").alias("tick_low"),
            F.max("tick_high").alias("tick_high"),
        )
        .withColumn("agrees", is_in_range)
    )
