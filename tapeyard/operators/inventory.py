"""Inventory of the bar and tick tables, computed from the data rather than from the overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, grouping, lit, max_by, when

from tapeyard.operators.keyed import union_bars_and_ticks
from tapeyard.operators.overview import describe_series
from tapeyard.records import GENERIC_SERIES_KEY, BARS, INSTRUMENT_KEY, KINDS, TICKS
from tapeyard.session import create_small_df


def _compute_series_stats(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    return union_bars_and_ticks(
        lambda kind: describe_series({BARS: bars, TICKS: ticks}[kind], kind.series)
    )


def rollup_row_counts(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count rows and series at the series, exchange and table levels, with "*" in rolled-up columns."""
    # Add a placeholder row per table so empty tables still get a total. Placeholders do not affect the counts.
    placeholders = create_small_df(
        bars.sparkSession, [[kind.name] for kind in KINDS], "kind string"
    )
    series_stats = _compute_series_stats(bars, ticks).unionByName(
        placeholders, allowMissingColumns=True
    )
    level = when(grouping("exchange") == 1, "table").when(
        grouping("symbol") == 1, "exchange"
    )
    totals = series_stats.groupingSets(
        [GENERIC_SERIES_KEY, ["kind", "exchange"], ["kind"]], *GENERIC_SERIES_KEY
    ).agg(
        level.otherwise("series").alias("level"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("count").alias("series_count"),
    )
    report = totals.filter("series_count > 0 OR level = 'table'").fillna(
        "*", GENERIC_SERIES_KEY
    )
    return report.select("level", *GENERIC_SERIES_KEY, "row_count", "series_count")


def build_catalog(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one row per instrument with its latest display name, bar intervals, row counts and time range."""
    instrument_stats = (
        _compute_series_stats(bars, ticks)
        .groupBy(INSTRUMENT_KEY)
        .agg(
            expr(
                "array_join(sort_array(collect_list(IF(kind = 'bar', `interval`, NULL))), ',') AS intervals"
            ),
            expr("sum(IF(kind = 'bar', count, 0)) AS bar_count"),
            expr("sum(IF(kind = 'tick', count, 0)) AS tick_count"),
            F.min("start_dt").alias("first_dt"),
            F.max("end_dt").alias("last_dt"),
        )
    )
    # Group by name first: aggregating a string column over all ticks would force a sort-based aggregation.
    last_seen = (
        ticks.filter("name != ''")
        .groupBy(*INSTRUMENT_KEY, "name")
        .agg(F.max("datetime").alias("seen_dt"))
    )
    latest_names = last_seen.groupBy(INSTRUMENT_KEY).agg(
        max_by("name", "seen_dt").alias("name")
    )
    return latest_names.join(instrument_stats, INSTRUMENT_KEY, "right")
